"""Readers for study inputs: raw extracts, dictionaries, codings, side tables, withdrawals and genotypes."""
