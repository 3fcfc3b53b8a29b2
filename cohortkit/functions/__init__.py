"""Scalar helpers: null-if-negative, array means, and text rendering for sinks."""

from cohortkit.functions.sql_functions import array_avg, nullifneg, register_sql_functions

__all__ = ["array_avg", "nullifneg", "register_sql_functions"]
