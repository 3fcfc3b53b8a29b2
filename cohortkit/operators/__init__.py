"""DataFrame operators: row-set-aware queries, events, phenotypes, hierarchies, relatedness, variants."""
