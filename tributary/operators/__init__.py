"""Generic DataFrame operators: rules, ranking, enrichment, history and joins."""
