"""Domain pipelines of the retail warehouse, built from the generic operators."""
