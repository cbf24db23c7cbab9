"""Column expression builders shared across operators."""
