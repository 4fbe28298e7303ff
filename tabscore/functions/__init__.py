"""Column expressions: labels, numbers, CSV fields, derived features and scores."""
