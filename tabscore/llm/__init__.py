"""Convert raw pages, messages and documents into training data for language models."""
