"""End-to-end jobs that read inputs and publish predictions, feature importances and reports."""
