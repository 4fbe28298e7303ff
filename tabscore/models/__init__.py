"""Training, tuning, persistence, scoring and explanation for the three model families."""
