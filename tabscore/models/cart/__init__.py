"""Single decision trees: exact split finding, pruning and hyperparameter search."""
