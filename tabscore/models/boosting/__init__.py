"""Class-balanced gradient-boosted trees, trained by repeated aggregations over a table.

MLlib's boosting lacks a leaf limit, L1/L2 regularization, missing value support and early stopping
on AUC, and it trains one model at a time. Here a table holds each row's bins and its log-odds under
every model. In each pass, tasks build partial histograms, a ``groupBy`` sums them, and the totals
are used to grow the trees. Models that train on the same rows share these passes.

From the top down: ``search`` cross-validates and tunes, ``training`` runs the training loop,
``table`` holds the Spark queries, and ``booster`` defines the statistics a model computes per pass.
"""
