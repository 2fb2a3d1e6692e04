"""Regression trees, random forests and gradient boosting.

MLlib's trees lack the absolute-error and Poisson criteria, leaf regularization and unlimited depth. Its boosting does
not apply shrinkage to the first tree, and its random sampling depends on how the input is partitioned.

- ``recipe`` defines the hyperparameters. ``ensemble`` holds bounded-size trees, and ``deep`` holds trees that grow with
  the data, to which ``routing`` routes rows for prediction;
- ``pooled`` fits a single model on a dataset of any size, stored as ``blocks``;
- ``boosting`` runs on barrier tasks (``gang``) that keep residuals in memory, per row or per group of identically
  binned rows (``cohorts``);
- single trees and forests build their top levels (``trunk``) in one pass per level, and the remaining subtrees
  (``crowns``) in one shuffle. ``exact`` does the same without binning;
- ``per_symbol`` distributes many small fits across Spark tasks, one fit per symbol;
- ``splits``, ``lineup``, ``growth`` and ``sampling`` are the NumPy routines that run inside tasks.
"""
