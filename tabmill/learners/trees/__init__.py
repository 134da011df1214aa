"""Deep random forests and boosted trees for binary classification, trained many at a time for validation sweeps.

An unpruned tree has about as many nodes as it has training rows, and MLlib collects all of them on the driver. It
also refits from scratch for every depth limit and does not support early stopping on ROC AUC for boosting. Use
``tabmill.learners.mllib`` for individual models that can be saved; this package scores rows for many models at once.
"""
