"""Feature preprocessing stages for ``pyspark.ml`` that compose in a ``Pipeline`` and can be saved and loaded.

Fitting aggregates the data into summary statistics or a vocabulary table; transforming is a projection or a join.
"""
