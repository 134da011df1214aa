"""Model training and inference on Spark.

A learner's ``fit`` takes a DataFrame with a unique ``key``, a ``features`` array and a ``label``. The model's
``transform`` adds ``prediction`` and, for classifiers, a ``score`` that increases with the probability of the
highest class label.
"""
