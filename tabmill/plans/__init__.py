"""End-to-end jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that also write tables or models accept ``out_dir``, which defaults to a new subdirectory of the shared directory.
"""
