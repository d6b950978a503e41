"""Training data, classifiers and time-series validation, built on Spark MLlib."""
