"""Predefined jobs that run against a data directory.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that persist
tables also take a ``store`` directory: pass the same one again to resume from its saved state. If
it is omitted, they start from scratch in a new directory under ``spark.checkpoint.dir``.
"""
