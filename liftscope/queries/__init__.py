"""Predefined queries over a directory of insurance campaign tables; each takes ``(spark, data_dir)``."""
