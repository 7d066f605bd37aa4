"""Uplift modelling on Spark, from raw campaign files to treatment targeting models."""

__version__ = "0.3.0"
