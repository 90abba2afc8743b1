"""Supervised learning on Spark: convert labelled data, train, evaluate, version and score."""

__version__ = "0.2.0"
