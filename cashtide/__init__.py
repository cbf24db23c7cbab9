"""Customer cash-flow analytics on Spark: features, predictions with intervals, and evaluation."""

__version__ = "0.1.0"
