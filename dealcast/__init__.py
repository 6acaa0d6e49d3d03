"""Win/loss prediction for sales deals on Spark: features, training, scoring and reports."""

__version__ = "0.1.0"
