"""Predict which stock-move recommendations will be executed, per supply network, on Spark."""

__version__ = "0.1.0"
