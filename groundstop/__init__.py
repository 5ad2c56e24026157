"""Groundstop: clean and profile flight records and train cancellation prediction models on Spark."""

__version__ = "0.1.0"
