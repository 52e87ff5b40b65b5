"""Forecast accuracy and imbalance-cost analytics for fleets of solar plants, on Apache Spark."""

__version__ = "0.1.0"
