"""Fraud, commerce, segmentation and churn analytics as PySpark jobs."""

__version__ = "0.1.0"
