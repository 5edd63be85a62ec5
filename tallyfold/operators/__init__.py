"""Reusable distributed operators that are independent of any specific business table."""
