"""Subscriber churn: cleaning, exploration, the churn model and retention targeting."""
