"""Fraud operations: daily KPIs, drift, alert quality, case SLAs and chargebacks."""
