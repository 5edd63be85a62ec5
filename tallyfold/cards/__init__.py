"""Card payments: data quality checks, class balance and fraud detection models."""
