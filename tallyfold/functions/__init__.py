"""Column expressions for ratios, dates, binning and formatting, using built-in Spark functions."""
