"""Shop analytics: funnels, cohorts, repeat purchases, A/B tests, revenue and seller performance."""
