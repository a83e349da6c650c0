"""Generate a model's technologies, commodities and activity ratios from its settings."""
