"""Sales analytics: member spending, item sales and trends over time."""
