"""Models trained on the sales history. Each is evaluated on a holdout period."""
