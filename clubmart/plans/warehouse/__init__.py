"""Sales warehouse constraints, initial load, basket loads, data quality checks and analyst SQL."""
