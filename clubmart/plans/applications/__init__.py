"""Membership applications: cleaning, validation, hourly outputs and the data quality gate."""
