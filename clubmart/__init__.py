"""Spark jobs for a members-only shop: applications, sales, team access and images."""

__version__ = "0.1.0"
