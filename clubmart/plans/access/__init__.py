"""Team access control: read and write privileges, per-team datasets and access log audits.

These jobs only produce and audit data. Access is enforced by storage directory permissions.
"""
