"""Batch jobs and reports, with one package per business domain.

In each package, ``queries`` runs the jobs on a directory of input tables, and ``duckdb_sql``
provides equivalent SQL that the tests use as a reference.
"""
