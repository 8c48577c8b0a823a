"""Entry points that run the catalogue jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from clubmart.sources.tables import read_table, read_tables
from clubmart.sources.warehouse import create_sandbox_warehouse
