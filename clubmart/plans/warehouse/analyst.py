"""SQL access to the warehouse for analysts."""

import uuid
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.catalog.changes import active_catalog
from clubmart.schemas import WAREHOUSE_TABLES
from clubmart.sources import filesystem
from clubmart.sources.warehouse import Warehouse

# Alternative table names used by analysts.
TABLE_ALIASES = {
    "catalog_items": "items",
    "purchases": "transactions",
    "purchase_lines": "transaction_items",
}


class NotAQueryError(ValueError):
    """Raised when the SQL is not a single read-only query."""


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name and its alias.

    The ``active_items`` view is the catalog without discontinued items. Stale views are dropped for
    standard tables that are missing from ``tables``, as can happen with a team's dataset.
    """
    views = {
        alias: tables[name] for name, alias in TABLE_ALIASES.items() if name in tables
    }
    if "catalog_items" in tables:
        views["active_items"] = active_catalog(tables["catalog_items"])
    views.update(tables)
    for name in {*WAREHOUSE_TABLES, *TABLE_ALIASES.values(), "active_items"}.difference(
        views
    ):
        spark.catalog.dropTempView(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def plan_read_only_query(spark: SparkSession, sql: str) -> DataFrame:
    """Plan a single query, rejecting statements that would modify data or the session.

    The SQL is wrapped in a view definition, where Spark's grammar allows only a query. This guards
    against mistakes; access control still depends on storage permissions.
    """
    view_name = f"analyst_query_{uuid.uuid4().hex}"
    try:
        spark.sql(f"CREATE TEMPORARY VIEW {view_name} AS\n{sql}")
    except ParseException as error:
        raise NotAQueryError(f"Expected a single query: {error}") from error
    result = spark.table(view_name)
    spark.catalog.dropTempView(view_name)
    return result


def run_sql_file(spark: SparkSession, sql_file: str, output_dir: str) -> DataFrame:
    """Run a read-only query from a file, write the result to a new directory and read it back."""
    result = plan_read_only_query(spark, filesystem.read_text(spark, sql_file))
    result.write.parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def run_analyst_sql(warehouse: Warehouse, sql_file: str, output_dir: str) -> DataFrame:
    """Run a SQL file against the latest release and write the result to a new directory."""
    register_views(warehouse.spark, warehouse.snapshot().tables())
    return run_sql_file(warehouse.spark, sql_file, output_dir)
