"""Entry points that run the warehouse jobs and checks on a directory of input tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubmart.functions.times import utc
from clubmart.operators.joins import lookup_join
from clubmart.plans.warehouse import analyst, build, deliveries
from clubmart.schemas import WAREHOUSE_TABLES
from clubmart.scratch import new_scratch_path, scratch_table, staged
from clubmart.sources.tables import read_table, read_tables
from clubmart.sources.warehouse import Warehouse, create_sandbox_warehouse

EXAMPLE_SQL = Path(__file__).with_name("spend_by_manufacturer_and_birth_decade.sql")


def run_analyst_sql(
    spark: SparkSession, data_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run an analyst's SQL file, write the result and return it.

    The file must contain a single read-only query, which can reference the four warehouse tables by
    name. Defaults to the example query in this package.
    """
    return analyst.run_analyst_sql(
        create_sandbox_warehouse(spark, data_dir, *WAREHOUSE_TABLES),
        sql_file or f"file:{EXAMPLE_SQL}",
        new_scratch_path(spark, "analyst-result"),
    )
