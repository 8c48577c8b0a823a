"""Entry points that run the fulfilment jobs and reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.fulfilment import shipments
from clubmart.sources.tables import read_table, read_tables
from clubmart.sources.warehouse import create_sandbox_warehouse


def shipment_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the weight of each purchase that has an update from logistics.

    Returns one row per matching purchase, with its stored weight and no member data.
    """
    tables = read_tables(spark, data_dir, "purchases", "purchase_updates")
    return shipments.shipment_weight_lookup(*tables)


def pending_shipment_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment manifest for pending purchases.

    Returns one row per pending purchase, with its weight, line count, unit count and heaviest line
    item, which are used to choose the packaging.
    """
    tables = read_tables(
        spark, data_dir, "purchases", "purchase_lines", "catalog_items"
    )
    return shipments.pending_shipment_manifest(*tables)


def fulfilment_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total weight of open purchases at the end of each day.

    Returns one row per day, including days with no activity. A rising backlog means that purchases
    are created faster than logistics completes them.
    """
    return shipments.fulfilment_backlog_daily(read_table(spark, data_dir, "purchases"))


def approx_shipment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of shipment weight and time to completion.

    Returns one row per sales month, for capacity planning. Durations include only completed
    purchases whose completion time is at or after the transaction time.
    """
    return shipments.approx_shipment_quantiles(read_table(spark, data_dir, "purchases"))
