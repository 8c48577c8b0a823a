"""Entry points that run the team access jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.access import datasets, edits, requests
from clubmart.schemas import WAREHOUSE_TABLES
from clubmart.scratch import new_scratch_path
from clubmart.sources.tables import read_table, read_tables
from clubmart.sources.warehouse import create_sandbox_warehouse


def publish_team_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each team's dataset and list the tables it contains.

    Returns one row per team and table, read back from the output. Only analytics gets member data.
    """
    output_dir = new_scratch_path(spark, "team-datasets")
    warehouse = create_sandbox_warehouse(spark, data_dir, *WAREHOUSE_TABLES)
    datasets.publish_team_datasets(warehouse, output_dir)
    return datasets.build_dataset_inventory(spark, output_dir)


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every logged request as allowed or denied.

    The log does not record the database's response. A request is allowed if the user's roles at
    request time cover all of its targets.
    """
    log_df = read_table(spark, data_dir, "access_log")
    return requests.audit_access(log_df, requests.get_role_changes(log_df)).drop(
        "logged_at"
    )


def role_membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each user belonged to each team.

    Returns one row per period, with a null ``valid_to`` while it is open. Supports point-in-time
    lookups of user privileges.
    """
    return requests.role_membership_periods(read_table(spark, data_dir, "access_log"))


def unused_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report privilege usage for current team members.

    Returns one row per user and verb. A privilege that was never used is a candidate for removal.
    """
    return requests.unused_privileges(read_table(spark, data_dir, "access_log"))


def audit_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logistics updates that would change protected purchase columns.

    Returns one row per update and column, with the current and requested values. Such attempts
    indicate a faulty or compromised client.
    """
    tables = read_tables(spark, data_dir, "purchases", "purchase_updates")
    return edits.audit_column_changes(*tables)
