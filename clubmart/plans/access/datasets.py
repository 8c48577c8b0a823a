"""Per-team datasets, so that one directory permission grants access to exactly a team's tables.

Each dataset is a standalone warehouse that can be opened with ``Warehouse`` or the ``sql`` command.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clubmart.operators.frames import union_all
from clubmart.plans.access.policy import TEAM_POLICY, Policy
from clubmart.session import run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.tables import empty_table
from clubmart.sources.warehouse import Warehouse

_INVENTORY_SCHEMA = (
    "team string, table_name string, row_count long, column_names string"
)


def publish_team_datasets(
    warehouse: Warehouse,
    output_dir: str,
    teams: Sequence[str] | None = None,
    policy: Policy = TEAM_POLICY,
) -> None:
    """Sync each team's dataset, ``<output_dir>/<team>``, with the latest warehouse release.

    The copy is incremental, and each team's tables are updated in one atomic release.
    """
    snapshot = warehouse.snapshot()

    def publish(team: str) -> None:
        with Warehouse(warehouse.spark, f"{output_dir}/{team}").release() as dataset:
            dataset.mirror(
                snapshot, policy.readable_tables(team, snapshot.table_names())
            )

    selected_teams = policy.roles if teams is None else teams
    run_concurrently(
        warehouse.spark, [partial(publish, team) for team in selected_teams]
    )


def find_unauthorized_copies(
    spark: SparkSession, output_dir: str, policy: Policy = TEAM_POLICY
) -> list[str]:
    """List the published table directories that their team is no longer authorized to read."""
    team_tables = (
        path.split("/")
        for path in filesystem.list_matching_paths(spark, output_dir, "*/[^_]*")
    )
    return [
        f"{output_dir}/{team}/{table_name}"
        for team, table_name in team_tables
        if not policy.readable_tables(team, [table_name])
    ]


def build_dataset_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Report the row count and column names of every table in each team's dataset."""
    inventory_dfs = [empty_table(spark, _INVENTORY_SCHEMA)]
    for team in filesystem.list_matching_paths(spark, output_dir, "*"):
        dataset = Warehouse(spark, f"{output_dir}/{team}").snapshot()
        for table_name in dataset.table_names():
            df = dataset.read(table_name)
            agg_exprs = (
                lit(team),
                lit(table_name),
                count("*"),
                lit(",".join(df.columns)),
            )
            inventory_dfs.append(df.agg(*agg_exprs).toDF(*inventory_dfs[0].columns))
    return union_all(inventory_dfs)
