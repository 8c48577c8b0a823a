"""Initial warehouse load, with table constraints enforced."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from clubmart.operators.constraints import (
    ConstraintError,
    judge,
    build_key_probe,
    reject_orphans,
)
from clubmart.operators.frames import union_all
from clubmart.plans.warehouse.analyst import register_views
from clubmart.plans.warehouse.rules import RULES
from clubmart.session import run_concurrently
from clubmart.sources.warehouse import Release, Warehouse

BUILD_REPORT = "ledger/build"

# Tables in each step reference only tables loaded in earlier steps.
LOAD_STEPS = (("members", "catalog_items"), ("purchases",), ("purchase_lines",))


def table_row_counts(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias(count_col))
        for name, df in tables.items()
    )


def build_warehouse(
    warehouse: Warehouse,
    inputs: Mapping[str, DataFrame],
    now: datetime | str | None = None,
) -> DataFrame:
    """Load the four tables from ``inputs``, register them as views and return their row counts.

    Rows that violate a constraint or reference a row that was not loaded are quarantined with a
    rejection reason. The load is idempotent: the report is published with the tables, so a rerun
    loads nothing and returns the same report. Raises ``ConstraintError`` if other jobs have already
    populated the warehouse, because the input keys would identify different rows there.
    """
    with warehouse.release() as release:
        if BUILD_REPORT not in release:
            _load_tables(release, inputs, now)
    snapshot = warehouse.snapshot()
    register_views(warehouse.spark, snapshot.tables())
    return snapshot.read(BUILD_REPORT)


def _load_tables(
    release: Release, inputs: Mapping[str, DataFrame], now: datetime | str | None
) -> None:
    if populated := [
        name for name in RULES if name in release and not release.read(name).isEmpty()
    ]:
        raise ConstraintError(
            f"A warehouse is built first, but this one has rows in {populated}"
        )
    probes = {
        name: build_key_probe(inputs[name], rules) for name, rules in RULES.items()
    }
    checks = [
        partial(judge, inputs[name], RULES[name], now, probes[name]) for name in RULES
    ]
    validated_dfs = dict(zip(RULES, run_concurrently(release.spark, checks)))

    def load_table(name: str) -> None:
        checked_df = reject_orphans(
            validated_dfs[name], RULES[name], release.read, probes[name]
        )
        release.append_judged(name, checked_df)

    for step in LOAD_STEPS:
        run_concurrently(release.spark, [partial(load_table, name) for name in step])

    # These counts come from the Parquet footers of the files just written.
    counts = (
        release.read(table).agg(lit(name).alias("table_name"), count("*").alias(column))
        for name in RULES
        for table, column in ((name, "loaded"), (f"quarantine/{name}", "refused"))
    )
    loaded = F.sum("loaded").alias("loaded_rows")
    rejected = F.sum("refused").alias("refused_rows")
    total = (F.sum("loaded") + F.sum("refused")).alias("input_rows")
    release.append(
        BUILD_REPORT,
        union_all(counts).groupBy("table_name").agg(total, loaded, rejected),
    )
