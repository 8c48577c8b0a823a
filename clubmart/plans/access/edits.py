"""Audits of data changes against each team's column-level write privileges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from clubmart.operators.joins import lookup_join
from clubmart.plans.access.policy import TEAM_POLICY, Policy
from clubmart.plans.fulfilment.updates import PROTECTED_COLUMNS
from clubmart.plans.warehouse.rules import RULES


def _build_change_struct(
    column_name: str, old_value: Column, new_value: Column
) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        old_value.cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
    )


def audit_column_changes(purchases_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """List each protected purchase value that a logistics update would change."""
    new_columns = [f"new_{column}" for column in PROTECTED_COLUMNS]
    attempts_df = updates_df.dropna("all", subset=new_columns)
    attempts_df = attempts_df.select(
        "update_id", "transaction_id", *new_columns
    ).distinct()
    change_exprs = [
        when(col(new) != col(old), _build_change_struct(old, col(old), col(new)))
        for old, new in zip(PROTECTED_COLUMNS, new_columns)
    ]
    return (
        lookup_join(
            attempts_df,
            purchases_df.select("transaction_id", *PROTECTED_COLUMNS),
            "transaction_id",
        )
        .select("update_id", "transaction_id", inline(array(*change_exprs)))
        .dropna(subset="column_name")
        .select("update_id", "column_name", "transaction_id", "old_value", "new_value")
    )


def audit_table_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    table: str,
    role: str,
    policy: Policy = TEAM_POLICY,
) -> DataFrame:
    """Diff two versions of a warehouse table and flag whether ``role`` may make each change.

    An added or removed row produces one 'insert' or 'delete' with a null column_name. A changed row
    produces one 'update' for each column that differs.
    """
    key_columns = list(RULES[table].unique[0])
    value_columns = [
        name
        for name in before_df.columns
        if name in after_df.columns and name not in key_columns
    ]
    old, new = col("old"), col("new")
    joined_df = before_df.select(
        *key_columns, struct(*value_columns).alias("old")
    ).join(
        after_df.select(*key_columns, struct(*value_columns).alias("new")),
        key_columns,
        "full",
    )
    verb = when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    changed_columns = array(
        *(when(~old[name].eqNullSafe(new[name]), name) for name in value_columns)
    )
    column_name = explode_outer(when(verb == "update", array_compact(changed_columns)))
    is_allowed = policy.allows(role, col("verb"), lit(table), col("column_name"))
    return (
        joined_df.filter(~old.eqNullSafe(new))
        .select(*key_columns, verb.alias("verb"), column_name.alias("column_name"))
        .withColumn("allowed", is_allowed)
    )
