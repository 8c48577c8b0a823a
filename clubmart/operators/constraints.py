"""Data quality checks for not-null, value, unique key and foreign key constraints.

Each check has a summary form that counts violations and a detail form that returns them.
``judge`` and ``reject_orphans`` apply all of a table's rules and record a reason for every rejected
row. They can share a sampler from ``build_key_probe`` with ``reject_existing_keys``, so that one
scan finds all hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from clubmart.functions.amounts import or_zero
from clubmart.functions.times import utc
from clubmart.operators.joins import flag_matches, lookup_join
from clubmart.operators.sizes import materialize_for_size_stats
from clubmart.operators.skew import (
    KeySampler,
    MultiKeySampler,
    estimate_key_distribution,
)

# Sentinel default value that resolves to the load timestamp.
LOAD_TIME = object()


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a constraint."""


@dataclass(frozen=True)
class ValueRule:
    """A check constraint on a single column. As in SQL, nulls pass."""

    name: str
    holds: Callable[[Column], Column]

    def broken_by(self, column: str) -> Column:
        """Return a predicate that is true where the column's value violates the rule."""
        return col(column).isNotNull() & ~self.holds(col(column))


@dataclass(frozen=True)
class TableRules:
    """A table's constraints and defaults. Non-nullable columns in ``schema`` are required."""

    schema: StructType
    unique: Sequence[Sequence[str]] = ()
    values: Mapping[str, ValueRule] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)


def first_reason(reasons: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(cond, lit(reason)) for reason, cond in reasons.items()))


def all_reasons(reasons: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or '' if there are none."""
    return concat_ws(",", *(when(cond, lit(name)) for name, cond in reasons.items()))


def apply_defaults(
    rows: DataFrame, rules: TableRules, now: datetime | str | None = None
) -> DataFrame:
    """Select the schema's columns, filling missing ones with defaults. Explicit nulls are kept."""
    load_time = utc(now or datetime.now(timezone.utc))

    def get_default(name: str) -> Column:
        value = rules.defaults.get(name)
        return lit(load_time if value is LOAD_TIME else value).cast(
            rules.schema[name].dataType
        )

    input_cols = set(rows.columns)
    return rows.select(
        *(
            name if name in input_cols else get_default(name).alias(name)
            for name in rules.schema.names
        )
    )


def count_null_violations(rows: DataFrame, required: Mapping[str, Column]) -> DataFrame:
    """Count, in one pass, the rows where each column is required and how many of them are null."""
    return _count_per_column(
        rows,
        {
            name: {"checked_rows": cond, "null_rows": cond & col(name).isNull()}
            for name, cond in required.items()
        },
    )


def find_null_violations(rows: DataFrame, required: Mapping[str, Column]) -> DataFrame:
    """Return one row per missing required value, identified by ``column_name``."""
    null_conditions = {
        name: cond & col(name).isNull() for name, cond in required.items()
    }
    return _explode_violations(rows, null_conditions)


def count_value_violations(
    rows: DataFrame, value_rules: Mapping[str, ValueRule]
) -> DataFrame:
    """Count each column's non-null values and rule violations in one pass."""
    return _count_per_column(
        rows,
        {
            name: {
                "checked_values": col(name).isNotNull(),
                "violations": rule.broken_by(name),
            }
            for name, rule in value_rules.items()
        },
    )


def find_value_violations(
    rows: DataFrame, value_rules: Mapping[str, ValueRule]
) -> DataFrame:
    """Return one row per value rule violation, with ``column_name`` and ``rule``."""
    violations = _explode_violations(
        rows, {name: rule.broken_by(name) for name, rule in value_rules.items()}
    )
    rule_names = (
        when(col("column_name") == name, rule.name)
        for name, rule in value_rules.items()
    )
    return violations.withColumn("rule", coalesce(*rule_names))


def summarize_key_uniqueness(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarise a key in one row: distinct_keys, repeated_keys and rows_affected."""
    is_duplicate = col("row_count") > 1
    return _count_rows_per_key(rows, key).agg(
        count("*").alias("distinct_keys"),
        count_if(is_duplicate).alias("repeated_keys"),
        or_zero(F.sum(when(is_duplicate, col("row_count")))).alias("rows_affected"),
    )


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], probe: KeySampler | None = None
) -> DataFrame:
    """Return the duplicate key values with their ``row_count``."""
    return _count_rows_per_key(rows, key, probe).filter(col("row_count") > 1)


def find_orphan_keys(rows: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return non-null keys missing from the distinct ``parent_keys``, with their ``row_count``."""
    key = parent_keys.columns
    return _count_rows_per_key(rows, key).join(parent_keys, key, "left_anti")


def row_rejection_reason(rows: DataFrame, rules: TableRules) -> Column:
    """Return a row's first violation, checking required values before types and value rules."""
    required = (column.name for column in rules.schema if not column.nullable)
    reasons = {f"missing {name}": isnull(name) for name in required}
    for column in rules.schema:
        name = column.name
        cast_value = col(name).try_cast(column.dataType)
        if rows.schema[name].dataType != column.dataType:
            reasons[f"{name} does not fit its type"] = isnotnull(name) & isnull(
                cast_value
            )
        if rule := rules.values.get(name):
            reasons[f"{name} is not {rule.name}"] = ~rule.holds(cast_value)
    return first_reason(reasons)


def build_key_probe(
    source: DataFrame | KeySampler,
    rules: TableRules,
    sampler_cls: type[MultiKeySampler] = MultiKeySampler,
) -> KeySampler:
    """Build one sampler for all unique and foreign keys, or return ``source`` if it is one."""
    if isinstance(source, KeySampler):
        return source
    return sampler_cls(
        _cast_to_schema(source, rules),
        [*rules.unique, *([key] for key in rules.parents)],
    )


def judge(
    rows: DataFrame,
    rules: TableRules,
    now: datetime | str | None = None,
    probe: KeySampler | None = None,
) -> DataFrame:
    """Cast rows to the table's schema and add ``refusal``: the first violated rule, or null.

    All rows with a duplicate key are rejected, as there is no way to tell which is correct. Foreign
    keys are left to ``reject_orphans``, because the parent tables must be loaded first.
    """
    with_defaults = apply_defaults(rows, rules, now)
    validated = with_defaults.select(
        *(col(column.name).try_cast(column.dataType) for column in rules.schema),
        row_rejection_reason(with_defaults, rules).alias("refusal"),
    )
    probe = probe or build_key_probe(rows, rules)
    valid_rows = validated.filter("refusal IS NULL")
    for key in rules.unique:
        duplicate_keys = materialize_for_size_stats(
            find_duplicate_keys(valid_rows, key, probe)
        )
        flagged = flag_matches(validated, duplicate_keys, key, "_found", probe)
        validated = _mark_rejected(flagged, "_found", f"repeated {' and '.join(key)}")
    return validated


def reject_existing_keys(
    validated: DataFrame,
    rules: TableRules,
    target: DataFrame,
    source: DataFrame | KeySampler,
) -> DataFrame:
    """Reject rows whose unique key exists in ``target``, sampling ``source`` for hot keys."""
    probe = build_key_probe(source, rules)
    for key in rules.unique:
        flagged = _flag_existing_keys(validated, target, key, probe)
        validated = _mark_rejected(flagged, "_found", f"repeated {' and '.join(key)}")
    return validated


def reject_orphans(
    validated: DataFrame,
    rules: TableRules,
    read_parent: Callable[[str], DataFrame],
    source: DataFrame | KeySampler,
) -> DataFrame:
    """Reject rows whose foreign key has no parent row, sampling ``source`` for hot keys."""
    probe = build_key_probe(source, rules)
    for key, parent in rules.parents.items():
        flagged = _flag_existing_keys(validated, read_parent(parent), [key], probe)
        validated = _mark_rejected(flagged, "_found IS NULL", f"unknown {key}")
    return validated


def require_none(violations: DataFrame, problem: str) -> None:
    """Raise ``ConstraintError`` with a few examples, unless ``violations`` is empty."""
    if examples := violations.take(3):
        raise ConstraintError(f"{problem}, for example {examples}")


def _cast_to_schema(rows: DataFrame, rules: TableRules) -> DataFrame:
    casts = (col(column.name).try_cast(column.dataType) for column in rules.schema)
    return apply_defaults(rows, rules).select(*casts)


def _flag_existing_keys(
    validated: DataFrame, table: DataFrame, key: Sequence[str], probe: KeySampler
) -> DataFrame:
    # Keys in a stored table are already unique, so no deduplication is needed.
    existing_keys = table.select(*key, lit(True).alias("_found"))
    return lookup_join(validated, existing_keys, key, "left", probe).select(
        *validated.columns, "_found"
    )


def _mark_rejected(flagged: DataFrame, condition: str, reason: str) -> DataFrame:
    rejection_reason = coalesce("refusal", when(expr(condition), reason))
    return flagged.withColumn("refusal", rejection_reason).drop("_found")


def _count_rows_per_key(
    rows: DataFrame, key: Sequence[str], probe: KeySampler | None = None
) -> DataFrame:
    """Count rows per non-null key, with a bounded number of keys per task.

    Large tables are repartitioned first, because map-side aggregation would hold all of a file's
    keys in memory. Only the few hot keys are aggregated before the shuffle.
    """

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(count("*").alias("row_count"))

    keys_df = rows.select(*key).dropna()
    distribution = estimate_key_distribution(keys_df if probe is None else probe, key)
    if distribution.tasks is None or distribution.is_hot is None:
        return count_by_key(distribution.deal(keys_df, key))
    non_hot_df = keys_df.filter(~distribution.is_hot)
    hot_df = keys_df.filter(distribution.is_hot)
    return count_by_key(distribution.deal(non_hot_df, key)).union(count_by_key(hot_df))


def _count_per_column(
    rows: DataFrame, conditions: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    counts = [
        struct(
            lit(column).alias("column_name"),
            *(count_if(condition).alias(name) for name, condition in metrics.items()),
        )
        for column, metrics in conditions.items()
    ]
    return rows.agg(array(*counts).alias("counts")).select(inline("counts"))


def _explode_violations(rows: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    columns = all_reasons(conditions)
    return rows.filter(columns != "").withColumn(
        "column_name", explode(split(columns, ","))
    )
