"""Helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from clubmart.functions.times import utc
from clubmart.operators.skew import HOT_KEY_ROWS_SETTING
from clubmart.schemas import SCHEMAS

# Force large-scale query plans on small data: salted keys, no broadcasts, no partition coalescing.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_PARSERS_BY_TYPE = {
    TimestampType: utc,
    DateType: date.fromisoformat,
    DecimalType: Decimal,
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    """Raise ``SimulatedCrash`` to abort the calling job."""
    raise SimulatedCrash("stopped on purpose")


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def arrow_table(schema, rows):
    """Build an Arrow table from tuples, parsing timestamps, dates and decimals given as strings.

    ``schema`` is the name of an input table or a DDL string.
    """
    spark_schema = (SCHEMAS.get(schema) or StructType.fromDDL(schema)).toNullable()

    def parse_value(field, value):
        parser = _PARSERS_BY_TYPE.get(type(field.dataType))
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {
            field.name: parse_value(field, value)
            for field, value in zip(spark_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples. See ``arrow_table`` for the accepted inputs."""
    return spark.createDataFrame(arrow_table(schema, rows))


def populate_warehouse(warehouse, **tables):
    """Replace the named warehouse tables with the given rows in a single release."""
    with warehouse.release() as release:
        for name, rows in tables.items():
            release.replace(name, make_df(warehouse.spark, name, rows).coalesce(1))


def member(
    member_id, membership_id="Tan_1", first_name="Ada", email="", mobile_no="12345678"
):
    """Build a synthetic member row."""
    date_of_birth = "1990-01-05"
    loaded_at = "2026-01-01"
    return (
        member_id,
        membership_id,
        first_name,
        "Tan",
        email,
        date_of_birth,
        mobile_no,
        True,
        loaded_at,
    )


def make_purchase(
    transaction_id, member_id=1, at="2026-01-01", price="1.00", status="pending"
):
    """Build a purchase row with a total weight of 1 kg."""
    return transaction_id, member_id, at, price, "1.000", status, None


def make_upload(
    upload_id, content, at="2026-07-01", channel="api", content_type="image/png"
):
    """Build an image upload row with no arrival delay."""
    return (
        upload_id,
        f"photo {upload_id}",
        1,
        channel,
        at,
        at,
        content_type,
        content,
        None,
    )


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, keyed by path."""
    paths = Path(str(folder).removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def _plain(value):
    if isinstance(value, datetime):
        return utc(value)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, list):
        return tuple(map(_plain, value))
    return value


def _to_tuples(table):
    return [_plain(record) for record in table.to_pylist()]


def collect_rows(df, *columns):
    """Collect a DataFrame, or selected columns, as a list of tuples, preserving row order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(df, *columns):
    """Collect a DataFrame, or selected columns, as a multiset of tuples."""
    return Counter(collect_rows(df, *columns))


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    schema = df.schema.toNullable().toDDL()
    assert collect_multiset(df) == Counter(_to_tuples(arrow_table(schema, expected)))


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Check that a DataFrame has the columns and rows that DuckDB computes for ``sql``."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    actual_rows = collect_multiset(df)
    expected_rows = Counter(_to_tuples(expected))
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not (extra or missing), f"Rows too many: {extra}. Rows missing: {missing}"


def write_files(folder, files):
    """Write ``{relative path: text}`` without newline translation and return the folder as a string."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)
