"""Bulk load accepted applications into the members table, atomically per file."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, size, when

from clubmart.functions.birthdays import parse_compact_date
from clubmart.functions.text import ascii_lower
from clubmart.functions.times import utc
from clubmart.operators.constraints import (
    first_reason,
    require_none,
    row_rejection_reason,
)
from clubmart.operators.frames import fill_zeros
from clubmart.operators.joins import lookup_join
from clubmart.operators.ordered import assign_surrogate_keys, get_max_key
from clubmart.plans.applications.cleaning import SUCCESSFUL_FIELDS
from clubmart.plans.warehouse.rules import RULES
from clubmart.schemas import MEMBERS
from clubmart.scratch import materialize, scratch_table
from clubmart.session import run_concurrently
from clubmart.sources.csv_folder import CsvFolder, drop_header_rows, field_at
from clubmart.sources.warehouse import Release, Warehouse

LOADED_FILES = "ledger/member_files"
_LOADED_FILES_SCHEMA = "file_path string, loaded_rows long, first_member_id long"


def append_members(
    release: Release, new_members: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append members with surrogate keys assigned in ``order_by`` order; return the keyed rows.

    This is not an upsert: every row is inserted. ``new_members`` must contain the table's non-key
    columns. If any row violates a table constraint, ``ConstraintError`` aborts the release.
    """
    max_key = get_max_key("member_id", release.read("members"))
    keyed = assign_surrogate_keys(new_members, "member_id", order_by, after=max_key)
    rejection_reasons = keyed.select(
        *order_by, row_rejection_reason(keyed, RULES["members"]).alias("refusal")
    )
    run_concurrently(
        release.spark,
        [
            partial(
                require_none,
                rejection_reasons.dropna(subset="refusal"),
                "New members break a rule",
            ),
            partial(release.append, "members", keyed.select(*MEMBERS.names)),
        ],
    )
    return keyed


def parse_member_records(csv_rows: DataFrame) -> DataFrame:
    """Parse CSV fields by position into typed columns and set ``problem`` on invalid records."""
    raw_columns = {
        name: field_at(index) for index, name in enumerate(SUCCESSFUL_FIELDS)
    }
    above_18_text = ascii_lower(raw_columns["above_18"])
    typed_columns = {
        **raw_columns,
        "date_of_birth": parse_compact_date(raw_columns["date_of_birth"]),
        "above_18": when(above_18_text.isin("true", "false"), above_18_text == "true"),
    }
    rejection_reason = first_reason(
        {
            "field_count": size("fields") != len(SUCCESSFUL_FIELDS),
            "empty_field": array_contains("fields", ""),
            "date_of_birth": col("date_of_birth").isNull(),
            "mobile_no": RULES["members"].values["mobile_no"].broken_by("mobile_no"),
            "above_18": col("above_18").isNull(),
        }
    )
    return (
        drop_header_rows(csv_rows)
        .drop("header")
        .withColumns(typed_columns)
        .withColumn("problem", rejection_reason)
    )


def load_member_files(
    warehouse: Warehouse,
    input_dir: str,
    arrivals: DataFrame | None = None,
    now: datetime | str | None = None,
) -> DataFrame:
    """Append a directory's member files to the members table and report on each new file.

    An invalid record causes its whole file to be rejected and is written to
    ``quarantine/member_files``. loaded_at is the file's arrival time if ``arrivals`` is given,
    otherwise the load time. Keys are assigned in order of loaded_at, file_path and position in the
    file. Loaded files are recorded in the same release as their members, so no file is ever loaded
    twice or partially.
    """
    folder = CsvFolder(warehouse.spark, input_dir, dot_files=True)
    if arrivals is None:
        load_time = lit(utc(now or datetime.now(timezone.utc)))
        input_files = folder.files().withColumn("loaded_at", load_time)
    else:
        input_files = folder.landing_times(arrivals).withColumnRenamed(
            "landed_at", "loaded_at"
        )

    with warehouse.release() as release:
        ledger = release.read(LOADED_FILES, _LOADED_FILES_SCHEMA)
        new_rows = lookup_join(folder.rows(), ledger, "file_path", "left_anti")
        records = materialize(parse_member_records(new_rows))
        files = scratch_table(
            _validate_files(input_files.join(ledger, "file_path", "left_anti"), records)
        )

        valid_files = files.filter("status = 'loaded'").select("file_path", "loaded_at")
        new_members = lookup_join(
            records.drop("fields", "problem"), valid_files, "file_path"
        )
        inserted = append_members(
            release, new_members, ["loaded_at", "file_path", "position"]
        )
        inserted_per_file = inserted.groupBy("file_path").agg(
            count("*").alias("loaded_rows"), F.min("member_id").alias("first_member_id")
        )
        invalid_records = records.dropna(subset="problem").select(
            "file_path", "position", "fields", "problem"
        )
        loaded_files, _ = run_concurrently(
            warehouse.spark,
            [
                partial(release.append, LOADED_FILES, inserted_per_file),
                partial(release.quarantine, "member_files", invalid_records),
            ],
        )

    report = fill_zeros(files.join(loaded_files, "file_path", "left"), "loaded_rows")
    return report.select("file_path", "records", "bad_records", "loaded_rows", "status")


def _validate_files(files: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("file_path").agg(
        count("*").alias("records"), count("problem").alias("bad_records")
    )
    file_stats = fill_zeros(
        files.join(counts, "file_path", "left"), "records", "bad_records"
    )
    status = when(col("bad_records") == 0, "loaded").otherwise("refused")
    return file_stats.withColumn("status", status)
