"""Load the batch application job's outputs into the members table, by run stamp."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clubmart.functions.times import parse_run_stamp
from clubmart.operators.joins import lookup_join
from clubmart.plans.applications.drops import (
    extract_run_stamp,
    list_completed_run_stamps,
)
from clubmart.plans.members.loading import append_members, parse_member_records
from clubmart.scratch import staged
from clubmart.sources.csv_folder import read_subfolders
from clubmart.sources.tables import literal_table
from clubmart.sources.warehouse import Release, Warehouse

LOADED_RUN_STAMPS = "ledger/member_stamps"
_REPORT_SCHEMA = "run_stamp string, records long, bad_records long, status string"

log = logging.getLogger(__name__)


def load_completed_runs(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Append the successful applications from every completed run that is not loaded yet.

    Loading is idempotent per run stamp rather than per file, so rewritten output adds no duplicate
    members. An invalid record rejects its whole run and is written to ``quarantine/member_files``.
    Earlier runs get lower surrogate keys. A member's loaded_at is the run stamp parsed as UTC, or
    the current time if parsing fails. Returns each run's status: 'loaded', 'skipped' or 'refused'.
    """
    spark = warehouse.spark
    stamps = list_completed_run_stamps(spark, output_dir, "successful")
    if not stamps:
        log.warning("There is no completely written output in %s", output_dir)
    with warehouse.release() as release:
        loaded_stamps = {
            row.run_stamp
            for row in release.read(LOADED_RUN_STAMPS, _REPORT_SCHEMA).collect()
        }
        report = [
            (stamp, None, None, "skipped") for stamp in stamps if stamp in loaded_stamps
        ]
        if pending_stamps := [stamp for stamp in stamps if stamp not in loaded_stamps]:
            report += _load_runs(release, output_dir, pending_stamps)
    return literal_table(spark, sorted(report), _REPORT_SCHEMA)


def _load_runs(release: Release, output_dir: str, stamps: list[str]) -> list[tuple]:
    spark = release.spark
    folders = [f"applications_successful_{stamp}" for stamp in stamps]
    parsed = parse_member_records(
        read_subfolders(spark, f"{output_dir}/successful", folders)
    )
    with staged(
        parsed.withColumn("run_stamp", extract_run_stamp("file_path"))
    ) as records:
        count_rows = (
            records.groupBy("run_stamp").agg(count("*"), count("problem")).collect()
        )
        counts_by_run = dict.fromkeys(stamps, (0, 0)) | {
            stamp: counts for stamp, *counts in count_rows
        }
        report = [
            (stamp, total, invalid, "refused" if invalid else "loaded")
            for stamp, (total, invalid) in counts_by_run.items()
        ]
        valid_runs = [row for row in report if row[-1] == "loaded"]
        load_time_rows = [
            (stamp, _resolve_load_time(stamp)) for stamp, *_ in valid_runs
        ]
        load_times = literal_table(
            spark, load_time_rows, "run_stamp string, loaded_at timestamp"
        )
        valid_records = lookup_join(
            records.drop("fields", "problem"), load_times, "run_stamp"
        )
        append_members(
            release, valid_records, ["loaded_at", "run_stamp", "file_path", "position"]
        )
        release.append(
            LOADED_RUN_STAMPS, literal_table(spark, valid_runs, _REPORT_SCHEMA)
        )
        invalid = records.dropna(subset="problem").select(
            "file_path", "position", "fields", "problem"
        )
        release.quarantine("member_files", invalid)
    return report


def _resolve_load_time(stamp: str) -> datetime:
    try:
        return parse_run_stamp(stamp)
    except ValueError:
        return datetime.now(timezone.utc)
