"""Hourly job that turns application files into per-hour outputs, quality verdicts and new members."""

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, now, struct
from pyspark.sql.types import StructType

from clubmart.functions.birthdays import parse_compact_date
from clubmart.functions.times import (
    hour_end,
    parse_run_stamp,
    run_stamp,
    format_run_stamp,
    utc,
    utc_hour,
)
from clubmart.operators.frames import union_all
from clubmart.operators.periods import HOUR
from clubmart.plans.applications import quality
from clubmart.plans.applications.cleaning import (
    DEFAULT_RULES,
    ApplicationRules,
    clean_applications,
)
from clubmart.plans.applications.drops import (
    OUTCOMES,
    format_outcome_output,
    parse_application_rows,
    get_outcome_path,
    read_outcomes,
)
from clubmart.plans.members.loading import append_members
from clubmart.scratch import staged
from clubmart.session import run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.csv_folder import (
    CsvFolder,
    parse_records,
    with_landing_time,
    write_csv_folders,
)
from clubmart.sources.tables import (
    FILES_PER_BATCH,
    literal_table,
    read_partitions,
    read_job_output,
    replace_partitions,
)
from clubmart.sources.warehouse import Warehouse
from clubmart.streaming.incremental import limit_listing_parallelism, run_stream

ONBOARDED_HOURS = "ledger/application_hours"
ONBOARDED_RECORDS = "ledger/applications"

_RECORD_SCHEMA = "run_stamp string, file_path string, position long"
_RECEIVED_SCHEMA = f"""
    {_RECORD_SCHEMA}, landed_at timestamp,
    name string, email string, date_of_birth string, mobile_no string
"""
_VERSION = ["run_stamp", "version"]
_VERSION_SCHEMA = "run_stamp string, version int"
_COUNTS_SCHEMA = f"{_VERSION_SCHEMA}, successful long, unsuccessful long"
_VERDICT_SCHEMA = f"{_COUNTS_SCHEMA}, verdict string"


class _RuleOverride(NamedTuple):
    """Validation rules for the run stamps from ``first`` (inclusive) to ``end`` (exclusive)."""

    first: str
    end: str
    rules: ApplicationRules

    def covers(self, stamp: str) -> bool:
        return self.first <= stamp < self.end


@dataclass(frozen=True)
class HourlyApplications:
    """Processes application files by the UTC hour in which they landed.

    A single stream reads each file once and logs its raw records under that hour. An hour's version
    is the number of its logged batches plus its rule overrides. Every hour whose version is newer
    than its latest verdict is validated, written and checked by the quality gate. An interrupted run
    leaves those hours pending, so the next run completes them. See ``csv_folder`` for ``arrivals``
    and ``multi_line``.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    arrivals: DataFrame | None = None
    rules: ApplicationRules = DEFAULT_RULES
    min_ratio: float = quality.MIN_SUCCESS_RATIO
    files_per_batch: int = FILES_PER_BATCH
    multi_line: bool = True

    def run_scheduled(
        self, hour: datetime | str, warehouse: Warehouse | None = None
    ) -> None:
        """Run the job for ``hour`` and, given a warehouse, onboard members from the passing hours.

        Quality gate failures are raised after all writes, so they do not block other hours.
        """
        if warehouse:
            onboard_members(self, warehouse, hour)
        else:
            self.catch_up(hour)
        self.signal_failures(hour)

    def catch_up(self, hour: datetime | str | None = None) -> list[str]:
        """Process all new files and return the run stamps checked by the quality gate.

        If given, ``hour`` is written and checked even without new files, and later hours are deferred
        as incomplete. Other hours without files get only a verdict, so that one file with a very old
        timestamp does not fill the disk with folders.
        """
        folder = CsvFolder(self.spark, self.input_dir, self.multi_line)
        steps = self._hours_with_files, self._log_new_files, self._log_hidden_files
        with limit_listing_parallelism(self.spark):
            file_stamps, *_ = run_concurrently(
                self.spark, [partial(step, folder) for step in steps]
            )
        target_stamp = hour and _hour_stamp(hour)
        output_stamps = set(
            filter(None, [*file_stamps, *self._batches_per_hour(), target_stamp])
        )
        closed_stamps = [
            stamp
            for stamp in _hours_spanned(output_stamps)
            if not target_stamp or stamp <= target_stamp
        ]
        return self._publish_due(closed_stamps, output_stamps, target_stamp)

    def rejudge(
        self, start: datetime | str, end: datetime | str, rules: ApplicationRules
    ) -> list[str]:
        """Revalidate the hours in ``[start, end)`` that have a verdict, and return their run stamps.

        The rule override is persisted first and applies to these hours in every later run, including
        to late-arriving files. Members who are already onboarded are not removed.
        """
        fields = {
            "first": format_run_stamp(start),
            "end": format_run_stamp(end),
            "rules": asdict(rules),
        }
        text = json.dumps(fields, default=date.isoformat)
        existing_overrides = self._corrections()
        override = _parse_rule_override(text)
        if existing_overrides[-1:] != [override]:
            path = f"{self.output_dir}/_corrections/{len(existing_overrides):06d}.json"
            filesystem.create_text(self.spark, path, text)
        affected_stamps = [
            stamp for stamp in sorted(self._gated_versions()) if override.covers(stamp)
        ]
        return self._publish_due(affected_stamps, self._batches_per_hour())

    def signal_failures(self, hour: datetime | str | None = None) -> None:
        """Raise ``QualityGateError`` if ``hour`` failed or another hour has an unreported failure."""
        log_path = f"{self.output_dir}/_signalled"
        reported_df = read_job_output(self.spark, log_path, _VERSION_SCHEMA)
        if hour:
            reported_df = reported_df.filter(col("run_stamp") != _hour_stamp(hour))
        unreported_df = self.versioned_verdicts().join(
            reported_df, _VERSION, "left_anti"
        )
        try:
            quality.enforce_quality_gate(unreported_df)
        except quality.QualityGateError as error:
            versions = (failure[: len(_VERSION)] for failure in error.failures)
            failed_df = literal_table(self.spark, versions, _VERSION_SCHEMA)
            failed_df.coalesce(1).write.parquet(log_path, mode="append")
            raise

    def verdicts(self) -> DataFrame:
        """Read each hour's outcome counts and quality gate verdict."""
        return self.versioned_verdicts().drop("version")

    def versioned_verdicts(self) -> DataFrame:
        """Read each hour's latest counts and verdict, with the ``version`` they apply to."""
        schema = f"gated_at timestamp, {_VERDICT_SCHEMA}"
        verdict_log = read_job_output(self.spark, f"{self.output_dir}/verdicts", schema)
        latest = max_by(struct(*verdict_log.columns[2:]), struct("version", "gated_at"))
        return (
            verdict_log.groupBy("run_stamp")
            .agg(latest.alias("last"))
            .select("run_stamp", "last.*")
        )

    def published(self) -> DataFrame:
        """Read all successful and unsuccessful applications with their run stamp and verdict."""
        verdicts = self.verdicts().select("run_stamp", "verdict")
        return verdicts.join(read_outcomes(self.spark, self.output_dir), "run_stamp")

    def judged_records(self, stamps: Sequence[str]) -> DataFrame:
        """Validate each hour's records against its effective rules. Each must have logged records."""
        overrides = self._corrections()
        partitions_by_rule_set = defaultdict(list, {0: []})
        rule_sets = [self.rules, *(override.rules for override in overrides)]
        for stamp in stamps:
            matching_indices = (
                i for i, override in enumerate(overrides, 1) if override.covers(stamp)
            )
            partitions_by_rule_set[max(matching_indices, default=0)].append(
                f"run_stamp={stamp}"
            )
        schema = StructType.fromDDL(_RECEIVED_SCHEMA)
        return union_all(
            clean_applications(
                read_partitions(self.spark, self._log, partitions, schema), rule_sets[i]
            )
            for i, partitions in partitions_by_rule_set.items()
        )

    @property
    def _log(self) -> str:
        return f"{self.output_dir}/_received"

    def _log_new_files(self, folder: CsvFolder) -> None:
        run_stream(
            folder.stream_records(self.files_per_batch),
            lambda records, batch_id: self._log_batch(
                parse_records(records), str(batch_id)
            ),
            f"{self.output_dir}/_files",
        )

    def _log_hidden_files(self, folder: CsvFolder) -> None:
        """Log each hidden file, which file streams skip, as its own batch keyed by file name."""
        names = folder.hidden_names()
        logged_paths = (
            filesystem.list_matching_paths(self.spark, self._log, "*/batch=hidden-*")
            if names
            else []
        )
        logged_batches = {path.rpartition("=")[2] for path in logged_paths}
        for name in names:
            if (
                batch := f"hidden-{hashlib.sha256(name.encode()).hexdigest()}"
            ) not in logged_batches:
                self._log_batch(folder.hidden_rows([name]), batch)

    def _log_batch(self, csv_rows: DataFrame, batch: str) -> None:
        """Log a batch's raw records idempotently, overwriting any previous attempt."""
        raw_df = parse_application_rows(
            csv_rows, "file_path", "position", "modified_at"
        )
        batch_df = with_landing_time(raw_df, self.arrivals).withColumns(
            {"run_stamp": run_stamp(utc_hour("landed_at")), "batch": lit(batch)}
        )
        replace_partitions(batch_df, self._log, "run_stamp", "batch")

    def _batches_per_hour(self) -> Counter[str]:
        logged_paths = filesystem.list_matching_paths(
            self.spark, self._log, "run_stamp=*/batch=*"
        )
        return Counter(
            path.split("/")[0].removeprefix("run_stamp=") for path in logged_paths
        )

    def _hours_with_files(self, folder: CsvFolder) -> list[str]:
        """List the run stamps of all files, including empty ones, which the stream never emits."""
        hours = folder.landing_times(self.arrivals).select(
            run_stamp(utc_hour("landed_at"))
        )
        return [stamp for (stamp,) in hours.distinct().collect()]

    def _corrections(self) -> list[_RuleOverride]:
        folder = f"{self.output_dir}/_corrections"
        paths = (
            f"{folder}/{name}"
            for name in filesystem.list_matching_paths(self.spark, folder, "*.json")
        )
        return [
            _parse_rule_override(filesystem.read_text(self.spark, path))
            for path in paths
        ]

    def _publish_due(
        self,
        stamps: Sequence[str],
        output_stamps: Collection[str],
        target_stamp: str | None = None,
    ) -> list[str]:
        batch_counts = self._batches_per_hour()
        overrides = self._corrections()
        checked_versions = self._gated_versions()
        pending = {}
        for stamp in stamps:
            version = batch_counts[stamp] + sum(
                override.covers(stamp) for override in overrides
            )
            if stamp == target_stamp or version != checked_versions.get(stamp):
                pending[stamp] = version
        if pending:
            with staged(
                self.judged_records([stamp for stamp in pending if batch_counts[stamp]])
            ) as validated_df:
                self._publish(
                    validated_df,
                    pending,
                    [stamp for stamp in pending if stamp in output_stamps],
                )
        return list(pending)

    def _publish(
        self,
        validated_df: DataFrame,
        versions: Mapping[str, int],
        output_stamps: Collection[str],
    ) -> None:
        """Write the pending outputs first, and only then the verdicts of all hours in ``versions``."""

        def write_outcome(outcome: str) -> None:
            folders = {
                stamp: get_outcome_path(self.output_dir, outcome, stamp)
                for stamp in output_stamps
            }
            write_csv_folders(
                format_outcome_output(validated_df, outcome, "run_stamp"),
                "run_stamp",
                folders,
            )

        write_tasks = [partial(write_outcome, outcome) for outcome in OUTCOMES]
        hourly_counts = quality.count_outcomes(validated_df, "run_stamp")
        count_rows, *_ = run_concurrently(
            self.spark, [hourly_counts.collect, *write_tasks]
        )
        counts = {stamp: outcome_counts for stamp, *outcome_counts in count_rows}
        rows = [
            (stamp, version, *counts.get(stamp, (0, 0)))
            for stamp, version in versions.items()
        ]
        counts_df = literal_table(self.spark, rows, _COUNTS_SCHEMA)
        verdicts = quality.quality_gate(counts_df, self.min_ratio).withColumn(
            "gated_at", now()
        )
        verdicts.coalesce(1).write.parquet(f"{self.output_dir}/verdicts", mode="append")

    def _gated_versions(self) -> dict[str, int]:
        return dict(self.versioned_verdicts().select(*_VERSION).collect())


def _parse_rule_override(text: str) -> _RuleOverride:
    fields = json.loads(text)
    rules = fields["rules"] | {
        "age_cutoff": date.fromisoformat(fields["rules"]["age_cutoff"])
    }
    return _RuleOverride(fields["first"], fields["end"], ApplicationRules(**rules))


def _hour_stamp(timestamp: datetime | str) -> str:
    return format_run_stamp(utc(timestamp).replace(minute=0, second=0, microsecond=0))


def _hours_spanned(stamps: Collection[str]) -> list[str]:
    if not stamps:
        return []
    first = parse_run_stamp(min(stamps))
    last = parse_run_stamp(max(stamps))
    return [
        format_run_stamp(first + offset * HOUR)
        for offset in range((last - first) // HOUR + 1)
    ]


def onboard_members(
    job: HourlyApplications, warehouse: Warehouse, hour: datetime | str | None = None
) -> list[str]:
    """Process new files, then load the successful applicants of every passing hour as members.

    The source records are tracked in the same release, so none is loaded twice, and a late file or a
    rule override adds only new applicants. Returns the run stamps checked by the quality gate.
    """
    checked_stamps = job.catch_up(hour)
    with warehouse.release() as release:
        passed_hours = job.versioned_verdicts().filter(col("verdict") == quality.PASSED)
        onboarded_hours = release.read(ONBOARDED_HOURS, _VERSION_SCHEMA)
        if (
            pending_hours := passed_hours.select(*_VERSION)
            .join(onboarded_hours, _VERSION, "left_anti")
            .collect()
        ):
            stamps = [row.run_stamp for row in pending_hours]
            loaded_df = release.read(ONBOARDED_RECORDS, _RECORD_SCHEMA)
            loaded_df = loaded_df.filter(col("run_stamp") >= min(stamps))
            successful_df = job.judged_records(stamps).filter("success")
            new_applicants = successful_df.join(
                loaded_df, loaded_df.columns, "left_anti"
            ).withColumns(
                {
                    "date_of_birth": parse_compact_date(col("date_of_birth")),
                    "loaded_at": hour_end("landed_at"),
                }
            )
            new_members = append_members(
                release, new_applicants, ["landed_at", "file_path", "position"]
            )
            release.append(ONBOARDED_RECORDS, new_members.select(*loaded_df.columns))
            release.append(
                ONBOARDED_HOURS,
                literal_table(job.spark, pending_hours, _VERSION_SCHEMA),
            )
    return checked_stamps
