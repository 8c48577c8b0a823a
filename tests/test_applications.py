"""Tests for the batch, hourly and backfill application jobs. All applicant data is synthetic."""

import csv
import os
from datetime import date
from pathlib import Path

import pytest

from clubmart.functions.times import utc
from clubmart.plans.applications import backfill, cleaning, drops, quality
from clubmart.sources import csv_folder, filesystem
from clubmart.streaming import applications as hourly_run
from clubmart.streaming.applications import HourlyApplications, onboard_members
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_file_mtimes,
    populate_warehouse,
    make_df,
    member,
    get_physical_plan,
    collect_rows,
    stop,
    write_files,
)

HEADER = "name,email,date_of_birth,mobile_no\n"
ADA = "Dr. Ada Tan,ada@x.com,1990/01/05,01234567\n"
MINOR = "Bo Li,bo@x.net,07/03/2016,71234567\n"
ADA_ID = "Tan_a2ba9"


def read_outcome(output_dir, outcome, stamp):
    """Read an outcome folder with the ``csv`` module and return its header and sorted records."""
    headers, records = set(), []
    for path in Path(drops.get_outcome_path(output_dir, outcome, stamp)).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return header, sorted(records)


def write_landing_file(folder, name, text, arrival_time):
    """Write a file to the landing folder with its mtime set to ``arrival_time`` on 2026-07-05."""
    write_files(folder, {name: text})
    os.utime(Path(folder, name), (0, utc(f"2026-07-05 {arrival_time}").timestamp()))


def test_batch_writes_both_outcomes_and_overwrites_only_its_run_stamp(spark, tmp_path):
    reordered_csv = 'mobile_no,note,name,email\r\n1,x,"Li, ""Bo"" Wu"," a\n@x "\r\n'
    files = {"a.csv": HEADER + ADA + ADA + MINOR, "b.csv": reordered_csv}
    input_dir = write_files(tmp_path / "in", files)
    out = str(tmp_path / "out")
    accepted = [[ADA_ID, "Ada", "Tan", "ada@x.com", "19900105", "01234567", "True"]] * 2
    rejected = [
        ["Bo", "Li", "bo@x.net", "20160703", "71234567", "False"],
        ["Li,", '"Bo" Wu', "a\n@x", "", "1", "False"],
    ]

    assert drops.process_application_batch(spark, input_dir, out, "first") == (
        "first",
        2,
        2,
    )
    assert read_outcome(out, "unsuccessful", "first") == (
        cleaning.UNSUCCESSFUL_FIELDS,
        rejected,
    )
    default_stamp = drops.process_application_batch(spark, input_dir, out).run_stamp

    empty_dir = write_files(tmp_path / "empty", {})
    assert drops.process_application_batch(spark, empty_dir, out, "first") == (
        "first",
        0,
        0,
    )
    assert read_outcome(out, "successful", "first") == (cleaning.SUCCESSFUL_FIELDS, [])
    assert read_outcome(out, "unsuccessful", "first") == (
        cleaning.UNSUCCESSFUL_FIELDS,
        [],
    )
    assert read_outcome(out, "successful", default_stamp) == (
        cleaning.SUCCESSFUL_FIELDS,
        accepted,
    )


def test_resolves_columns_per_file_and_reports_header_drift(spark, tmp_path):
    drifted_header = "name,mail,date_of_birth,mobile_no"
    files = {
        "a.csv": HEADER + ADA + MINOR,
        "b.csv": HEADER,
        "c.csv": f"{drifted_header}\r\n{ADA}",
    }
    folder = write_files(tmp_path / "in", files | {"d.csv": ""})
    assert_rows(
        drops.read_application_files(spark, folder).select("file_path", "email"),
        [("in/a.csv", "ada@x.com"), ("in/a.csv", "bo@x.net"), ("in/c.csv", None)],
    )
    expected_header = HEADER.strip()
    assert_rows(
        drops.report_header_drift(spark, folder),
        [
            (expected_header, 2, 2, 1, ""),
            (drifted_header, 1, 1, 0, "email"),
            ("", 1, 0, 0, expected_header),
        ],
    )


def test_rejects_path_traversal_in_run_stamp():
    with pytest.raises(ValueError, match="run stamp"):
        drops.get_outcome_path("out", "successful", "/../..")


def test_cleaning_applies_custom_rules_without_shuffling(spark):
    raw_df = make_df(
        spark,
        "name string, email string, date_of_birth string, mobile_no string",
        [("Bo Li", "bo@x.org", "2008-01-01", "123")],
    )
    assert_rows(
        cleaning.clean_applications(raw_df).select("reasons"),
        [("under_18,mobile,email",)],
    )
    rules = cleaning.ApplicationRules(
        age_cutoff=date(2026, 1, 1), email_endings=[".org"], mobile_digits=3
    )
    cleaned_df = cleaning.clean_applications(raw_df, rules)
    assert_rows(cleaned_df.select("success"), [(True,)])
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_quality_gate_passes_at_exactly_two_percent_success_rate(spark):
    counts_df = make_df(
        spark, "successful long, unsuccessful long", [(0, 0), (1, 50), (1, 49)]
    )
    result_df = quality.quality_gate(counts_df)
    assert collect_rows(result_df, "verdict") == [
        ("empty",),
        ("low_ratio",),
        ("passed",),
    ]
    quality.enforce_quality_gate(result_df.filter("unsuccessful = 49"))
    with pytest.raises(quality.QualityGateError, match="2 batch"):
        quality.enforce_quality_gate(result_df)


def test_backfill_overwrites_both_outcomes_only_for_requested_hours(spark, tmp_path):
    def make_application(application_id, drop_hour, arrival_time):
        timestamps = f"2026-07-03 {drop_hour}", f"2026-07-03 {arrival_time}"
        return (
            application_id,
            *timestamps,
            "Ada Tan",
            "ada@x.com",
            "1990-01-05",
            "01234567",
        )

    times = [
        ("01:00", "01:59"),
        ("01:00", "02:00"),
        ("02:00", "02:30"),
        ("02:00", "09:00"),
    ]
    raw_df = make_df(
        spark,
        "applications",
        [make_application(n, *pair) for n, pair in enumerate(times)],
    )
    store_dir = str(tmp_path)
    backfill.write_scheduled_outputs(raw_df, store_dir)
    other_hour_mtimes = get_file_mtimes(tmp_path / "run_stamp=20260703_020000")

    strict_rules = cleaning.ApplicationRules(minimum_age=60)
    for _ in range(2):
        backfill.backfill_hours(
            raw_df, store_dir, "2026-07-03 01:00", "2026-07-03 02:00", strict_rules
        )
        stored_df = backfill.read_hourly_outputs(spark, store_dir).select(
            "application_id", "outcome"
        )
        assert_rows(
            stored_df, [(0, "unsuccessful"), (1, "unsuccessful"), (2, "successful")]
        )
    assert get_file_mtimes(tmp_path / "run_stamp=20260703_020000") == other_hour_mtimes


def test_hourly_job_resumes_ingests_late_files_and_reports_failures(
    spark, tmp_path, monkeypatch
):
    landing = str(tmp_path / "in")
    out = str(tmp_path / "out")
    write_landing_file(landing, "a.csv", HEADER + ADA + MINOR, "01:10")
    write_landing_file(landing, "[large] 50%+é.csv", HEADER + ADA * 20, "01:59")
    write_landing_file(
        landing, "renamed.csv", HEADER.replace("email", "mail") + ADA, "03:00"
    )
    job = HourlyApplications(spark, landing, out, files_per_batch=2)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(hourly_run, "write_csv_folders", stop)
        job.catch_up()
    assert job.verdicts().count() == 0
    with pytest.raises(quality.QualityGateError) as exc_info:
        job.run_scheduled("2026-07-05 04:00")
    assert [hour.verdict for hour in exc_info.value.failures] == [
        "empty",
        "low_ratio",
        "empty",
    ]
    assert read_outcome(out, "successful", "20260705_040000") == (
        cleaning.SUCCESSFUL_FIELDS,
        [],
    )

    write_landing_file(landing, "_late.csv", HEADER + ADA, "01:30")
    write_landing_file(landing, "not_over.csv", HEADER + MINOR, "05:00")
    job.run_scheduled("2026-07-05 01:00")
    assert job.catch_up() == ["20260705_050000"]
    assert len(read_outcome(out, "successful", "20260705_010000")[1]) == 22
    assert_rows(
        job.verdicts(),
        [
            ("20260705_010000", 22, 1, "passed"),
            ("20260705_020000", 0, 0, "empty"),
            ("20260705_030000", 0, 1, "low_ratio"),
            ("20260705_040000", 0, 0, "empty"),
            ("20260705_050000", 0, 1, "low_ratio"),
        ],
    )


def test_backlog_is_written_in_bulk_and_completed_after_crash(
    spark, tmp_path, monkeypatch
):
    landing = str(tmp_path / "in")
    out = str(tmp_path / "out")
    individual_writes = []
    stamps = [f"20260705_0{hour}0000" for hour in range(5)]
    for hour in range(5):
        write_landing_file(
            landing,
            f"{hour}.csv",
            HEADER + ADA * (hour + 1) + MINOR * (4 - hour),
            f"0{hour}:30",
        )
    job = HourlyApplications(spark, landing, out)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "create_text", stop)
        job.catch_up()
    assert drops.list_completed_run_stamps(spark, out, "successful") == []

    def write_csv_spy(df, folder):
        individual_writes.append(Path(folder).name)
        drops.write_csv(df, folder)

    monkeypatch.setattr(csv_folder, "write_csv", write_csv_spy)
    assert job.catch_up() == stamps
    interrupted = [f"applications_{outcome}_{stamps[0]}" for outcome in drops.OUTCOMES]
    assert sorted(individual_writes) == [
        *interrupted,
        f"applications_unsuccessful_{stamps[4]}",
    ]
    for outcome, header, counts in [
        ("successful", cleaning.SUCCESSFUL_FIELDS, [1, 2, 3, 4, 5]),
        ("unsuccessful", cleaning.UNSUCCESSFUL_FIELDS, [4, 3, 2, 1, 0]),
    ]:
        actual = [read_outcome(out, outcome, stamp) for stamp in stamps]
        assert [(columns, len(rows)) for columns, rows in actual] == [
            (header, count) for count in counts
        ]
        assert drops.list_completed_run_stamps(spark, out, outcome) == stamps
        assert len(os.listdir(f"{out}/{outcome}")) == len(stamps)


def test_year_long_gap_gets_quality_results_but_no_output_folders(spark, tmp_path):
    landing = str(tmp_path / "in")
    write_landing_file(landing, "old.csv", HEADER + ADA, "00:00")
    job = HourlyApplications(spark, landing, str(tmp_path))
    assert len(job.catch_up("2027-07-04 23:00")) == job.verdicts().count() == 365 * 24
    assert len(list(tmp_path.glob("successful/*"))) == 2


def test_onboarding_loads_each_passing_hour_once(
    spark, tmp_path, warehouse, stop_before_publishing
):
    landing = str(tmp_path / "in")
    write_landing_file(landing, "a.csv", HEADER + ADA, "02:10")
    write_landing_file(landing, "b.csv", HEADER + ADA + MINOR, "01:10")
    write_landing_file(landing, "collapsed.csv", HEADER + ADA + MINOR * 50, "03:10")
    populate_warehouse(warehouse, members=[member(7)])
    job = HourlyApplications(spark, landing, str(tmp_path / "out"))

    with stop_before_publishing():
        onboard_members(job, warehouse)
    onboard_members(job, warehouse)
    write_landing_file(landing, "late.csv", HEADER + ADA, "01:20")
    onboard_members(job, warehouse)
    assert_rows(
        warehouse.read("members").select("member_id", "membership_id", "loaded_at"),
        [
            (7, "Tan_1", "2026-01-01"),
            (8, ADA_ID, "2026-07-05 02:00"),
            (9, ADA_ID, "2026-07-05 03:00"),
            (10, ADA_ID, "2026-07-05 02:00"),
        ],
    )


def test_failed_hour_is_reported_once_even_after_interruption(spark, tmp_path):
    landing = str(tmp_path / "in")
    write_landing_file(landing, "a.csv", HEADER + MINOR, "01:10")
    write_landing_file(landing, "b.csv", HEADER + ADA, "02:10")
    job = HourlyApplications(spark, landing, str(tmp_path / "out"))
    job.catch_up()
    with pytest.raises(quality.QualityGateError, match="20260705_010000"):
        job.run_scheduled("2026-07-05 02:00")
    job.signal_failures()


def test_reprocessing_overwrites_requested_hours_and_persists_rules(
    spark, tmp_path, warehouse, monkeypatch
):
    landing = str(tmp_path / "in")
    out = str(tmp_path / "out")
    write_landing_file(landing, "a.csv", HEADER + ADA + MINOR, "01:10")
    write_landing_file(landing, "b.csv", HEADER + MINOR, "02:10")
    job = HourlyApplications(spark, landing, out)
    lenient_rules = cleaning.ApplicationRules(minimum_age=1)
    onboard_members(job, warehouse)
    other_hour_mtimes = get_file_mtimes(
        drops.get_outcome_path(out, "unsuccessful", "20260705_020000")
    )

    def reprocess():
        return job.rejudge("2026-07-05 01:00", "2026-07-05 02:00", lenient_rules)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(hourly_run, "write_csv_folders", stop)
        reprocess()
    assert (reprocess(), reprocess()) == (["20260705_010000"], [])
    assert read_outcome(out, "unsuccessful", "20260705_010000") == (
        cleaning.UNSUCCESSFUL_FIELDS,
        [],
    )

    write_landing_file(landing, "late.csv", HEADER + MINOR, "01:20")
    onboard_members(job, warehouse)
    first_hour_rows = [
        ("20260705_010000", "passed", "successful", name)
        for name in ("Ada", "Bo", "Bo")
    ]
    assert_rows(
        job.published().select("run_stamp", "verdict", "outcome", "first_name"),
        [*first_hour_rows, ("20260705_020000", "low_ratio", "unsuccessful", "Bo")],
    )
    assert (
        get_file_mtimes(drops.get_outcome_path(out, "unsuccessful", "20260705_020000"))
        == other_hour_mtimes
    )
    assert_rows(
        warehouse.read("members").select("first_name"), zip(["Ada", "Bo", "Bo"])
    )
