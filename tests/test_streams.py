"""Tests that streams match batch results despite batching, late data, duplicates and replays."""

import queue
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clubmart.functions.times import utc
from clubmart.plans.access.requests import get_role_changes
from clubmart.sources.tables import stream_table
from clubmart.streaming import access, duckdb_sql, incremental, queries, sales
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    make_df,
    make_purchase,
    stop,
)

STREAMED_TABLES = {
    "member_spend_stream": ["purchases"],
    "trending_items_stream": ["basket_lines"],
    "basket_totals_stream": ["basket_lines"],
    "fulfilment_status_stream": ["purchase_updates"],
    "denied_access_bursts_stream": ["access_log"],
    "catalog_history_stream": ["item_changes"],
    "merge_upload_streams": ["image_uploads"],
    "image_ingest_stream": ["image_uploads"],
    "retained_image_aggregates": ["image_uploads"],
    "upload_latency_stream": ["image_uploads", "image_attempts"],
}

TOTALS = incremental.IncrementalTable("totals", "day date, n long", partition="day")


def split_into_batches(table):
    """Split shuffled rows into two batches. Role changes are known upfront, so all go first."""
    in_first_batch = pc.equal(pc.bit_wise_and(list(range(len(table))), 1), 0)
    if "verb" in table.column_names:
        in_first_batch = pc.or_(
            in_first_batch, pc.match_substring_regex(table["verb"], "grant|revoke")
        )
    return table.filter(in_first_batch), table.filter(pc.invert(in_first_batch))


def run_in_two_deliveries(spark, name, source_dir, folder):
    """Run a stream on half of its input, force a replay of that batch, then process the rest."""
    data_dir = folder / "tables"
    job_dir = folder / "job"
    streamed_paths = [f"{table}.parquet" for table in STREAMED_TABLES[name]]
    shutil.copytree(source_dir, data_dir, ignore=lambda *_: streamed_paths)
    for batch_index in range(2):
        for table_path in streamed_paths:
            (data_dir / table_path).mkdir(exist_ok=True)
            batch = split_into_batches(pq.read_table(Path(source_dir, table_path)))[
                batch_index
            ]
            pq.write_table(batch, data_dir / table_path / f"{batch_index}.parquet")
        for commit_file in job_dir.glob("**/commits/*"):
            commit_file.unlink()
        result_df = getattr(queries, name)(
            spark.newSession(), str(data_dir), str(job_dir)
        )
    return result_df, str(job_dir)


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_in_two_deliveries,
                spark,
                name,
                awkward_dir,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_late_data_and_batch_replay_do_not_change_result(runs, awkward_dir, name):
    result_df, _ = runs[name].result()
    assert_matches_sql(result_df, awkward_dir, getattr(duckdb_sql, name.upper()))


def test_every_update_is_either_accepted_or_quarantined(spark, runs, awkward_dir):
    statuses_df, job_dir = runs["fulfilment_status_stream"].result()
    accepted_count = statuses_df.agg(F.sum("accepted_updates")).first()[0]
    update_ids = pq.read_table(f"{awkward_dir}/purchase_updates.parquet")[
        "update_id"
    ].unique()
    assert accepted_count + sales.read_rejected_updates(spark, job_dir).count() == len(
        update_ids
    )


def test_stream_with_trigger_interval_keeps_running_and_limits_files_per_batch(
    spark, tmp_path
):
    source_dir = tmp_path / "purchases.parquet"
    batch_sizes = queue.Queue()
    source_dir.mkdir()

    def write_input_file(transaction_id):
        pq.write_table(
            arrow_table("purchases", [make_purchase(transaction_id)]),
            tmp_path / "draft",
        )
        (tmp_path / "draft").rename(source_dir / f"{transaction_id}.parquet")

    def record_size(batch_df, _):
        batch_sizes.put(batch_df.count())

    write_input_file(1)
    write_input_file(2)
    session = spark.newSession()
    df = stream_table(session, str(tmp_path), "purchases", files_per_batch=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            incremental.run_stream, df, record_size, f"{tmp_path}/job", "1 second"
        )
        try:
            assert [batch_sizes.get(timeout=120), batch_sizes.get(timeout=120)] == [
                1,
                1,
            ]
            write_input_file(3)
            assert batch_sizes.get(timeout=120) == 1 and not future.done()
        finally:
            for query in session.streams.active:
                query.stop()


def test_batch_replay_recovers_from_crash_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    def upsert_batch(batch_id, rows):
        batch_df = make_df(spark, TOTALS.schema, rows)
        TOTALS.upsert(str(tmp_path), batch_df, batch_id, sum_by_day)

    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    upsert_batch(0, [("2026-07-01", 1), ("2026-07-02", 10)])
    mtimes_before = get_file_mtimes(tmp_path / "totals" / "day=2026-07-02")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental, "replace_partitions", stop)
        upsert_batch(1, [("2026-07-01", 2)])
    shutil.rmtree(tmp_path / "totals" / "day=2026-07-01")

    upsert_batch(1, [("2026-07-01", 2)])
    upsert_batch(2, [])
    assert_rows(
        TOTALS.read(spark, str(tmp_path)), [("2026-07-01", 3), ("2026-07-02", 10)]
    )
    assert get_file_mtimes(tmp_path / "totals" / "day=2026-07-02") == mtimes_before


def test_late_request_merges_multi_day_bursts_without_rewriting_other_partitions(
    spark, tmp_path
):
    source_dir = tmp_path / "access_log.parquet"
    job_dir = f"{tmp_path}/job"
    source_dir.mkdir()

    def to_ts(hour):
        return utc("2026-06-01") + timedelta(hours=hour)

    def run_batch(*hours):
        rows = [(hour, to_ts(hour), "eve", "select", None, None) for hour in hours]
        pq.write_table(
            arrow_table("access_log", rows), source_dir / f"{hours[0]}.parquet"
        )
        log_df = stream_table(spark, str(tmp_path), "access_log")
        empty_log_df = make_df(spark, "access_log", [])
        access.maintain_burst_alerts(
            log_df,
            get_role_changes(empty_log_df),
            job_dir,
            max_pause=timedelta(hours=10),
        )
        return access.read_burst_alerts(spark, job_dir)

    assert (
        run_batch(*range(0, 100, 10), *range(110, 200, 10), *range(500, 505)).count()
        == 3
    )
    mtimes_before = get_file_mtimes(f"{job_dir}/alerts/log_date=2026-06-21")
    assert_rows(
        run_batch(100),
        [("eve", to_ts(0), to_ts(190), 20), ("eve", to_ts(500), to_ts(504), 5)],
    )
    assert (
        mtimes_before
        and get_file_mtimes(f"{job_dir}/alerts/log_date=2026-06-21") == mtimes_before
    )
