"""End-to-end CLI tests, from the landing folder to team datasets. All personal data is synthetic."""

import os
import shlex
import shutil

import pytest

from clubmart import cli
from clubmart.functions.times import utc
from clubmart.plans.images.stores import ImageStores
from clubmart.queries import QUERIES
from tests.support import get_file_mtimes, run_sql, write_files


@pytest.fixture
def run(spark, capsys, tmp_path, small_data_dir):
    """Return a function that runs a CLI command, asserts its exit code and returns its stdout."""

    def run_command(command, status=0):
        args = (
            arg.format(tmp=tmp_path, data=small_data_dir)
            for arg in shlex.split(command)
        )
        assert cli.main(list(args), spark) == status
        return capsys.readouterr().out

    return run_command


def test_every_query_prints_help(capsys):
    parser = cli.build_parser()
    for args in [[], ["query"], *(["query", name] for name in QUERIES)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert " ".join(["usage: clubmart", *args]) in capsys.readouterr().out


def test_loads_applications_as_members_and_fails_on_empty_hour(run, tmp_path):
    text = "name,email,date_of_birth,mobile_no\nAda Tan,ada@x.com,1990/01/05,01234567\n"
    write_files(tmp_path / "in", {"a.csv": text})
    os.utime(tmp_path / "in" / "a.csv", (0, utc("2026-07-05 01:30").timestamp()))

    assert "name,email,date_of_birth,mobile_no" in run(
        "header-drift --input-dir {tmp}/in"
    )
    for folder, status in (
        ("out/successful/applications_successful_x", "loaded"),
        ("out", "skipped"),
    ):
        run("process-drop --input-dir {tmp}/in --output-dir {tmp}/out --stamp x")
        assert status in run(
            "load-members --warehouse {tmp}/w --input-dir {tmp}/" + folder
        )
    hourly_cmd = "hourly --input-dir {tmp}/in --output-dir {tmp}/hours --warehouse {tmp}/w --hour"
    run(f"{hourly_cmd} 2026-07-05T01:00")
    run(f"{hourly_cmd} 2026-07-05T10:00+08:00", status=cli.EXIT_BAD_INPUT)
    assert run("show --warehouse {tmp}/w --table members").count("ada@x.com") == 2


def test_backfill_writes_hours_in_requested_range(spark, run, tmp_path, small_data_dir):
    start = "2026-07-02T06:00:00"
    end = "2026-07-02T09:00:00"
    path_args = "--applications {data}/applications.parquet --store-dir {tmp}/hours"
    run(f"backfill-hours {path_args} --start {start} --end {end}")
    sql = f"FROM applications WHERE drop_hour >= '{start}' AND drop_hour < '{end}'"
    assert spark.read.parquet(f"{tmp_path}/hours").count() == len(
        run_sql(small_data_dir, sql)
    )


def test_builds_updates_queries_and_publishes_warehouse(run, tmp_path):
    def run_on_warehouse(command, status=0):
        return run(f"{command} --warehouse {{tmp}}/w", status)

    assert "refused_rows" in run_on_warehouse("build-warehouse --data-dir {data}")
    run_on_warehouse("add-fulfilment-columns")
    output = run_on_warehouse(
        "maintain-catalog --item-changes {data}/item_changes.parquet"
    )
    assert "unknown_item" in output and "out_of_range" in output
    assert "added_rows" in run_on_warehouse(
        "load-baskets --basket-lines {data}/basket_lines.parquet"
    )
    run_on_warehouse(
        "complete-purchases --purchase-updates {data}/purchase_updates.parquet"
    )
    run_on_warehouse("merge-members")
    run_on_warehouse(
        "daily-cycle --day 2026-07-08 --purchase-updates {data}/purchase_updates.parquet"
    )
    input_args = (
        "--purchases {data}/purchases.parquet --lines {data}/purchase_lines.parquet"
    )
    assert "appended" not in run_on_warehouse(f"append-purchases {input_args}")
    assert "spend_rank" in run_on_warehouse("top-members --k 2 --ties")
    assert "transactions_containing_item" in run_on_warehouse("top-items --by-baskets")
    assert (
        run_on_warehouse("publish-teams --output-dir {tmp}/teams").count("|members")
        == 1
    )

    write_files(
        tmp_path,
        {"read.sql": "SELECT max(status) FROM purchases", "write.sql": "RESET"},
    )
    assert "pending" in run_on_warehouse(
        "sql --file {tmp}/read.sql --output-dir {tmp}/a"
    )
    run_on_warehouse(
        "sql --file {tmp}/write.sql --output-dir {tmp}/b", status=cli.EXIT_BAD_INPUT
    )


def test_images_are_ingested_queried_and_purged_on_request(
    spark, run, tmp_path, small_data_dir
):
    for channel in ("api", "broker"):
        shutil.copy(
            f"{small_data_dir}/image_uploads.parquet",
            write_files(tmp_path / channel, {}),
        )
    run("ingest-images --api-dir {tmp}/api --broker-dir {tmp}/broker --stores {tmp}/s")
    assert "processed" in run("transform-images --stores {tmp}/s")

    purge_cmd = "purge-images --stores {tmp}/s --as-of 2026-07-07T12:00 --days 3"
    assert "expired" in run("redrive-images --stores {tmp}/s --as-of 2026-07-07T12:00")
    write_files(tmp_path, {"a.sql": "SELECT DISTINCT image_format FROM image_metadata"})
    sql_cmd = "image-sql --stores {tmp}/s --file {tmp}/a.sql --output-dir {tmp}/a --as-of 2026-07-07"
    assert "png" in run(sql_cmd)

    mtimes_before = get_file_mtimes(tmp_path / "s")
    assert "expired in" in run(purge_cmd)
    assert get_file_mtimes(tmp_path / "s") == mtimes_before
    run(f"{purge_cmd} --delete tests.test_images:remove")
    assert run(purge_cmd) == ""
    stores = ImageStores(spark, f"{tmp_path}/s")
    unexpired_sql = "SELECT DISTINCT upload_id FROM image_uploads WHERE uploaded_at > '2026-07-04 12:00:00'"
    stored_count = stores.read("raw").count() + stores.read("rejected").count()
    assert stored_count == len(run_sql(small_data_dir, unexpired_sql))


def test_query_accepts_options_and_writes_full_result(
    spark, run, tmp_path, small_data_dir
):
    date_range_args = "--start 2000-01-01 --end 2100-01-01"
    run(
        "query sales_in_period --data-dir {data} --output-dir {tmp}/o "
        + date_range_args
    )
    expected = run_sql(small_data_dir, "FROM purchases JOIN members USING (member_id)")
    assert spark.read.parquet(f"{tmp_path}/o").count() == len(expected)
