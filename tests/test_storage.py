"""Tests for warehouse releases, scratch storage and binary object I/O."""

import threading
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit

from clubmart import scratch
from clubmart.session import default_setting, run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.objects import read_objects, stream_objects, write_objects
from clubmart.sources.tables import stream_table
from clubmart.sources.warehouse import Warehouse
from clubmart.streaming.incremental import run_stream
from tests.support import (
    SimulatedCrash,
    assert_rows,
    populate_warehouse,
    make_df,
    member,
    make_purchase,
    collect_rows,
    stop,
    write_files,
)

OBJECTS_SCHEMA = "object_path string, content binary"


def test_release_publishes_tables_atomically(spark, warehouse):
    populate_warehouse(warehouse, members=[member(1)])
    initial_snapshot = warehouse.snapshot()

    def append_to_both_tables(before_commit):
        with warehouse.release() as release:
            release.append("members", make_df(spark, "members", [member(2)]))
            release.append(
                "purchases", make_df(spark, "purchases", [make_purchase(1, 2)])
            )
            before_commit()

    with pytest.raises(SimulatedCrash):
        append_to_both_tables(stop)
    assert [warehouse.read(name).count() for name in ("members", "purchases")] == [1, 0]
    append_to_both_tables(lambda: None)
    assert [warehouse.read(name).count() for name in ("members", "purchases")] == [2, 1]
    assert_rows(initial_snapshot.read("members"), [member(1)])


def test_concurrent_writer_that_commits_second_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as stale_release:
        stale_release.append("members", make_df(spark, "members", [member(1)]))
        populate_warehouse(warehouse, members=[member(2)])
    assert_rows(warehouse.read("members"), [member(2)])


def test_append_rejects_schema_mismatch(warehouse):
    populate_warehouse(warehouse, members=[member(1)])
    with pytest.raises(
        ValueError, match="has the columns"
    ), warehouse.release() as release:
        release.append(
            "members", release.read("members").withColumn("mobile_no", lit(1))
        )


def test_update_rewrites_only_affected_month_partitions(spark, warehouse):
    populate_warehouse(
        warehouse, purchases=[make_purchase(n, at=f"2026-0{n}-01") for n in (1, 2, 3)]
    )
    january, february, march = warehouse.snapshot().folders("purchases")
    with warehouse.release() as release:
        keys_df = make_df(spark, "transaction_id long", [(2,), (99,)])
        release.update(
            "purchases", keys_df, lambda df: df.replace("pending", "completed")
        )

    partition_dirs = warehouse.snapshot().folders("purchases")
    assert {january, february, march}.intersection(partition_dirs) == {january, march}
    statuses_df = warehouse.read("purchases").select("transaction_id", "status")
    assert_rows(statuses_df, [(1, "pending"), (2, "completed"), (3, "pending")])


@pytest.mark.usefixtures("large_scale_plans")
def test_file_count_depends_on_month_partitions_not_task_count(spark, warehouse):
    rows = [make_purchase(i, at=f"2026-0{1 + i % 3}-01") for i in range(300)]
    with warehouse.release() as release:
        release.append("purchases", make_df(spark, "purchases", rows).repartition(20))
    assert len(warehouse.read("purchases").inputFiles()) == 3


def test_mirror_copies_all_new_table_partitions_in_one_job(spark, warehouse, tmp_path):
    rows = [make_purchase(i, at=f"2026-0{i}-01") for i in range(1, 10)]
    populate_warehouse(warehouse, purchases=rows)
    replica = Warehouse(spark, f"{tmp_path}/copy")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "mirror")
    with replica.release() as release:
        release.mirror(warehouse.snapshot(), ["purchases"])
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(replica.read("purchases"), rows)
    assert len(sc.statusTracker().getJobIdsForGroup("mirror")) == 1


def test_scratch_table_writes_to_configured_checkpoint_dir(spark):
    files = scratch.scratch_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_spark)


def test_temporary_scratch_removes_only_files_created_by_its_threads(spark):
    existing_df = scratch.scratch_table(spark.range(3))
    with scratch.temporary_scratch(spark):
        (temp_df,) = run_concurrently(
            spark, [lambda: scratch.scratch_table(spark.range(3))]
        )
        assert temp_df.count() == 3
    assert not any(filesystem.exists(spark, file) for file in temp_df.inputFiles())
    assert existing_df.count() == 3


def test_managed_folder_refuses_to_remove_external_paths(spark, tmp_path):
    folder = filesystem.ManagedFolder(spark, str(tmp_path), "test")
    for path in (str(tmp_path), f"{folder.path}/..", f"{folder.path}-sibling"):
        with pytest.raises(ValueError, match="not made by this run"):
            folder.remove(path)


def test_default_setting_does_not_override_session_config(spark):
    config_key = "spark.sql.files.maxPartitionNum"
    with default_setting(spark, config_key, 5), default_setting(spark, config_key, 6):
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def set_label(label):
        sc.setLocalProperty("label", label)
        barrier.wait(timeout=60)
        return sc.getLocalProperty("label")

    assert run_concurrently(
        spark, [lambda: set_label("a"), lambda: set_label("b")]
    ) == ["a", "b"]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "purchases")


def test_object_round_trip_preserves_bytes(spark, tmp_path):
    objects = [
        ("a.bin", b"\x00\xff"),
        ("x y/50%+é/b.gz", b"not zipped"),
        ("k=v/c", b"\n"),
    ]
    root = str(tmp_path / "my objects")
    assert write_objects(make_df(spark, OBJECTS_SCHEMA, objects), root) == 3
    assert_rows(read_objects(spark, root).select("object_path", "content"), objects)


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leaves its root folder"):
        write_objects(
            make_df(spark, OBJECTS_SCHEMA, [("../a.bin", b"x")]), str(tmp_path / "root")
        )
    assert not Path(tmp_path, "a.bin").exists()


def test_stream_processes_each_new_object_once(spark, tmp_path):
    batches = []
    for object_path in ("monday/a.bin", "tuesday/b.bin"):
        objects_df = stream_objects(
            spark, write_files(tmp_path / "raw", {object_path: "x"})
        )
        run_stream(
            objects_df.select("object_path", "content"),
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
            str(tmp_path / "job"),
        )
    assert batches == [[("monday/a.bin", b"x")], [("tuesday/b.bin", b"x")]]
