"""Test image processing, storage and retention. The corrupt images are synthetic."""

import hashlib
import shutil
import struct

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from clubmart.operators.per_object import ObjectCode
from clubmart.plans.images import (
    analyst,
    attempts,
    formats,
    processing,
    queries,
    redrive,
    retention,
    uploads,
)
from clubmart.plans.images.duckdb_sql import PROCESS_IMAGES
from clubmart.plans.images.stores import ImageStores
from clubmart.sources.tables import stream_table
from clubmart.streaming import images as image_streams
from tests.awkward_tables import make_jpeg, make_jpeg_segment, make_png
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    make_df,
    get_physical_plan,
    stop,
    make_upload,
)

THUMBNAIL = make_jpeg_segment(0xE1, b"Exif\0\0" + make_jpeg(3, 2))
PNG_COMMENT = struct.pack(">I4s5s4x", 5, b"tEXt", b"hello")


@pytest.fixture
def stores(spark, tmp_path):
    return ImageStores(spark, str(tmp_path))


def transform_pending_images(stores, *args):
    processing.transform_images(processing.read_pending_images(stores), stores, *args)


def remove(folder):
    shutil.rmtree(folder.removeprefix("file:"))


def test_image_dimensions_ignore_embedded_thumbnail():
    metadata = formats.read_metadata(make_jpeg(640, 480, THUMBNAIL))
    assert (metadata["readable"], metadata["width"], metadata["height"]) == (
        True,
        640,
        480,
    )


def test_prepare_for_sharing_strips_comments_and_exif():
    assert formats.prepare_for_sharing(make_jpeg(8, 6, THUMBNAIL))[
        "content"
    ] == make_jpeg(8, 6)
    assert formats.prepare_for_sharing(make_png(8, 6, PNG_COMMENT))[
        "content"
    ] == make_png(8, 6)


@given(st.sampled_from(list(formats.SIGNATURES)), st.binary(max_size=40))
def test_read_metadata_does_not_raise_on_arbitrary_bytes(image_format, payload):
    content = (
        formats.SIGNATURES[image_format] + payload + formats.END_MARKERS[image_format]
    )
    metadata = formats.read_metadata(content)
    assert metadata["readable"] == (
        metadata.get("width", 0) * metadata.get("height", 0) > 0
    )


def test_exactly_the_readable_uploads_are_transformed(spark, awkward_dir):
    result = queries.transform_images_with_user_code(spark, awkward_dir).selectExpr(
        "upload_id",
        "outcome = 'processed' AS readable",
        "width",
        "uploaded_bytes AS size_bytes",
    )
    sql = f"SELECT upload_id, readable, width, size_bytes FROM ({PROCESS_IMAGES})"
    assert_matches_sql(result, awkward_dir, sql)


def test_exported_images_can_be_scanned_from_root_path(spark, tmp_path):
    image, ts = make_png(2, 2), "2026-07-01 00:30"
    rows = [
        make_upload(-1, image, ts),
        make_upload(-1, image, ts),
        make_upload(2, b""),
        make_upload(3, None),
    ]
    assert (
        uploads.export_image_objects(
            make_df(spark, "image_uploads", rows), str(tmp_path)
        )
        == 1
    )
    assert_rows(
        uploads.scan_image_objects(spark, str(tmp_path)),
        [
            (
                -1,
                "2026-07-01/-1.bin",
                "2026-07-01",
                len(image),
                hashlib.sha256(image).hexdigest(),
            )
        ],
    )


def test_custom_processor_records_one_outcome_per_image(spark, stores):
    def add_raw_uploads(*rows):
        stores.add(
            "raw", uploads.build_upload_records(make_df(spark, "image_uploads", rows))
        )

    def make_tag_processor(tag):
        return ObjectCode(lambda content: {"content": content + tag}, "content binary")

    add_raw_uploads(make_upload(1, b"a"), make_upload(2, None))
    transform_pending_images(stores, make_tag_processor(b" first"))
    add_raw_uploads(make_upload(1, b"a"), make_upload(3, b"c"))
    transform_pending_images(stores, make_tag_processor(b" second"))

    outcomes = processing.read_outcomes(stores, processing.PROCESSING_OUTCOMES)
    assert_rows(
        outcomes.select("upload_id", "outcome", "content", "attempts"),
        [
            (1, "processed", b"a first", 1),
            (2, "dead_letter", None, 3),
            (3, "processed", b"c second", 1),
        ],
    )
    with pytest.raises(ValueError, match="has the layout"):
        transform_pending_images(stores, formats.PREPARE_FOR_SHARING)


def test_images_ingested_before_crash_are_processed_on_restart(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "image_uploads.parquet"
    root = str(tmp_path / "stores")
    folder.mkdir()
    valid = make_upload(1, make_png(2, 2))
    corrupt = make_upload(2, make_png(2, 2)[:-1])
    empty = make_upload(3, b"")
    for batch_id, rows in enumerate(
        [[valid, corrupt], [valid, empty, make_upload(4, make_png(3, 3))]]
    ):
        pq.write_table(
            arrow_table("image_uploads", rows), folder / f"{batch_id}.parquet"
        )

    def ingest():
        stream_df = stream_table(
            spark, str(tmp_path), "image_uploads", files_per_batch=1
        )
        image_streams.ingest_images(
            stream_df, stream_df.filter("channel = 'broker'"), root
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="purpose"
    ):
        patch.setattr(image_streams, "transform_images", stop)
        ingest()
    ingest()
    assert_rows(
        processing.read_outcomes(ImageStores(spark, root)).select(
            "upload_id", "outcome"
        ),
        [(1, "processed"), (2, "dead_letter"), (3, "rejected"), (4, "processed")],
    )


def test_purge_deletes_all_expired_data_and_recovers_from_crash(
    spark, tmp_path, stores
):
    times = [
        "2026-06-29",
        "2026-06-30 11:00",
        "2026-06-30 12:00",
        "2026-06-30 12:01",
        "2026-07-02",
    ]
    images = make_df(
        spark, "image_uploads", [make_upload(n, b"x", ts) for n, ts in enumerate(times)]
    )
    attempt_rows = [
        (10, 2, "2026-07-06"),
        (11, 3, "2026-06-01"),
        (12, 98, times[0]),
        (13, 99, times[4]),
    ]
    attempts_df = make_df(
        spark,
        "image_attempts",
        [(*attempt, None, None, None) for attempt in attempt_rows],
    )
    retention.store_images(images, attempts_df, stores)
    transform_pending_images(stores)

    with pytest.raises(SimulatedCrash):
        retention.purge(stores, "2026-07-07 11:30", delete=stop)
    counts = retention.purge(stores, "2026-07-07 12:00", delete=remove)
    names = ["attempts", "dead_letter", "metadata", "raw"]
    assert [(name, retained) for name, removed, retained in counts if removed] == [
        (n, 2) for n in names
    ]

    ids_on_disk = [
        upload_id
        for file in tmp_path.rglob("*.parquet")
        for upload_id in pq.ParquetFile(file)
        .read(["upload_id"])["upload_id"]
        .to_pylist()
    ]
    assert sorted(ids_on_disk) == [3, 3, 3, 3, 4, 4, 4, 99]
    rerun_counts = retention.purge(stores, "2026-07-07 12:00", delete=stop)
    assert rerun_counts == [count._replace(removed=0) for count in counts]


def test_redrive_resolves_only_unexpired_uploads_that_succeed(spark, stores):
    day, image = "2026-07-02", make_png(2, 3)
    rows = [
        make_upload(1, image, day),
        make_upload(2, image[:-1], day),
        make_upload(3, b"", day),
    ]
    rows.append(make_upload(4, image, "2026-06-30 12:00"))
    stores.add(
        "raw", uploads.build_upload_records(make_df(spark, "image_uploads", rows))
    )
    transform_pending_images(
        stores, ObjectCode(lambda content: 1 / 0, formats.PREPARE_FOR_SHARING.schema)
    )

    unresolved = [(2, "dead_letter", None), (3, "rejected", None), (4, "expired", None)]
    for expected in ([(1, "processed", day), *unresolved], unresolved):
        outcomes = redrive.redrive_dead_letters(stores, "2026-07-07 12:00")
        assert_rows(outcomes.select("upload_id", "outcome", "upload_date"), expected)
    assert_rows(
        processing.read_unresolved_dead_letters(stores).select("upload_id"),
        zip([2, 3, 4]),
    )
    assert_rows(
        stores.read("redrives").selectExpr("upload_id", "error IS NOT NULL AS failed"),
        [(2, True), (3, False), (4, False)],
    )
    assert stores.read("processed").count() == 1


def test_live_metadata_prunes_date_partitions_and_content_column(spark, stores):
    times = [
        "2026-06-29",
        "2026-06-30 12:00",
        "2026-06-30 12:01",
        "2026-07-07 12:00",
        "2026-07-08",
    ]
    rows = [
        make_upload(upload_id, make_png(2, 2), ts) for upload_id, ts in enumerate(times)
    ]
    stores.add(
        "raw", uploads.build_upload_records(make_df(spark, "image_uploads", rows))
    )
    transform_pending_images(stores)
    live_df = analyst.read_live_metadata(stores, "2026-07-07 12:00")
    assert_rows(
        live_df.select("upload_id", "uploaded_at"), [(2, times[2]), (3, times[3])]
    )
    assert not any(
        day in file for day in (times[0], times[4]) for file in live_df.inputFiles()
    )
    assert "content" not in get_physical_plan(live_df)


def test_purge_ignores_paths_outside_image_stores(tmp_path, stores):
    (tmp_path / "store=other" / "retained_date=2000-01-01").mkdir(parents=True)
    (tmp_path / ".spark-staging-other").mkdir()
    assert retention.purge(stores, "2026-07-07", delete=stop) == []


def test_dead_letters_are_written_to_separate_partition(spark, tmp_path):
    histories = {
        1: ["error", "ok"],
        2: ["error", None, "error"],
        3: [None] * 3 + ["ok"],
        4: [None],
    }
    outcomes = [
        (upload_id, outcome)
        for upload_id, history in histories.items()
        for outcome in history
    ]
    rows = [
        (n, key, "2026-07-01", None, outcome, f"#{n}")
        for n, (key, outcome) in enumerate(outcomes)
    ]
    attempts.dead_letter_split(
        make_df(spark, "image_attempts", rows), f"{tmp_path}/out"
    )

    def read_store(store):
        return spark.read.parquet(f"{tmp_path}/out/store={store}")

    assert_rows(
        read_store("done"), [(1, "processed", 2, 1, "#0"), (3, "recovered", 4, 3, "#7")]
    )
    assert_rows(read_store("dead_letter"), [(2, "dead_letter", 3, 3, "#4")])
    assert_rows(read_store("retrying"), [(4, "retrying", 1, 1, "#9")])


def test_kafka_messages_are_parsed_into_uploads(spark):
    schema = """key binary, value binary, topic string, partition int, offset long,
        timestamp timestamp, headers array<struct<key string, value binary>>"""
    headers = [
        {"key": "upload_id", "value": b"7"},
        {"key": "content_type", "value": b"image/png"},
    ]
    messages = make_df(
        spark, schema, [(b"a.png", b"x", "images", 2, 40, "2026-07-01", headers)]
    )
    parsed_df = image_streams.parse_kafka_uploads(messages)
    assert parsed_df.dtypes == make_df(spark, "image_uploads", []).dtypes
    assert_rows(
        parsed_df.select(
            "upload_id", "object_key", "uploader_id", "content_type", "broker.*"
        ),
        [(7, "a.png", None, "image/png", "images", 2, 40)],
    )
