"""Read files as rows with Spark's binaryFile source, and write rows as files from executors."""

import posixpath
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

from clubmart.operators.tasks import repartition_small_input
from clubmart.sources import filesystem
from clubmart.sources.tables import FILES_PER_BATCH, file_stream_reader

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Recursive lookup also disables partition discovery on subdirectories.
_BINARY_FILES = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length long, content binary",
    "recursiveFileLookup": True,
}


def _open_folder(folder: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Spark path, for use on executors."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(location, fs.LocalFileSystem())
    base_fs, path = fs.FileSystem.from_uri(
        f"s3:{location}" if scheme == "s3a" else folder
    )
    return fs.SubTreeFileSystem(path, base_fs)


def relative_path(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    """Convert a percent-encoded file URI to a decoded path relative to ``folder``."""
    depth = len(
        [part for part in filesystem.qualify_path(spark, folder).split("/") if part]
    )
    encoded_path = regexp_replace(file_uri, rf"\A(?:[^/]+/+){{{depth}}}", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def read_objects(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Read non-empty files under ``root`` as object_path, modified_at, size_bytes and content.

    A file is opened only if it passes the path and size filters and ``content`` is selected.
    """
    return _load_objects(spark.read, root, name_pattern)


def stream_objects(
    spark: SparkSession,
    root: str,
    name_pattern: str = "*",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream each file that arrives under ``root`` once, with the schema of ``read_objects``."""
    return _load_objects(file_stream_reader(spark, files_per_batch), root, name_pattern)


def _load_objects(
    reader: DataFrameReader | DataStreamReader, root: str, pattern: str
) -> DataFrame:
    files_df = reader.load(root, **_BINARY_FILES, pathGlobFilter=pattern)
    return files_df.select(
        relative_path(files_df.sparkSession, root, col("_metadata.file_path")).alias(
            "object_path"
        ),
        col("modificationTime").alias("modified_at"),
        col("_metadata.file_size").alias("size_bytes"),
        "content",
    )


def write_objects(objects: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``object_path`` under ``root`` and return the file count.

    Paths must be unique. Task retries are idempotent: they write the same bytes to the same paths.
    """
    filesystem.make_folder(objects.sparkSession, root)
    qualified_root = filesystem.qualify_path(objects.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_fs = _open_folder(qualified_root)
        created_dirs = {""}
        for batch in batches:
            for path, content in zip(
                batch["object_path"].to_pylist(), batch["content"]
            ):
                if posixpath.isabs(path) or ".." in path.split("/"):
                    raise ValueError(f"Object path {path!r} leaves its root folder")
                if (parent := posixpath.dirname(path)) not in created_dirs:
                    root_fs.create_dir(parent)
                    created_dirs.add(parent)
                with root_fs.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = repartition_small_input(
        objects.select("object_path", "content")
    ).mapInArrow(write_batches, "files long")
    return counts_df.agg(F.sum("files")).first()[0] or 0
