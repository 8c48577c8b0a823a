"""Hadoop FileSystem helpers for listing paths and managing small control files."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of the glob match in ``folder`` that sorts last, or None if none match."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(glob_path)
    return matches[-1].getPath().getName() if matches else None


def input_files(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` in a ``uri`` column, keeping the listing in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, preserving its modification time. The target must not exist."""
    (source_fs, source_path), (target_fs, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        source_fs,
        source_path,
        target_fs,
        target_path,
        False,
        False,
        source_fs.getConf(),
    )
    target_fs.setTimes(target_path, modified_millis(spark, source), -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class ManagedFolder:
    """A new, uniquely named directory. The library deletes nothing outside such directories."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self.path = qualify_path(spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")
        make_folder(spark, self.path)

    def remove(self, path: str) -> None:
        """Recursively delete this directory or a path inside it."""
        fs, hadoop_path = self._own(path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"Could not delete {path}")

    def hand_over(self, path: str, target: str) -> None:
        """Move a path from this directory to a new location on the same file system."""
        (fs, source_path), (_, target_path) = self._own(path), _get_fs_and_path(
            self._spark, target
        )
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {path} to {target}")

    def _own(self, path: str):
        if not f"{qualify_path(self._spark, path)}/".startswith(f"{self.path}/"):
            raise ValueError(f"{path} was not made by this run")
        return _get_fs_and_path(self._spark, path)
