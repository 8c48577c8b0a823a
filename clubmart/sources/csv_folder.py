"""Read and write directories of CSV files in which each file has its own header.

Spark's CSV source would apply one column order to all files, so every file is parsed in two steps:
the source splits files into records, and ``from_csv`` splits those into fields once the headers are
known. Line endings inside quotes are preserved, and a leading byte-order mark (BOM) is stripped.

Only ``.csv`` files at the top level of a directory are read. They must be created atomically, for
example by a rename, and must not be modified afterwards.
"""

import posixpath
import re
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    from_csv,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    struct,
    timestamp_millis,
    transform,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from clubmart.operators.frames import union_all
from clubmart.operators.joins import lookup_join
from clubmart.operators.tasks import coalesce_small_files
from clubmart.scratch import new_scratch_path, scratch_table
from clubmart.session import run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.objects import relative_path, read_objects
from clubmart.sources.tables import file_stream_reader, literal_table

_NAMES = "*.csv"
# Recursive lookup disables partition discovery on subdirectories.
_FILES = {"pathGlobFilter": _NAMES, "recursiveFileLookup": True, "lineSep": "\n"}
# Without charToEscapeQuoteEscaping, the parser treats a quoted NUL as an escape and drops it.
_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# This date format never matches, so every record lands unparsed in the corrupt record column.
_WHOLE_RECORDS = {
    "format": "csv",
    "schema": "unfit date, record string",
    "columnNameOfCorruptRecord": "record",
    "dateFormat": "'\uffff'",
    "nullValue": "\uffff",
    "enableDateTimeParsingFallback": False,
    "multiLine": True,
    **_QUOTING,
}
# Minimum number of fields to parse per record. The parsed width always exceeds the header's.
_MIN_FIELDS = 8

# CSV dialect for output files. By default, Spark trims values and escapes with a backslash.
_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvFolder:
    """Reader for a directory of CSV files, keyed by file_path: ``<directory name>/<file name>``.

    Dotfiles are included only if ``dot_files`` is set. With ``multi_line``, quoted values may
    contain line breaks, and each file is read by a single task. Disable it for files without
    multiline values so that large files can be split across tasks. The file listing is cached on
    first read, so create a new instance to pick up files that arrive later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        multi_line: bool = True,
        dot_files: bool = False,
    ):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self._parent, self._name = posixpath.split(self.folder)
        self._multi_line = multi_line
        self._hidden_pattern = f"[_.]{_NAMES}" if dot_files else f"_{_NAMES}"

    def rows(self) -> DataFrame:
        """Read all header and data records, with the output schema of ``parse_records``."""
        dfs = [
            read_subfolders(self.spark, self._parent, [self._name], self._multi_line)
        ]
        if hidden_files := self.hidden_names():
            dfs.append(self.hidden_rows(hidden_files))
        return union_all(dfs)

    def stream_records(self, files_per_batch: int) -> DataFrame:
        """Stream raw records. Each micro-batch can be passed to ``parse_records``."""
        reader = file_stream_reader(self.spark, files_per_batch)
        return _load_records(reader, self._parent, self.folder, self._multi_line)

    def hidden_names(self) -> list[str]:
        """List the hidden files, which Spark's file sources skip because of their name prefix."""
        names = filesystem.list_matching_paths(
            self.spark, self.folder, self._hidden_pattern
        )
        return [
            name
            for name in names
            if filesystem.is_file(self.spark, f"{self.folder}/{name}")
        ]

    def hidden_rows(self, names: Sequence[str]) -> DataFrame:
        """Read the given hidden files via scratch copies, with the same schema as ``rows``."""
        scratch_path = new_scratch_path(self.spark, "unhidden")
        for name in names:
            filesystem.copy(
                self.spark, f"{self.folder}/{name}", f"{scratch_path}/files/-{name}"
            )
        copies_df = read_subfolders(
            self.spark, scratch_path, ["files"], self._multi_line
        )
        name = regexp_replace("file_path", r"\Afiles/-", "/")
        return copies_df.withColumn("file_path", concat(lit(self._name), name))

    def files(self) -> DataFrame:
        """Return the file_path of every file, including empty files."""
        path_col = relative_path(self.spark, self._parent, col("uri")).alias(
            "file_path"
        )
        visible_df = (
            filesystem.input_files(self._listed).select(path_col).filter(_is_visible())
        )
        hidden_paths = ((f"{self._name}/{name}",) for name in self.hidden_names())
        return visible_df.union(
            literal_table(self.spark, hidden_paths, visible_df.schema)
        )

    def landing_times(self, arrivals: DataFrame | None = None) -> DataFrame:
        """Return file_path and landed_at for every file. See ``with_landing_time``."""
        files_df = self._modification_times() if arrivals is None else self.files()
        return with_landing_time(files_df, arrivals)

    def _modification_times(self) -> DataFrame:
        path_col = concat(lit(f"{self._name}/"), "object_path").alias("file_path")
        scanned_df = self._listed.select(
            path_col, unix_millis("modified_at").alias("millis")
        )
        # The scan skips empty and hidden files. There are few, so look them up individually.
        skipped_mtimes = [
            (path, filesystem.modified_millis(self.spark, f"{self._parent}/{path}"))
            for (path,) in self.files()
            .join(scanned_df, "file_path", "left_anti")
            .collect()
        ]
        skipped_df = literal_table(self.spark, skipped_mtimes, scanned_df.schema)
        mtimes_df = scanned_df.filter(_is_visible()).union(skipped_df)
        return mtimes_df.select(
            "file_path", timestamp_millis("millis").alias("modified_at")
        )

    @cached_property
    def _listed(self) -> DataFrame:
        return read_objects(self.spark, self.folder, _NAMES)


def read_subfolders(
    spark: SparkSession, parent: str, names: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read CSV files from multiple subdirectories, with the output schema of ``parse_records``."""
    folders = [f"{parent}/{name}" for name in names]
    return parse_records(
        _load_records(spark.read, parent, folders, multi_line), folders
    )


def parse_records(records: DataFrame, folders: list[str] | None = None) -> DataFrame:
    """Parse all records of each file into file_path, position, header, fields and modified_at.

    A file's header is its first line, at position 0, and positions increase in file order.
    ``header`` and ``fields`` are arrays of raw strings with CSV quoting removed; fields beyond the
    header width may be dropped. Empty lines are skipped. Pass the source ``folders`` unless the
    records are a streaming micro-batch, which comes from a bounded number of files.
    """
    # Materialize the records, because the generated IDs could differ between scans.
    records = scratch_table(
        coalesce_small_files(records)
        .filter("record != ''")
        .withColumn("no", monotonically_increasing_id())
    )
    paths = folders or [
        _uri_to_escaped_path(uri)
        for (uri,) in records.select("uri").distinct().collect()
    ]
    first_record = first("first.record").over(
        Window.partitionBy("uri").orderBy("block")
    )
    blocks_df = scratch_table(
        records.groupBy("uri", "block")
        .agg(F.min(struct("no", "record")).alias("first"))
        .join(_check_blank_first_lines(records.sparkSession, paths), "uri")
        .select(
            "uri",
            "block",
            expr("block - first.no + int(is_blank)").alias("shift"),
            when(col("is_blank"), "").otherwise(first_record).alias("header"),
        )
    )
    (max_commas,) = blocks_df.agg(F.max(regexp_count("header", lit(",")))).first()
    width = max(_MIN_FIELDS, (max_commas or 0) + 2)
    blocks_df = blocks_df.withColumn("header", _split_fields("header", width))
    return lookup_join(records, blocks_df, ["uri", "block"]).select(
        "file_path",
        expr("no + shift").alias("position"),
        "header",
        # explode ensures each record is split only once, however often its fields are referenced.
        explode(array(_split_fields("record", width))).alias("fields"),
        "modified_at",
    )


def with_landing_time(rows: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """Add a ``landed_at`` column with the arrival time of each row's source file.

    The time comes from ``arrivals``, a log of file_path and landed_at that must contain exactly one
    row per file. Without a log, the file's ``modified_at`` is used.
    """
    if arrivals is None:
        return rows.withColumnRenamed("modified_at", "landed_at")
    joined_df = lookup_join(
        rows, arrivals.select("file_path", "landed_at"), "file_path", "left"
    )
    no_arrival_error = raise_error(
        concat(lit("No arrival is logged for "), "file_path")
    )
    return joined_df.withColumn(
        "landed_at", coalesce("landed_at", no_arrival_error)
    ).drop("modified_at")


def drop_header_rows(rows: DataFrame) -> DataFrame:
    """Filter out header rows from the output of ``parse_records``."""
    return rows.filter("position > 0")


def field_at(index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return nullif(get("fields", index), lit(""))


def field_named(name: str) -> Column:
    """Return the field for the last header column with exactly this name, or null if absent."""
    reverse_position = array_position(reverse("header"), name).cast("int")
    return when(reverse_position > 0, field_at(size("header") - reverse_position))


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``rows`` as CSV, writing a header even if there are no rows.

    A ``_SUCCESS`` marker is created once the write completes.
    """
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(**_DIALECT).csv(folder, mode="overwrite")


def write_csv_folders(rows: DataFrame, key: str, folders: Mapping[str, str]) -> None:
    """Partition ``rows`` by ``key`` and write each partition to its directory, like ``write_csv``.

    Key values must be path-safe, and the directories must share a parent. All new directories are
    written in a single job. Only one that already exists or receives no rows needs a separate job.
    """
    spark = rows.sparkSession
    new_folders = {
        name: folder
        for name, folder in folders.items()
        if not filesystem.exists(spark, folder)
    }
    written = (
        _write_new_folders(rows, key, new_folders) if len(new_folders) > 1 else set()
    )

    def write_partition(name: str) -> None:
        write_csv(rows.filter(col(key) == name).drop(key), folders[name])

    run_concurrently(
        spark,
        [partial(write_partition, name) for name in folders if name not in written],
    )


def read_csv(
    spark: SparkSession, folders: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read ``write_csv`` output as strings, failing if a header does not match ``columns``."""
    reader = spark.read.options(
        **_DIALECT | _QUOTING, multiLine=True, enforceSchema=False
    )
    return reader.csv(folders, ", ".join(f"{name} string" for name in columns)).fillna(
        ""
    )


def _write_new_folders(
    rows: DataFrame, key: str, folders: Mapping[str, str]
) -> set[str]:
    """Write partitions via a hidden sibling staging directory and return the key values written."""
    spark = rows.sparkSession
    parent = posixpath.dirname(next(iter(folders.values())))
    staging_dir = filesystem.ManagedFolder(spark, parent, "_draft")
    try:
        writer = rows.filter(col(key).isin(*folders)).write.partitionBy(key)
        writer.options(**_DIALECT).csv(staging_dir.path, mode="append")
        partitions = filesystem.list_matching_paths(spark, staging_dir.path, f"{key}=*")
        names = {partition.removeprefix(f"{key}=") for partition in partitions}
        for name in sorted(names):
            staging_dir.hand_over(f"{staging_dir.path}/{key}={name}", folders[name])
            # Directory renames are not atomic on object stores, so write the marker last.
            filesystem.create_text(spark, f"{folders[name]}/_SUCCESS", "")
        return names
    finally:
        staging_dir.remove(staging_dir.path)


def _load_records(
    reader: DataFrameReader | DataStreamReader,
    parent: str,
    folders: str | list[str],
    multi_line: bool,
) -> DataFrame:
    if multi_line:
        records_df = reader.load(folders, **_FILES, **_WHOLE_RECORDS).filter(
            "unfit IS NULL"
        )
    else:
        lines_df = reader.load(folders, format="text", **_FILES)
        records_df = lines_df.withColumn("record", regexp_replace("value", r"\r\z", ""))
    return records_df.select(
        relative_path(
            records_df.sparkSession, parent, col("_metadata.file_path")
        ).alias("file_path"),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").alias("modified_at"),
        "record",
    ).filter(_is_visible())


def _check_blank_first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Flag whether each file's first line ``is_blank``, since the CSV source skips blank lines."""
    lines_df = spark.read.load(paths, format="text", **_FILES).filter(
        "_metadata.file_block_start = 0"
    )
    lines_df = lines_df.select(col("_metadata.file_path").alias("uri"), "value")
    numbered_df = coalesce_small_files(lines_df).withColumn(
        "no", monotonically_increasing_id()
    )
    is_blank = min_by(col("value").isin("", "\r"), "no").alias("is_blank")
    return numbered_df.groupBy("uri").agg(is_blank)


def _uri_to_escaped_path(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _is_visible() -> Column:
    """Return a predicate that excludes nested files and the hidden files read separately."""
    return col("file_path").rlike(r"\A[^/]*/[^_/][^/]*\z")


def _split_fields(record_col: str, width: int) -> Column:
    """Split a record into at most ``width`` fields.

    The parser returns null for both empty and missing fields. To distinguish them, a sentinel field
    is appended: the record's fields are those before the last non-null value.
    """
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    parsed = from_csv(concat(record_col, lit(",end")), schema, _QUOTING)

    def extract_fields(struct_col: Column) -> Column:
        fields = [struct_col[f"c{i}"] for i in range(width + 1)]
        last_index = greatest(
            *(when(field.isNotNull(), i) for i, field in enumerate(fields))
        )
        values = array(*(coalesce(field, lit("")) for field in fields))
        return F.slice(
            values,
            1,
            when(get(values, last_index) == "end", last_index).otherwise(width),
        )

    return transform(array(parsed), extract_fields)[0]
