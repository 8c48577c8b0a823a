"""A directory of Parquet tables with atomic multi-table commits.

Jobs only ever write new folders. A release is a small JSON manifest that lists the folders of every
table, and readers use the latest one. A job that fails midway therefore changes nothing, an append
rewrites nothing, and an update rewrites only the affected folders. Only one job may write at a time.

Sparse updates across a table would affect every folder, so they are stored in ``<table>/revisions``
instead. These revisions are merged on read and copied to mirrors along with the table.

Any other name with a slash, such as ``ledger/member_files`` or ``quarantine/purchases``, is a job's
internal table. Such tables are neither exposed to SQL nor published to teams.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    regexp_extract,
    sha1,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from clubmart.functions.times import utc_month
from clubmart.operators.sizes import input_bytes
from clubmart.operators.tasks import repartition_for_write
from clubmart.schemas import SCHEMAS, WAREHOUSE_TABLES
from clubmart.scratch import new_scratch_path
from clubmart.session import run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.tables import empty_table, replace_partitions, table_path

# These tables are partitioned by month of the given column, as updates mostly affect recent rows.
MONTHLY_TABLES = {"purchases": "transaction_ts"}

# Revisions are compacted into their table once they exceed this fraction of its size in bytes.
MAX_REVISED_FRACTION = 0.1

# Path suffix of a folder written by a release, as opposed to an attached external folder.
_DATA_FOLDER_PATTERN = r"/([0-9a-f]{32}(?:/part=[^/]+)?)"


class Snapshot:
    """A read-only view of the tables in one release."""

    def __init__(self, spark: SparkSession, tables: dict[str, dict]):
        self.spark = spark
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self, name: str, default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If it was never written but its schema is known, return an empty one."""
        if name in self:
            rows = self._read_folders(name, self.folders(name))
            revisions_table = _revisions_table_name(name)
            return (
                _apply_revisions(rows, self.read(revisions_table))
                if revisions_table in self
                else rows
            )
        if default_schema is None and name not in WAREHOUSE_TABLES:
            raise KeyError(f"There is no table {name}, only {sorted(self._tables)}")
        return empty_table(self.spark, default_schema or SCHEMAS[name])

    def table_names(self) -> list[str]:
        """List the names of the business tables that have been written."""
        return [name for name in self._tables if "/" not in name]

    def tables(self) -> dict[str, DataFrame]:
        """Read all business tables. Unless this is a mirror, the standard ones always exist."""
        is_mirror = any(table.get("mirrored") for table in self._tables.values())
        names = dict.fromkeys(
            [*(() if is_mirror else WAREHOUSE_TABLES), *self.table_names()]
        )
        return {name: self.read(name) for name in names}

    def folders(self, name: str) -> list[str]:
        """List a table's data folders. Its revisions are listed as a separate table."""
        return list(self._tables[name]["folders"])

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._schema(name))
        reader = self.spark.read.schema(self._schema(name)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*folders)


class Release(Snapshot):
    """An uncommitted release. Its reads see its own writes."""

    def __init__(self, spark: SparkSession, tables: dict[str, dict], root: str):
        super().__init__(spark, tables)
        self._root = root

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Yield this release in place of ``Warehouse.release``, so several jobs share one commit."""
        yield self

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register existing unpartitioned Parquet data as a table. Its files are never modified."""
        self._forget(name)
        self._extend(name, schema, [filesystem.qualify_path(self.spark, path)])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        rows = self._in_table_layout(name, rows)
        folders = self._write(name, rows, _month_partition(name))
        self._extend(name, rows.schema, folders)
        return self._read_folders(name, folders)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return them as stored."""
        self._forget(name)
        return self.append(name, rows)

    def update(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the folders that contain any of ``keys``, applying ``transform`` to their rows."""
        self._settle_revisions(name)
        affected_folders = self._folders_holding(name, keys)
        if affected_folders:
            updated_df = transform(self._read_folders(name, sorted(affected_folders)))
            self._tables[name]["folders"] = [
                f for f in self.folders(name) if f not in affected_folders
            ]
            self.append(name, updated_df)

    def revise(self, name: str, key: str, updates: DataFrame) -> None:
        """Record merge-on-read column updates for existing rows. ``updates`` must be unique on ``key``.

        The table is rewritten only once enough revisions accumulate, so the amortized cost scales
        with the number of updated rows rather than the size of the table.
        """
        if updates.isEmpty():
            return
        revisions_table = _revisions_table_name(name)
        columns = [key, *updates.drop(key).columns]
        if (
            revisions_table in self
            and self._schema(revisions_table).names[:-1] != columns
        ):
            self._settle_revisions(name)
        revision_no = (
            len(self.folders(revisions_table)) if revisions_table in self else 0
        )
        self.append(
            revisions_table,
            updates.select(*columns, lit(revision_no).alias("_revision")),
        )
        base_df = self._read_folders(name, self.folders(name))
        if input_bytes(self.read(revisions_table)) > MAX_REVISED_FRACTION * input_bytes(
            base_df
        ):
            self._settle_revisions(name)

    def append_judged(self, name: str, validated_df: DataFrame) -> DataFrame:
        """Append rows with a null ``refusal`` to the table and quarantine the rest, in one pass.

        Returns both accepted and rejected rows as stored.
        """
        schema = self._in_table_layout(name, validated_df.drop("refusal")).schema
        month = _month_partition(name)
        partition_expr = when(
            isnull("refusal"), "sound" if month is None else month
        ).otherwise("refused")
        folders = self._write(name, validated_df, partition_expr)
        rejected_folders = [folder for folder in folders if folder.endswith("=refused")]
        self._extend(
            name,
            schema,
            [folder for folder in folders if folder not in rejected_folders],
        )
        self._extend(f"quarantine/{name}", validated_df.schema, rejected_folders)
        return self._read_folders(f"quarantine/{name}", folders)

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Append rejected rows to ``quarantine/<name>``, skipping those already quarantined."""
        table = f"quarantine/{name}"
        self.append(
            table,
            rejected_df.exceptAll(self.read(table)) if table in self else rejected_df,
        )

    def mirror(self, source: Snapshot, names: Sequence[str]) -> None:
        """Replace all tables with the named tables from ``source``, copying only new folders."""
        existing_folders = {
            folder for name in self._tables for folder in self.folders(name)
        }
        self._tables.clear()
        copy_tasks = []
        revisions_tables = [
            table for table in map(_revisions_table_name, names) if table in source
        ]
        for name in (*names, *revisions_tables):
            destinations = {
                src: f"{self._root}/{name}/copy={_copy_id(src)}"
                for src in source.folders(name)
            }
            folders = list(destinations.values())
            self._tables[name] = {
                **source._tables[name],
                "folders": folders,
                "mirrored": True,
            }
            to_copy = {
                src: dest
                for src, dest in destinations.items()
                if dest not in existing_folders
            }
            copy_tasks.append(partial(self._copy, source, name, to_copy))
        run_concurrently(self.spark, copy_tasks)

    def add_column(
        self, name: str, column: StructField, default_sql: str | None = None
    ) -> None:
        """Add a column if it is missing. No file is rewritten: existing rows read as the default."""
        schema = self._schema(name)
        if column.name not in schema.names:
            # Spark's Parquet reader uses this value for files that lack the column.
            metadata = {"EXISTS_DEFAULT": default_sql} if default_sql else {}
            schema.add(column.name, column.dataType, metadata=metadata)
            self._tables[name]["schema"] = schema.jsonValue()

    def _forget(self, name: str) -> None:
        self._tables.pop(name, None)
        self._tables.pop(_revisions_table_name(name), None)

    def _settle_revisions(self, name: str) -> None:
        """Compact pending revisions into the table by rewriting the affected folders."""
        if _revisions_table_name(name) in self:
            revisions = self.read(_revisions_table_name(name))
            self._forget(_revisions_table_name(name))
            keys = revisions.select(revisions.columns[0]).distinct()
            self.update(name, keys, partial(_apply_revisions, revisions=revisions))

    def _copy(
        self, source: Snapshot, name: str, destinations: Mapping[str, str]
    ) -> None:
        """Copy all managed folders in a single write, and each attached folder separately."""
        managed_folders = [
            src for src in destinations if re.search(f"{_DATA_FOLDER_PATTERN}$", src)
        ]
        if managed_folders:
            folder = regexp_extract(
                "_metadata.file_path", rf"{_DATA_FOLDER_PATTERN}/[^/]+\z", 1
            )
            rows = source._read_folders(name, managed_folders).withColumn(
                "copy", sha1(folder)
            )
            replace_partitions(rows, f"{self._root}/{name}", "copy", cluster=False)
        for attached_folder in destinations.keys() - managed_folders:
            rows = source._read_folders(name, [attached_folder])
            rows.write.parquet(destinations[attached_folder], mode="overwrite")
        # An empty source folder produces no output partition, so create it explicitly.
        for dest in destinations.values():
            filesystem.make_folder(self.spark, dest)

    def _write(
        self, name: str, rows: DataFrame, partition_expr: Column | None
    ) -> list[str]:
        folder = f"{self._root}/{name}/{uuid.uuid4().hex}"
        if partition_expr is None:
            rows.write.parquet(folder)
            return [folder]
        output_df = rows.withColumn("part", partition_expr)
        if name in MONTHLY_TABLES:
            output_df = repartition_for_write(output_df, ["part"]).sortWithinPartitions(
                "part", MONTHLY_TABLES[name]
            )
        output_df.write.partitionBy("part").parquet(folder)
        return [
            f"{folder}/{subdir}"
            for subdir in filesystem.list_matching_paths(self.spark, folder, "part=*")
        ]

    def _folders_holding(self, name: str, keys: DataFrame) -> set[str]:
        """Return the managed folders that contain any of ``keys``, plus all attached folders."""
        folders = set(self.folders(name)) if name in self else set()
        managed_folders = sorted(
            folder for folder in folders if folder.startswith(f"{self._root}/{name}/")
        )
        if not managed_folders:
            return folders
        folder_suffix = regexp_extract(
            "_metadata.file_path", r"(/[^/]+/[^/]+)/[^/]+\z", 1
        )
        stored_keys = self._read_folders(name, managed_folders).select(
            *keys.columns, folder_suffix.alias("_in")
        )
        matches = (
            stored_keys.join(keys, keys.columns, "left_semi")
            .select("_in")
            .distinct()
            .collect()
        )
        suffixes = tuple(suffix for (suffix,) in matches)
        return folders - {
            folder for folder in managed_folders if not folder.endswith(suffixes)
        }

    def _in_table_layout(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in self:
            return rows
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self._schema(name)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"Table {name} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected_dtypes)

    def _extend(self, name: str, schema: StructType, folders: Sequence[str]) -> None:
        table = self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "folders": []}
        )
        table["folders"].extend(folders)


class Warehouse:
    """The tables under one root directory, as of the latest release."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self._releases = f"{self.root}/_releases"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest release, for consistent reads across tables."""
        return Snapshot(self.spark, json.loads(self._newest()[1]))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.snapshot().read(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage writes and commit them atomically if the block exits without an error.

        Raises ``FileExistsError``, and commits nothing, if another job has committed in the meantime.
        """
        version, manifest = self._newest()
        tables = json.loads(manifest)
        yield Release(self.spark, tables, self.root)
        if tables != json.loads(manifest):
            path = f"{self._releases}/{version + 1:010d}.json"
            filesystem.create_text(self.spark, path, json.dumps(tables))

    def _newest(self) -> tuple[int, str]:
        name = filesystem.find_last_match(self.spark, self._releases, "*.json")
        if name is None:
            return 0, "{}"
        manifest = filesystem.read_text(self.spark, f"{self._releases}/{name}")
        return int(name.removesuffix(".json")), manifest


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a warehouse in scratch space and attach the named input tables without copying them."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.release() as release:
        for name in names:
            release.attach(name, table_path(data_dir, name), SCHEMAS[name])
    return warehouse


def _revisions_table_name(name: str) -> str:
    return f"{name}/revisions"


def _apply_revisions(rows: DataFrame, revisions: DataFrame) -> DataFrame:
    key, *columns, revision_col = revisions.columns
    # The join key is unique, so Spark eliminates the join if a query reads no revised column.
    latest_revisions = revisions.groupBy(key).agg(
        max_by(struct(*columns), revision_col).alias("_new")
    )
    revised = col("_new")
    merged_columns = {
        name: when(revised.isNull(), col(name)).otherwise(revised[name])
        for name in columns
    }
    return (
        rows.join(latest_revisions, key, "left")
        .withColumns(merged_columns)
        .select(*rows.columns)
    )


def _month_partition(name: str) -> Column | None:
    return (
        utc_month(MONTHLY_TABLES[name]).cast("string")
        if name in MONTHLY_TABLES
        else None
    )


def _copy_id(folder: str) -> str:
    match = re.search(f"{_DATA_FOLDER_PATTERN}$", folder)
    return hashlib.sha1((match[1] if match else folder).encode()).hexdigest()
