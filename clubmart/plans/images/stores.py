"""Date-partitioned Parquet stores for all per-image data.

Each record's retention period starts at its ``retained_from`` timestamp. Records are stored under
``store=<name>/retained_date=<day>/write=<id>``, so whole days can be dropped without a rewrite.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clubmart.functions.times import utc, utc_date
from clubmart.operators.constraints import first_reason
from clubmart.operators.frames import union_all
from clubmart.operators.joins import lookup_join
from clubmart.operators.sizes import materialize_for_size_stats
from clubmart.operators.tasks import repartition_for_write
from clubmart.scratch import scratch_table
from clubmart.sources import filesystem
from clubmart.sources.tables import list_partitions, read_partitions, replace_partitions

RETENTION_DAYS = 7

_LAYOUT_FILE = "_layout.json"


def get_retention_cutoff(
    as_of: datetime | str, retention_days: int = RETENTION_DAYS
) -> datetime:
    """Return the latest ``retained_from`` timestamp that has expired at ``as_of``."""
    if retention_days < 1:
        raise ValueError("Records are kept for at least one day")
    return utc(as_of) - timedelta(retention_days)


class ImageStores:
    """The image stores under one root directory. Each store has a unique key column."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)

    def names(self) -> list[str]:
        """List all store names, ignoring directories without a layout file."""
        layout_paths = filesystem.list_matching_paths(
            self.spark, self.root, f"store=*/{_LAYOUT_FILE}"
        )
        return [path.split("/")[0].removeprefix("store=") for path in layout_paths]

    def folder(self, name: str) -> str:
        """Return a store's directory path."""
        return f"{self.root}/store={name}"

    def key(self, name: str) -> str:
        """Return the name of a store's key column."""
        return self._layout(name)["key"]

    def days(self, name: str) -> list[str]:
        """List a store's date partitions, oldest first."""
        return filesystem.list_matching_paths(
            self.spark, self.folder(name), "retained_date=*"
        )

    def writes(
        self, name: str, date_partition: str = "retained_date=*", write_id: str = "*"
    ) -> list[str]:
        """List a store's write partitions, optionally filtered by date partition or write ID."""
        return filesystem.list_matching_paths(
            self.spark, self.folder(name), f"{date_partition}/write={write_id}"
        )

    def read(self, name: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a whole store, or only the given date or write partitions."""
        schema = StructType.fromDDL(self._layout(name)["columns"])
        partitions = self.days(name) if partitions is None else partitions
        return read_partitions(self.spark, self.folder(name), partitions, schema)

    def unseen(self, records: DataFrame, *names: str) -> DataFrame:
        """Drop records whose key is in any named store, scanning only matching date partitions."""
        partitions_by_store = {
            name: partitions for name in names if (partitions := self.days(name))
        }
        if not partitions_by_store:
            return records
        (key,) = {self.key(name) for name in partitions_by_store}
        retained_date = utc_date("retained_from").alias("retained_date")
        incoming_keys = scratch_table(records.select(key, retained_date))
        partitions = list_partitions(incoming_keys, "retained_date")
        stored_keys = union_all(
            self.read(name, sorted(partitions.intersection(store_partitions))).select(
                key
            )
            for name, store_partitions in partitions_by_store.items()
        )
        matched_keys = materialize_for_size_stats(
            stored_keys.join(incoming_keys.select(key), key, "left_semi")
        )
        return lookup_join(
            records, matched_keys, key, "left_anti", probe=incoming_keys
        ).select(*records.columns)

    def add(self, name: str, records: DataFrame, key: str = "upload_id") -> None:
        """Idempotently append the ``records`` not yet stored. The input must be deduplicated."""
        self.write(self.unseen(records, name), {name: lit(True)}, key)

    def write(
        self, records: DataFrame, routes: Mapping[str, Column], key: str = "upload_id"
    ) -> str:
        """Route each new record to the first store whose condition matches; return the write ID.

        All stores are written in one pass. The write is atomic per date partition.
        """
        write_id = uuid.uuid4().hex
        output = records.withColumns(
            {"retained_date": utc_date("retained_from"), "write": lit(write_id)}
        )
        schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in output.dtypes)
        for name in routes:
            self._lay_out(name, {"key": key, "columns": schema_ddl})
        # Repartition by date only: a record's route may change if a lost task is recomputed.
        repartitioned = repartition_for_write(
            output, ["retained_date"], shuffle_large="content" not in output.columns
        )
        routed = repartitioned.withColumn("store", first_reason(routes))
        replace_partitions(
            routed, self.root, "store", "retained_date", "write", cluster=False
        )
        return write_id

    def _lay_out(self, name: str, layout: dict[str, str]) -> None:
        layout_file = f"{self.folder(name)}/{_LAYOUT_FILE}"
        if not filesystem.exists(self.spark, layout_file):
            filesystem.create_text(self.spark, layout_file, json.dumps(layout))
        elif (existing_layout := self._layout(name)) != layout:
            raise ValueError(
                f"The store {name} has the layout {existing_layout}, not {layout}"
            )

    def _layout(self, name: str) -> dict[str, str]:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.folder(name)}/{_LAYOUT_FILE}")
        )
