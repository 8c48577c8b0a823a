"""Read and write Parquet tables, using explicit schemas to avoid schema inference."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clubmart.operators.tasks import repartition_for_write
from clubmart.schemas import SCHEMAS
from clubmart.sources import filesystem

# Cap the files per micro-batch to limit reprocessing after a failure while consuming a backlog.
FILES_PER_BATCH = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a file or directory named ``<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age."""
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream."""
    if not filesystem.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    # The braces make the path a glob, which lets the streaming source accept a single file too.
    glob_path = table_path(data_dir, f"{{{name}}}")
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(glob_path)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size."""
    struct_type = _as_struct(schema).toNullable()
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from joins."""
    null_struct = lit(None).cast(_as_struct(schema)).alias("no_row")
    return spark.range(0).where("false").select(null_struct).select("no_row.*")


def read_job_output(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, folder):
        return empty_table(spark, schema)
    struct_type = _as_struct(schema)
    return spark.read.schema(struct_type).parquet(folder).select(*struct_type.names)


def partition_folder(*columns: str) -> Column:
    """Build a row's ``column=value`` partition path from path-safe values such as dates."""
    segments = (concat(lit(f"{name}="), col(name).cast("string")) for name in columns)
    return concat_ws("/", *segments)


def list_partitions(rows: DataFrame, *columns: str) -> set[str]:
    """Collect the distinct partition paths of ``rows``. The date range bounds their number."""
    return {
        name for (name,) in rows.select(partition_folder(*columns)).distinct().collect()
    }


def read_partitions(
    spark: SparkSession, folder: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given ``column=value`` partitions of a table without listing the others."""
    if not partitions:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(*(f"{folder}/{name}" for name in partitions)).select(
        *schema.names
    )


def replace_partitions(
    rows: DataFrame, folder: str, *columns: str, cluster: bool = True
) -> None:
    """Write ``rows`` with dynamic partition overwrite, leaving other partitions unchanged."""
    writer = (
        repartition_for_write(rows, columns) if cluster else rows
    ).write.partitionBy(*columns)
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder, mode="overwrite")


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
