"""Intermediate data, persisted to shared storage so that it survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clubmart.session import default_setting
from clubmart.sources import filesystem

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)
_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, accessible to all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session may fall back to a
    temporary directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="clubmart-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in shared storage without creating it."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> filesystem.ManagedFolder:
    """Create a scratch directory in shared storage that this run owns and may delete."""
    return filesystem.ManagedFolder(spark, _scratch_root(spark), purpose)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch directories created within this context on exit."""
    scratch_dir = create_scratch_dir(spark, "run")
    token = _temporary_root.set(scratch_dir.path)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        scratch_dir.remove(scratch_dir.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet files in scratch storage.

    This is more expensive than a checkpoint, but downstream queries benefit from column pruning and
    accurate size statistics.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a staging table that is dropped when the context exits."""
    staging_dir = create_scratch_dir(rows.sparkSession, "staging")
    try:
        yield _materialize(rows, f"{staging_dir.path}/rows")
    finally:
        staging_dir.remove(staging_dir.path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages intermediate DataFrames until the context exits.

    A staged DataFrame no longer needs its shuffle files, so eager shuffle cleanup is on by default.
    """
    with ExitStack() as stack, default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        yield lambda rows: stack.enter_context(staged(rows))


def _scratch_root(spark: SparkSession) -> str:
    return _temporary_root.get() or get_shared_dir(spark)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
