"""Intermediate tables, written to the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsieve.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        Location(spark, f"file://{tempfile.gettempdir()}").subfolder_until_exit(
            "cardsieve"
        )
    )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Data written there is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    return _get_shared_location(spark).subfolder_until_exit(purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet to truncate lineage. The files are kept until the application or scratch scope ends.

    Unlike `checkpoint()`, a Parquet table is written in one pass, supports pruning on read,
    and gives the optimizer accurate size statistics.
    """
    if scope := _scope.get():
        spark, folder = scope
        return _write_and_read(rows, f"{folder}/{purpose}-{uuid.uuid4().hex}", spark)
    return _write_and_read(
        rows, create_temp_folder(rows.sparkSession, purpose), rows.sparkSession
    )


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block."""
    with _get_shared_location(rows.sparkSession).temporary_subfolder(
        purpose
    ) as temp_folder:
        yield _write_and_read(rows, temp_folder, rows.sparkSession)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in a `with` block on exit, so that streaming jobs do not leak scratch files.

    DataFrames materialized in the block are bound to `spark`. This matters for a micro-batch, whose
    own session may have adaptive query execution disabled.
    """
    with _get_shared_location(spark).temporary_subfolder("scope") as temp_folder:
        token = _scope.set((spark, temp_folder))
        try:
            yield
        finally:
            _scope.reset(token)


def _get_shared_location(spark: SparkSession) -> Location:
    return Location(spark, get_shared_folder(spark))


def _write_and_read(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")
