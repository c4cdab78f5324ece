"""Read incoming files as a stream and apply each micro-batch to stored tables exactly once.

Duplicates and late rows must be handled however late they arrive, so no watermark could ever evict a
transaction from the state store. Jobs that need this history keep it in a *ledger*: a narrow Parquet
table of received rows, from which a batch reads only the partitions or ids that it affects.
A ledger costs a few bytes per row, holds no state on executors, and is read by ordinary batch plans,
which aggregate duplicates before the shuffle and split hot keys. When a batch affects ids across the
entire history, no part of a ledger could be pruned; those jobs keep keyed state on disk instead.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.money import cast_money_to_decimal
from cardsieve.schemas import SCHEMAS
from cardsieve.scratch import scratch_scope
from cardsieve.session import scoped_settings
from cardsieve.sources.stored_table import StoredTable

DEFAULT_BATCH_BYTES = 64 * 2**30

# A partition is compacted once this many batches have appended files to it.
MAX_APPENDS = 32

ROWS_PER_PARTITION = 1_000_000

# Each task partially aggregates its input by id, and Spark's default split holds about 20 million labels.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_deliveries(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under `<inbox_dir>/<table_name>` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return cast_money_to_decimal(reader.parquet(f"{inbox_dir}/{table_name}"))


def estimate_shuffle_partitions(spark: SparkSession, expected_rows: int) -> int:
    """Estimate the shuffle partition count for a new stream that will ingest `expected_rows` in total.

    The checkpoint fixes this count, and state partitions are never split or merged. With too few, every
    task grows with the data, while Spark's default of 200 would overload a small machine.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(expected_rows / ROWS_PER_PARTITION),
    )


def start(
    stream: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    checkpoint_dir: str = "_checkpoint",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_id)` on each micro-batch to update `table`.

    `every` is the trigger interval, such as "1 minute"; if it is None, the query processes the available
    data and stops. `checkpoint_dir` is relative to the table's path. The last batch may be replayed after
    a restart, so `process_batch` must be idempotent, or commit `batch_id` as a tag and check it with
    `is_pending`.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_in_scratch_scope
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Each open state store holds off-heap buffers, which an availableNow query does not need to retain.
    unload_settings = {} if every else {f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true"}
    with scoped_settings(
        table.spark, _ROCKSDB_STATE_SETTINGS | _SMALL_SPLIT_SETTINGS | unload_settings
    ):
        return writer.option(
            "checkpointLocation", f"{table.path}/{checkpoint_dir}"
        ).start()


def is_pending(table: StoredTable, batch_id: int) -> bool:
    """Return True if the table has not yet committed this batch."""
    return batch_id > table.tag("batch_id", -1)


def append_to_ledger(
    ledger: StoredTable, df: DataFrame, batch_id: int, like: DataFrame | None = None
) -> DataFrame:
    """Idempotently append a batch to a ledger and return its stored rows; a replay returns the same rows."""
    if is_pending(ledger, batch_id):
        ledger.compact(MAX_APPENDS)
        ledger.append(df, like, batch_id=batch_id)
    return ledger.last_written()
