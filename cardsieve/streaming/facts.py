"""Exactly-once streaming ingestion of transactions into the fact table."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators.relational import filter_by_id_ranges, deduplicate_transactions
from cardsieve.scratch import materialize
from cardsieve.sources.layout import get_fact_layout
from cardsieve.sources.stored_table import StoredTable
from cardsieve.streaming.runner import append_to_ledger, start


def record_unseen(ledger: StoredTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate the batch and append the transactions not yet in the ledger, using `append_to_ledger`.

    Ids are looked up across all dates, because a correction may have changed a transaction's date. Since ids
    increase over time, Parquet statistics let the scan skip files outside the incoming id ranges.
    """
    incoming_df = materialize(batch.select("id", "date"), "arrivals")
    candidate_ids_df = filter_by_id_ranges(ledger.read().select("id"), incoming_df)
    existing_ids_df = materialize(
        candidate_ids_df.join(incoming_df, "id", "left_semi").distinct(), "known-ids"
    )
    return append_to_ledger(
        ledger,
        deduplicate_transactions(batch.join(existing_ids_df, "id", "left_anti")),
        batch_id,
        like=incoming_df,
    )


def load_continuously(
    transactions: DataFrame,
    table: StoredTable,
    every: str | None = None,
    grain: str = "month",
) -> StreamingQuery:
    """Start a streaming query that appends transactions to a fact table in the optimized layout.

    Batches are deduplicated against the table itself, including bulk-loaded rows. Rebuilding the table
    drops its checkpoint tag, so the next start reprocesses the entire inbox.
    """
    table.create_if_missing(transactions.schema, get_fact_layout(grain))
    if table.tag("checkpoint") is None:
        table.set_tags(checkpoint=f"_checkpoint-{uuid.uuid4().hex}", batch_id=-1)
    return start(
        transactions,
        table,
        partial(record_unseen, table),
        every,
        table.tag("checkpoint"),
    )
