"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

import corpus_pipeline
from cardsieve.llm.batches import SLICE_BYTES, limit_arrow_batch_size


def test_packing_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    docs = session.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    corpus_pipeline.pack(session, docs, "")
    assert (
        max(size for (size,) in docs.mapInArrow(get_batch_sizes, "size long").collect())
        < 3 * SLICE_BYTES
    )


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1000"
