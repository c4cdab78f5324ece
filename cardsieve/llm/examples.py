"""Size-bounded samples of labelled documents for training the classifiers."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import clean_text
from cardsieve.operators.relational import union_all
from cardsieve.scratch import staged


def sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, per_label: int
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that stages the `text` and `label` of up to `per_label` documents per label.

    `labels_df` has `doc_id` and `label` (0 or 1). Other label values, unknown documents and documents with
    conflicting labels are ignored. Sampling depends only on the IDs. Null text is treated as empty, and texts
    are deduplicated within each label.
    """
    valid_labels_df = (
        labels_df.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels_df = union_all(
        valid_labels_df.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        for label in (0, 1)
    )
    # The per-label limits above bound the broadcast size.
    examples_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return staged(
        examples_df.select(clean_text("text").alias("text"), "label").distinct(),
        "examples",
    )
