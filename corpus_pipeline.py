"""Build training sequences from raw documents: quality and language filtering, deduplication, mixing, packing.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus tables.
All stages except the last preserve their input columns, including any extra ones, and empty input yields
empty output. Stages that send text to Python workers first limit the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.batches import limit_arrow_batch_size
from cardsieve.llm.language import fit_language_model, filter_by_language
from cardsieve.llm.mixing import assign_cyclic_weights, plan_mix
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.quality import drop_low_quality, fit_quality_model
from cardsieve.llm.queries import (
    PACKING,
    SOURCE_WEIGHT_CYCLE,
    read_labels,
    read_table,
    tokenizer_file,
)
from cardsieve.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text counts as empty; with no labels, keep all rows."""
    limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no language in the `lang` column, including null text and text without letters."""
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Rows with a null id are all kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times into shuffled shards to match the source weights. Null counts as a source."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).rows_of(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return chunks of token ids with their positions in the sequences. Repeated rows are packed independently."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs, tokenizer_file(), PACKING).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
