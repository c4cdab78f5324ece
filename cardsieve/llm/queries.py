"""Job entry points for the operators. Each takes a SparkSession and a directory of corpus tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.language import fit_language_model
from cardsieve.llm.mixing import assign_cyclic_weights, plan_mix
from cardsieve.llm.near_duplicates import find_near_duplicate_classes
from cardsieve.llm.neighbours import build_index
from cardsieve.llm.packing import PackingSettings, tokenize_and_split, pack_pieces
from cardsieve.llm.quality import fit_quality_model
from cardsieve.llm.toxicity import fit_toxicity_model

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
PACKING = PackingSettings(end_id=1, capacity=2048)
TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` from the `labels` table, aliasing `label_col` to `label`."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer path under `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.where(~is_held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_labels(spark, folder, "quality").where(~is_held_out)
    )
    return _score_held_out(docs, is_held_out, model.score("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_labels(spark, folder, "toxic").where(~is_held_out)
    )
    return _score_held_out(docs, is_held_out, model.score("text"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return find_near_duplicate_classes(read_table(spark, folder, "documents"))


def nearest_embeddings(
    spark: SparkSession, folder: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is divisible by `every`."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(
        embeddings.where(F.col("vec_id") % every == 0), k
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a source-weighted mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    report = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).report()
    return report.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum in place of token ids."""
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_and_split(docs, tokenizer_file(tokenizer_dir), PACKING)
    checksums_df = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ticket",
    )
    return pack_pieces(checksums_df, docs.count(), PACKING)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold` in a deterministic split into `of` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _score_held_out(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
