"""Mix sources to target weights and distribute the result across shuffled shards, using built-in Spark functions.

Each source's documents are concatenated in a seeded random order, repeated up to the source's target size, and
split into blocks of equal word count. Recursive splitting allocates each source's exact block quota across the
shards. Each shard then takes its own range of the source's permuted blocks and shuffles them locally. No step
sorts or collects an entire source, and text is shuffled only when producing the output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.llm.hypergeometric import split_quotas
from cardsieve.operators.relational import join_skewed
from cardsieve.scratch import materialize

# Number of hash buckets used to compute each source's cumulative size in parallel.
_LANES = 4096

# A prime larger than any block count, so multiplying by it modulo that count permutes the blocks.
_STRIDE = (1 << 61) - 1


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the corpus size, with each document sampled at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_blocks: int = 1024
    min_shards: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampling plan. Both tables identify a document by `key` and `twin`, its index among duplicate rows.

    `documents` holds each input row's `doc_id`, `source` and `size`, plus its source's `source_size` and `target`.
    `draws` holds one row per sampled copy of a document, with its `epoch`, `shard` and `order` within the shard.
    """

    documents: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document with its number of sampled `copies`, their `shards` and their total words (`taken`)."""
        # The collected list is bounded by `max_epochs`.
        doc_shards = self.draws.groupBy("key", "twin").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shard_ids = F.coalesce("shards", F.array())
        return self.documents.join(doc_shards, ["key", "twin"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shard_ids)).alias("taken"),
            "source",
            F.size(shard_ids).alias("copies"),
            shard_ids.alias("shards"),
        )

    def rows_of(self, docs: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Apply the plan to the `docs` it was built from, returning one row per sampled copy.

        Each shard's rows are contiguous and ordered. Set `shard_column` to include the shard id. Among rows
        with the same `doc_id`, `source` and `text`, an arbitrary one supplies the remaining columns.
        """
        # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not skew a task.
        is_first = F.row_number().over(Window.partitionBy("key").orderBy("key")) == 1
        keyed = docs.select(_key().alias("key"), F.struct(docs["*"]).alias("row"))
        deduplicated = keyed.withColumn("is_first", is_first).where("is_first")
        mixed = (
            deduplicated.join(self.draws, "key")
            .repartition("shard")
            .sortWithinPartitions("shard", "order")
        )
        row = (
            F.col("row").withField(shard_column, F.col("shard"))
            if shard_column
            else F.col("row")
        )
        return mixed.select(row.alias("row")).select("row.*")


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(weights))[rank % len(weights)])
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan which documents to sample so that each `source` contributes words in proportion to its `weight`.

    Documents are never split, so a source can miss its target by up to half a document. A null source is treated
    like any other, and sources without a positive weight are not sampled. Null and empty texts have size 0 and are
    never sampled. Every row counts as a document, including duplicates and rows with a null id. Other columns are
    ignored. The plan is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    doc_sizes = docs.select(
        "doc_id", "source", _key().alias("key"), count_words("text").alias("size")
    )
    doc_counts = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")),
        "mix-sizes",
    )
    source_sizes = doc_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    sources = materialize(
        _compute_source_targets(source_sizes, weights, settings), "mix-sources"
    )
    exploded = doc_counts.withColumn(
        "twin", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    ).drop("rows")
    documents = _join_by_source(exploded, sources)
    return Mix(
        documents,
        _assign_shards(_select_copies(documents, settings), sources, settings),
    )


def _key() -> Column:
    """Build a 128-bit row fingerprint so that planning does not need to carry the text."""
    hash_inputs = ("doc_id", F.isnull("source"), "source", F.isnull("text"), "text")
    return F.struct(
        F.xxhash64(*hash_inputs).alias("first"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("second"),
    )


def _join_by_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed = source_lookup.withColumnRenamed("source", "same_source")
    return df.join(
        renamed, F.col("source").eqNullSafe(F.col("same_source")), "left"
    ).drop("same_source")


def _compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `target` in words and `quota` in blocks. The global windows see one row per source.

    This is water-filling: redistributing the excess from capped sources leaves all uncapped sources with the same
    words per unit weight. With sources sorted by when they reach their cap, that level is the maximum, over all
    sources, of the level obtained by capping the preceding sources and distributing the remaining budget.
    """
    valid_weights = (
        weights.where(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weight = F.col("weight")
    cap = settings.max_epochs * F.col("source_size")
    cap_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = settings.share * F.sum("source_size").over(full_window) - _sum_before(
        cap, cap_window
    )
    remaining_weight = F.sum(weight).over(full_window) - _sum_before(weight, cap_window)
    levels = _join_by_source(source_sizes, valid_weights).withColumn(
        "level", F.when(weight.isNotNull(), budget / remaining_weight)
    )
    target = F.when(weight.isNull(), 0.0).otherwise(
        F.least(cap, weight * F.max("level").over(full_window))
    )
    return levels.select(
        "source",
        (F.row_number().over(cap_window) - 1).alias("source_index"),
        "source_size",
        target.alias("target"),
        F.ceil(target / settings.block_words).alias("quota"),
    )


def _select_copies(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Repeat each source per epoch, keep the copies whose midpoint precedes the target, and assign each a `block`."""
    doc_hash = F.xxhash64(F.lit(settings.seed), "key", "twin")
    bucketed = documents.where("size > 0").withColumn("lane", F.pmod(doc_hash, _LANES))
    bucket_start = _sum_before(
        F.sum("size"), Window.partitionBy("source_index").orderBy("lane")
    )
    bucket_offsets = bucketed.groupBy("source_index", "lane").agg(
        bucket_start.alias("lane_start")
    )
    offset_in_bucket = _sum_before(
        F.col("size"),
        Window.partitionBy("source_index", "lane").orderBy(doc_hash, "key"),
    )
    midpoint = F.col("lane_start") + offset_in_bucket + F.col("size") / 2
    with_midpoints = bucketed.join(bucket_offsets, ["source_index", "lane"]).withColumn(
        "middle", midpoint
    )
    copies = with_midpoints.withColumn(
        "epoch", F.explode(F.lit(list(range(settings.max_epochs))))
    )
    position = F.col("epoch") * F.col("source_size") + F.col("middle")
    block = F.floor(position / settings.block_words).alias("block")
    return copies.where(position < F.col("target")).select(
        "key", "twin", "epoch", "source_index", block
    )


def _assign_shards(
    copies: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each copy to its block's shard and give it a pseudorandom sort key within that shard."""
    num_blocks = sources.agg(F.zeroifnull(F.sum("quota"))).first()[0]
    num_shards = max(settings.min_shards, math.ceil(num_blocks / settings.shard_blocks))
    root_quotas = sources.agg(
        F.sort_array(F.collect_list(F.struct("source_index", "quota")))["quota"].alias(
            "quotas"
        )
    )
    shard_ranges = materialize(
        split_quotas(root_quotas, num_shards, settings.seed), "mix-shards"
    )
    ranks = join_skewed(
        shard_ranges, sources.select("source_index", "quota"), "source_index"
    ).withColumn(
        "rank", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    shift = F.xxhash64(F.lit(settings.seed), "source_index")
    block = F.pmod(
        F.col("rank").cast("decimal(18, 0)") * _STRIDE + shift, "quota"
    ).cast("long")
    sharded = copies.join(
        ranks.select("source_index", block.alias("block"), "shard"),
        ["source_index", "block"],
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "shard", "key", "twin", "epoch")
    return sharded.select("key", "twin", "epoch", "shard", sort_key.alias("order"))


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
