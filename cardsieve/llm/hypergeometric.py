"""Split exact quotas across equal-sized shards as a full random shuffle would, without performing one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outcomes further than this multiple of sqrt(draws) from the mean have probability below 2e-22 (Hoeffding's bound).
_SUPPORT_RADIUS = 5

_LEVELS_PER_STAGE = 4


def split_quotas(quotas_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute each source's quota of items across `num_shards` shards.

    `quotas_df` has a single row with a `quotas` array of item counts per source. Returns the `first` item and
    the item `count` for each `shard` and `source_index`. A source's ranges are disjoint and cover its quota,
    and shard totals differ by at most one.

    Each node of a binary tree covers a range of shards and assigns a multivariate hypergeometric sample of its
    items to its left child. Nodes are rows with one entry per source, and are repartitioned as the tree grows.
    """
    nodes_df = quotas_df.select(
        F.lit(0).cast("long").alias("shard"),
        F.lit(num_shards).cast("long").alias("width"),
        F.transform(
            "quotas", lambda quota: _item_range_struct(F.lit(0).cast("long"), quota)
        ).alias("items"),
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                min(1 << level, quotas_df.sparkSession.sparkContext.defaultParallelism),
                "shard",
            )
        nodes_df = _split_nodes(nodes_df, seed)
    leaves_df = nodes_df.select(
        "shard", F.posexplode("items").alias("source_index", "items")
    )
    return leaves_df.select("shard", "source_index", "items.*").where("count > 0")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` in a `population` appear in `draws` taken without replacement.

    Uses the Gumbel-max trick: a single pass accumulates the log ratios of successive probabilities and keeps the
    outcome with the highest score after adding Gumbel noise, which selects each with exactly its probability.
    """
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    radius = _SUPPORT_RADIUS * F.sqrt(F.least(draws, successes))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - radius)
    )
    upper_bound = F.least(draws, successes, F.ceil(mean + radius))

    def update_best(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = F.struct(
            (acc["log_odds"] - F.log(-F.log(uniform))).alias("score"),
            outcome.alias("outcome"),
        )
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        best = F.greatest(acc["best"], candidate).alias("best")
        return F.struct((acc["log_odds"] + F.log(ratio)).alias("log_odds"), best)

    initial_best = (
        F.lit(None).cast("struct<score: double, outcome: long>").alias("best")
    )
    initial_state = F.struct(F.lit(0.0).alias("log_odds"), initial_best)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_best
    )["best"]["outcome"]


def _split_nodes(nodes_df: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. Single-shard nodes pass through unchanged."""
    left_width = F.shiftright("width", 1)
    total = F.aggregate(
        "items", F.lit(0).cast("long"), lambda acc, items: acc + items["count"]
    )
    left_total = F.call_function(
        "div", total.cast("decimal(19, 0)") * left_width, F.col("width")
    )

    def sample_source(urn: Column, items: Column) -> Column:
        """Sample one source's count, which is hypergeometric conditional on the counts of the preceding sources."""
        node_seed = F.xxhash64(F.lit(seed), "shard", "width", F.size(urn["drawn"]))
        # Wrap the sample in a single-element array so that it is evaluated once but can be referenced twice.
        sample = F.array(
            sample_hypergeometric(urn["pool"], items["count"], urn["wanted"], node_seed)
        )
        remaining = urn["pool"] - items["count"]
        return F.transform(
            sample,
            lambda count: _urn_struct(
                remaining, urn["wanted"] - count, F.array_append(urn["drawn"], count)
            ),
        )[0]

    initial_urn = _urn_struct(total, left_total, F.array().cast("array<long>"))
    sampled_df = nodes_df.withColumn(
        "drawn", F.aggregate("items", initial_urn, sample_source)["drawn"]
    )
    left = F.zip_with(
        "items", "drawn", lambda items, count: _item_range_struct(items["first"], count)
    )
    right = F.zip_with(
        "items",
        "drawn",
        lambda items, count: _item_range_struct(
            items["first"] + count, items["count"] - count
        ),
    )
    shard, width = F.col("shard"), F.col("width")
    children = F.array(
        _node_struct(shard, left_width, left),
        _node_struct(shard + left_width, width - left_width, right),
    )
    return sampled_df.select(F.inline(children)).where("width > 0")


def _node_struct(shard: Column, width: Column, items: Column) -> Column:
    return F.struct(shard.alias("shard"), width.alias("width"), items.alias("items"))


def _item_range_struct(first: Column, count: Column) -> Column:
    return F.struct(first.alias("first"), count.alias("count"))


def _urn_struct(
    population: Column, remaining_draws: Column, drawn_counts: Column
) -> Column:
    return F.struct(
        population.alias("pool"),
        remaining_draws.alias("wanted"),
        drawn_counts.alias("drawn"),
    )
