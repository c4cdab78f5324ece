"""Fraud detection on the bipartite graph of cards and merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.graphs import bipartite_pagerank, connected_components
from cardsieve.operators.labels import flag_fraud, labelled, label_count_aggregates
from cardsieve.operators.relational import join_skewed, filter_not_null, union_all
from cardsieve.scratch import materialize
from cardsieve.sources.tables import Tables


def suspect_links(
    transactions: DataFrame, labels: DataFrame, min_fraud_pct: int = 1
) -> DataFrame:
    """Return distinct card-merchant pairs with fraud, where the merchant's fraud rate is at least `min_fraud_pct`."""
    defrauded_card = F.when(F.col("is_fraud"), F.col("card_id")).alias("card_id")
    labelled_txns = labelled(
        filter_not_null(transactions, "card_id", "merchant_id"), labels
    )
    label_counts = materialize(
        labelled_txns.groupBy("merchant_id", defrauded_card).agg(
            *label_count_aggregates()
        ),
        "merchant-fraud",
    )
    suspect_merchants = (
        label_counts.groupBy("merchant_id")
        .agg(
            (100 * F.sum("fraud_txns") >= min_fraud_pct * F.sum("labelled_txns")).alias(
                "is_suspect"
            )
        )
        .where("is_suspect")
    )
    return join_skewed(
        filter_not_null(label_counts, "card_id"), suspect_merchants, "merchant_id"
    ).select("card_id", "merchant_id")


def find_card_rings(links: DataFrame) -> DataFrame:
    """Return each linked card with its ring's id (the smallest card id) and card and merchant counts.

    Each of a card's merchants gets an edge to the card's smallest merchant id. This preserves
    connectivity in a merchant-only graph with at most one edge per link.
    """
    links = materialize(links, "suspect-links")
    min_merchants = links.groupBy("card_id").agg(
        F.min("merchant_id").alias("neighbour")
    )
    components = connected_components(
        join_skewed(links, min_merchants, "card_id").withColumnRenamed(
            "merchant_id", "node"
        )
    )
    with_component = join_skewed(
        links,
        components.withColumnRenamed("node", "merchant_id"),
        "merchant_id",
        "left",
    )
    members = materialize(
        with_component.withColumn("component", F.coalesce("component", "merchant_id")),
        "ring-members",
    )
    ring_stats = members.groupBy("component").agg(
        F.min("card_id").alias("ring_id"),
        F.count_distinct("card_id").alias("ring_cards"),
        F.count_distinct("merchant_id").alias("ring_merchants"),
    )
    return join_skewed(
        members.select("card_id", "component").distinct(), ring_stats, "component"
    ).drop("component")


def propagate_risk(
    transactions: DataFrame,
    labels: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalised PageRank over all cards and merchants, seeded with the defrauded cards."""
    edges = (
        flag_fraud(filter_not_null(transactions, "card_id", "merchant_id"), labels)
        .groupBy(F.col("card_id").alias("left"), F.col("merchant_id").alias("right"))
        .agg(F.bool_or("is_fraud").alias("marks_seed"))
    )
    score_dfs = bipartite_pagerank(
        materialize(edges, "card-merchant-edges"), iterations, damping
    )
    return union_all(
        scores.select(
            F.lit(node_type).alias("node_type"),
            F.col("node").alias("node_id"),
            F.col("score").alias("risk"),
        )
        for node_type, scores in zip(("card", "merchant"), score_dfs, strict=True)
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards linked, directly or transitively, by fraud at the same suspect merchants."""
    tables = Tables(spark, data_dir)
    return find_card_rings(suspect_links(tables.transactions, tables.labels))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score for every card and merchant from its graph proximity to defrauded cards."""
    tables = Tables(spark, data_dir)
    return propagate_risk(tables.transactions, tables.labels)
