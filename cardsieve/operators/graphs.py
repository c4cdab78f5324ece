"""Graph algorithms on edge lists, built from joins and partial aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.relational import join_skewed
from cardsieve.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with their `component`, given undirected edges (`node`, `neighbour`).

    The label is one of the component's own nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into
    the node with the lowest hash among itself and its neighbours. The graph shrinks by a constant
    factor per iteration, so even a long chain takes a logarithmic number of progressively cheaper
    iterations. Even iterations order by node id, which contracts a star centred on its smallest node at once.
    """
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    edges = _clean_edges(edges.select("node", "neighbour").union(reversed_edges))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        iteration = len(mappings)
        min_sort_key = F.min(
            F.least(
                _node_sort_key("node", iteration),
                _node_sort_key("neighbour", iteration),
            )
        )
        mapping = materialize(
            edges.groupBy("node").agg(min_sort_key["id"].alias("component")),
            "graph-merges",
        )
        edges = _clean_edges(
            _relabel(_relabel(edges, "node", mapping), "neighbour", mapping)
        )
        mappings.append(mapping)

    if not mappings:
        return edges.withColumnRenamed("neighbour", "component")
    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return components


def _node_sort_key(node_col: str, iteration: int) -> Column:
    """Build a sort key that orders by node id in even iterations and by a deterministic salted hash in odd ones."""
    priority = F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.lit(0)
    return F.struct(priority.alias("place"), F.col(node_col).alias("id"))


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where(F.col("node") != F.col("neighbour")).distinct(), "graph-edges"
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unmapped nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    relabelled = df.join(labels, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(df.columns)


def bipartite_pagerank(
    edges: DataFrame, iterations: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Compute personalised PageRank on distinct edges (`left`, `right`, `marks_seed`).

    Seeds are the left nodes with a `marks_seed` edge; they share an initial score of 1, and random walks
    restart at them. Returns (`node`, `score`) for the left and for the right side. Materialize `edges`
    first, as it is read in every iteration.

    Each side depends only on the other side's previous scores, so a hop in one direction propagates the
    scores of two successive iterations. This halves the number of edges to join.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    sides = ("left", "right")
    restart_weight = F.max("marks_seed").cast("double")
    scores = edges.groupBy("left").agg(
        F.count("*").alias("degree"),
        restart_weight.alias("now"),
        ((1 - damping) * restart_weight).alias("next"),
    )
    for hop in range(iterations):
        source = sides[hop % 2]
        target = sides[1 - hop % 2]
        if hop == iterations - 1:
            # Materialize the last hop's input, as it is reused for one side of the result.
            scores = source_scores = materialize(scores, "graph-scores")
        base_score = (1 - damping) * restart_weight if target == "left" else F.lit(0.0)
        score_aggs = [
            (base_score + damping * F.sum(F.col(name) / F.col("degree"))).alias(name)
            for name in ("now", "next")
        ]
        scores = (
            join_skewed(edges, scores, source)
            .groupBy(target)
            .agg(*score_aggs, F.count("*").alias("degree"))
        )

    seed_count = max(1, edges.where("marks_seed").select("left").distinct().count())

    def normalize_scores(df: DataFrame, side: str, score_col: str) -> DataFrame:
        return df.select(
            F.col(side).alias("node"), (F.col(score_col) / seed_count).alias("score")
        )

    scores_by_side = {
        source: normalize_scores(source_scores, source, "next"),
        target: normalize_scores(scores, target, "now"),
    }
    return scores_by_side["left"], scores_by_side["right"]
