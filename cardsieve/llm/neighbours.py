"""Approximate nearest neighbour search by cosine similarity, using a distributed kd-tree of random projections.

The top of the tree is fitted on a bounded sample and partitions the vectors into shards; each shard's task builds
its own subtree. A query searches its home shard first. It then probes only the shards that the chi-square test in
`projected_search` cannot prune, using the neighbours already found as a lower bound on the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.batches import iter_run_slices
from cardsieve.llm.kdtree import Leaf, Split, build_tree
from cardsieve.llm.projected_search import Projection, Shard, chi_square_quantile
from cardsieve.scratch import materialize

_QUERY_BLOCK = 2048
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. Each true neighbour is found with probability at least `confidence`.

    A shard holds about `shard_values` vector components. `sample_rows` caps the sample, and thus the top-level tree.
    """

    projections: int = 12
    confidence: float = 0.98
    shard_values: int = 1 << 21
    sample_rows: int = 1 << 16
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index. `vectors` holds each valid row with its `cell` (a leaf of `top`) and sub-partition (`part`).

    `cells` holds each cell's number of `parts`, which exceeds one when duplicates or a sparse sample cause skew.
    """

    vectors: DataFrame
    cells: DataFrame
    top: Split | Leaf
    projection: Projection

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` neighbours found per (`vec_id`, `embedding`) row: `query_id`, `rank`, `vec_id`, `score`.

        A query never matches its own id, and returns all other rows if there are fewer than `k`. Ties go to the smaller
        id. Rows with the same id are deduplicated by highest cosine similarity. Invalid queries return no rows.
        """
        valid_queries = (
            _filter_valid_vectors(queries)
            .where(F.size("embedding") <= len(self.projection.matrix))
            .distinct()
        )
        home_probes = _assign_cells(valid_queries, self.top, self.projection).join(
            F.broadcast(self.cells), "cell", "left"
        )
        home_probes = home_probes.withColumns(
            {"part": _cell_partition(), "floor": F.lit(-math.inf)}
        )
        home_hits = materialize(_top_k_hits(self._hits(home_probes, k), k), "nearby")

        min_scores = home_hits.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score"
        )
        with_bounds = home_probes.join(min_scores, "vec_id", "left").withColumn(
            "floor", F.coalesce("score", "floor")
        )
        with_bounds = with_bounds.select(
            "vec_id", "embedding", "floor", F.struct("cell", "part").alias("home")
        )
        probe_schema = with_bounds.withColumn("cell", F.lit(0).cast("long")).schema
        probes = with_bounds.mapInArrow(
            partial(_find_candidate_cells, self.top, self.projection), probe_schema
        )
        partition_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        probes = probes.join(F.broadcast(self.cells), "cell").withColumn(
            "part", partition_ids
        )
        cross_shard_hits = self._hits(
            probes.where(F.struct("cell", "part") != F.col("home")), k
        )
        return _top_k_hits(home_hits.drop("rank").unionByName(cross_shard_hits), k)

    def _hits(self, probes: DataFrame, k: int) -> DataFrame:
        """Search the probed shards. Vectors sort before queries, so a task holds one shard and streams its queries."""
        queries = probes.select("cell", "part", "vec_id", "embedding", "floor").where(
            F.col("part").isNotNull()
        )
        combined = self.vectors.unionByName(queries, allowMissingColumns=True)
        combined = combined.select(
            (F.shiftleft("cell", 32) + F.col("part")).alias("shard"),
            "vec_id",
            "embedding",
            "floor",
        )
        ordered = combined.repartition("shard").sortWithinPartitions(
            "shard", F.isnotnull("floor"), "vec_id"
        )
        return ordered.mapInArrow(
            partial(_search_shards, self.projection, k), _HITS_SCHEMA
        )


def build_index(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> VectorIndex:
    """Build an index from the `vec_id` and `embedding` columns; other columns are ignored.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component, are invalid
    and are skipped. Vectors are zero-padded to the length of the longest; queries longer than that are invalid.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    num_rows, dimension = valid_vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    matrix = np.random.default_rng(settings.seed).standard_normal(
        (dimension, settings.projections)
    )
    projection = Projection(
        matrix, chi_square_quantile(settings.confidence, settings.projections)
    )
    rows_per_shard = max(1, settings.shard_values // dimension)
    sample = _sample_projections(valid_vectors, projection, num_rows, settings)
    top = build_tree(sample, max(1, len(sample) * rows_per_shard // max(num_rows, 1)))

    with_cells = materialize(_assign_cells(valid_vectors, top, projection), "vectors")
    # The cell count cannot exceed the sample size, which bounds every broadcast of this table.
    cells = materialize(
        with_cells.groupBy("cell").agg(
            F.ceil(F.count("*") / (2 * rows_per_shard)).alias("parts")
        ),
        "cells",
    )
    vectors = (
        with_cells.join(F.broadcast(cells), "cell")
        .withColumn("part", _cell_partition())
        .drop("parts")
    )
    return VectorIndex(vectors, cells, top, projection)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _cell_partition() -> Column:
    return F.pmod(F.xxhash64("vec_id"), "parts")


def _sample_projections(
    valid_vectors: DataFrame,
    projection: Projection,
    num_rows: int,
    settings: SearchSettings,
) -> np.ndarray:
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list(projection.shadows(vectors)))

    sample_key = F.pmod(F.xxhash64("vec_id", "embedding"), 1 << 53) / (1 << 53)
    sampled_vectors = valid_vectors.where(sample_key * num_rows < settings.sample_rows)
    projected = sampled_vectors.select(
        sample_key.alias("lot"),
        F.arrow_udf(project, "array<double>")("embedding").alias("shadow"),
    )
    sample = projected.orderBy("lot").limit(settings.sample_rows).toArrow()["shadow"]
    return (
        sample.combine_chunks().flatten().to_numpy().reshape(-1, settings.projections)
    )


def _assign_cells(
    vectors: DataFrame, top: Split | Leaf, projection: Projection
) -> DataFrame:
    def find_home_cells(embeddings: pa.Array) -> pa.Array:
        cells = np.empty(len(embeddings), np.int64)
        for leaf, row_indices in top.homes(
            projection.shadows(embeddings), np.arange(len(embeddings))
        ):
            cells[row_indices] = leaf.number
        return pa.array(cells)

    return vectors.withColumn("cell", F.arrow_udf(find_home_cells, "long")("embedding"))


def _find_candidate_cells(
    top: Split | Leaf, projection: Projection, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_scores = batch["floor"].to_numpy()
        radius = np.where(
            np.isinf(min_scores), np.inf, projection.stopping_radius(min_scores)
        )
        for leaf, query_indices in top.within(
            projection.shadows(batch["embedding"]), np.arange(len(batch)), radius
        ):
            yield batch.take(query_indices).append_column(
                "cell", pa.array(np.full(len(query_indices), leaf.number))
            )


def _search_shards(
    projection: Projection, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_run_slices(batch["shard"].to_numpy())
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        vector_batches: list[pa.RecordBatch] = []
        shard = None
        for chunk in shard_chunks:
            query_start = chunk["floor"].null_count
            vector_batches += [chunk[:query_start]] if query_start else []
            for start in range(
                query_start, len(chunk) if vector_batches else 0, _QUERY_BLOCK
            ):
                shard = shard or Shard(
                    *_ids_and_directions(pa.concat_batches(vector_batches), projection),
                    projection,
                    k
                )
                query_block = chunk[start : start + _QUERY_BLOCK]
                query_ids, unit_vectors = _ids_and_directions(query_block, projection)
                query_indices, neighbour_ids, scores = shard.search(
                    query_ids, unit_vectors, query_block["floor"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids[query_indices],
                        "vec_id": neighbour_ids,
                        "score": scores,
                    }
                )


def _ids_and_directions(
    batch: pa.RecordBatch, projection: Projection
) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), projection.directions(batch["embedding"])


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query. Each shard contributes at most `k` hits to a query."""
    best_scores = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
