"""Near-duplicate detection using ProbMinHash sketches, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts whose sketches match in a band share a bucket, and a single task
links the bucket's members. It verifies a pair only if the two are not already connected, and emits only edges
that merge two components. Candidate pairs are never materialized.

A bucket too large for one task is split into blocks, each linked in the same way. If its members still span
several classes, those outside the largest class are compared with all members, one tile at a time. No candidate
pair is lost, and the cost of a large near-duplicate cluster is proportional to its size times its outlier count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import (
    clean_text,
    map_texts,
    iter_run_slices,
    iter_text_slices,
)
from cardsieve.llm.probminhash import Shingles
from cardsieve.llm.sieve import split_by_bloom_filter
from cardsieve.operators.graphs import connected_components
from cardsieve.operators.relational import join_skewed, filter_not_null
from cardsieve.scratch import materialize, staged

# Each text adds one load unit to its block, plus one unit per this many bytes.
_BYTES_PER_LOAD = 8192

# Skip verification when a pair's sketch agreement is more than this many standard deviations below the threshold.
_SKETCH_MARGIN = 4

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DedupSettings:
    """Deduplication settings. The default false negative rate is 3 in 10,000 at the threshold, 1 in a million at 0.85.

    `block_load` is roughly the number of short texts a task holds at once. It affects cost, not which pairs match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_slots: int = 7
    block_load: int = 512

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots


def find_near_duplicate_classes(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each distinct `doc_id` with its `class_id`, the smallest id in its connected component of similar texts.

    `keep` is true only for the document with that id. Texts with no words are duplicates of each other, while null
    text matches nothing. Rows with the same id count as one document, which can match on any of their texts. A null
    id gets a null class and is kept. Columns other than `doc_id` and `text` are ignored.
    """
    classes = (
        docs.select("doc_id")
        .distinct()
        .join(_find_linked_documents(docs, settings), "doc_id", "left")
    )
    class_id = F.coalesce("class_id", "doc_id")
    return classes.select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("doc_id")).alias("keep"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep one unmodified row of `docs` per class from `find_near_duplicate_classes`, plus all rows with a null id."""
    ids_to_drop = (
        _find_linked_documents(docs, settings)
        .where("doc_id != class_id")
        .select("doc_id")
    )
    repeated_ids = (
        filter_not_null(docs, "doc_id")
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
    )
    candidates, passthrough = split_by_bloom_filter(
        docs,
        materialize(ids_to_drop.union(repeated_ids.select("doc_id")), "doubtful"),
        "doc_id",
    )
    retained = candidates.join(ids_to_drop, "doc_id", "left_anti")
    canonical_row = F.min_by(F.struct(docs["*"]), F.to_json(F.struct(docs["*"]))).alias(
        "row"
    )
    deduplicated = (
        filter_not_null(retained, "doc_id")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )
    return (
        filter_not_null(passthrough, "doc_id")
        .union(deduplicated)
        .union(docs.where(F.col("doc_id").isNull()))
    )


def _find_linked_documents(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return the `doc_id` and `class_id` of each document that has an exact or near duplicate."""
    texts = filter_not_null(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    sketch = map_texts(partial(_compute_sketches, settings), "text", "binary").alias(
        "sketch"
    )
    load = (1 + F.floor(F.octet_length("text") / _BYTES_PER_LOAD)).alias("load")
    with staged(
        texts.select("doc_id", F.unhex(F.md5("text")).alias("digest"), load, sketch),
        "sketches",
    ) as sketches:
        canonical_ids = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original")
        )
        exact_duplicates = join_skewed(
            sketches.select("digest", "doc_id"), canonical_ids, "digest"
        ).where("doc_id != original")
        exact_duplicates = materialize(
            exact_duplicates.selectExpr("doc_id AS node", "original AS neighbour"),
            "copies",
        )
        distinct_sketches = sketches.groupBy("digest", "load", "sketch").agg(
            F.min("doc_id").alias("doc_id")
        )
        members = materialize(_bucket_members(distinct_sketches, settings), "buckets")

    candidate_ids = members.select("doc_id").distinct()
    candidates = (
        split_by_bloom_filter(texts, candidate_ids, "doc_id")[0]
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct()
    )
    with staged(
        candidates.select("doc_id", clean_text("text").alias("text"), sketch),
        "candidates",
    ) as contents:
        classes = _assign_classes(
            exact_duplicates.union(
                _find_similar_links(_assign_blocks(members), contents, settings)
            )
        )
        remaining_tiles = materialize(
            _assign_remaining_tiles(members, classes, settings), "seats"
        )
        if remaining_tiles.isEmpty():
            return classes
        class_merges = _assign_classes(
            _find_similar_links(remaining_tiles, contents, settings)
        )
    with_merges = join_skewed(
        classes, class_merges.toDF("class_id", "merged"), "class_id", "left"
    )
    relabelled = with_merges.select(
        "doc_id", F.coalesce("merged", "class_id").alias("class_id")
    )
    return materialize(relabelled.union(class_merges).distinct(), "classes")


def _bucket_members(sketches: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return the members of every non-singleton LSH bucket, with the bucket's number of `blocks`.

    A bucket's id is a hash of its members, so a set of texts that collides in several bands is compared only once.
    """
    band_starts = F.lit(
        [1 + band * settings.band_slots for band in range(settings.bands)]
    )
    band = F.xxhash64(
        "start", F.substring("sketch", F.col("start"), settings.band_slots)
    )
    entries = sketches.withColumn("start", F.explode(band_starts)).select(
        band.alias("band"), "doc_id", "load"
    )
    buckets = entries.groupBy("band").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        F.ceil(F.sum("load") / settings.block_load).alias("blocks"),
    )
    return (
        join_skewed(entries, buckets.where("size > 1"), "band")
        .select("bucket", "blocks", "doc_id", "load")
        .distinct()
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its bucket for all-pairs comparison within that block."""
    tile = F.xxhash64("bucket", _block_index("blocks")).alias("tile")
    role_flags = [F.lit(True).alias("asks"), F.lit(True).alias("answers")]
    return members.select(
        tile, "doc_id", F.col("doc_id").alias("class_id"), *role_flags
    )


def _assign_remaining_tiles(
    members: DataFrame, classes: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Assign each split bucket's members to a tile grid: a row per block of outliers, a column per block of members."""
    split_members = members.where("blocks > 1").join(classes, "doc_id", "left")
    split_members = split_members.withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    class_loads = split_members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load")
    )
    grids = class_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / settings.block_load).alias("rows"),
    )
    unresolved_members = join_skewed(split_members, grids.where("rows > 0"), "bucket")

    def assign_tile(row: Column, column: Column, is_query: bool) -> Column:
        tile = F.xxhash64("bucket", row, column).alias("tile")
        return F.struct(
            tile, F.lit(is_query).alias("asks"), F.lit(not is_query).alias("answers")
        )

    rows, columns = (
        F.sequence(F.lit(0), F.col(count_column) - 1)
        for count_column in ("rows", "blocks")
    )
    target_tiles = F.transform(
        rows, lambda row: assign_tile(row, _block_index("blocks"), is_query=False)
    )
    query_tiles = F.transform(
        columns, lambda column: assign_tile(_block_index("rows"), column, is_query=True)
    )
    assignments = F.when(F.col("class_id") == F.col("largest"), target_tiles).otherwise(
        F.concat(target_tiles, query_tiles)
    )
    return unresolved_members.select("doc_id", "class_id", F.inline(assignments))


def _block_index(count_column: str) -> Column:
    """Hash a member to a block, salted by bucket so that a cluster's blocks overlap and connect across buckets."""
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.col(count_column))


def _find_similar_links(
    assignments: DataFrame, contents: DataFrame, settings: DedupSettings
) -> DataFrame:
    tiles = (
        assignments.join(contents, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("asks"), "doc_id")
    )
    return materialize(
        tiles.mapInArrow(partial(_link_tiles, settings), "node long, neighbour long"),
        "links",
    )


def _assign_classes(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return materialize(
        join_skewed(components, class_ids, "component").selectExpr(
            "node AS doc_id", "class_id"
        ),
        "classes",
    )


def _compute_sketches(settings: DedupSettings, texts: pa.Array) -> pa.Array:
    return pa.array(
        map(bytes, Shingles.of(texts, settings.shingle_words).sketches(settings.slots)),
        pa.binary(),
    )


def _link_tiles(
    settings: DedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between classes that connect every similar query (`asks`) and target (`answers`) in each tile."""
    expected_agreement = settings.threshold * settings.slots
    min_agreement = expected_agreement - _SKETCH_MARGIN * math.sqrt(
        expected_agreement * (1 - settings.threshold)
    )
    for batch in _iter_whole_tiles(batches):
        shingles = Shingles.of(batch["text"], settings.shingle_words)
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint8
        ).reshape(-1, settings.slots)
        is_query, is_target = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
        )
        initial_labels = batch["class_id"].to_numpy()
        labels = initial_labels.copy()
        for tile in iter_run_slices(batch["tile"].to_numpy()):
            for row in tile.start + np.flatnonzero(is_query[tile][:-1]):
                following = slice(row + 1, tile.stop)
                candidates = following.start + np.flatnonzero(
                    is_target[following] & (labels[following] != labels[row])
                )
                agreement = np.count_nonzero(
                    sketches[candidates] == sketches[row], axis=1
                )
                ranked_candidates = candidates[
                    np.argsort(-agreement)[
                        : np.count_nonzero(agreement >= min_agreement)
                    ]
                ]
                for candidate in ranked_candidates:
                    if (
                        labels[candidate] != labels[row]
                        and shingles.similarity(row, candidate)
                        >= settings.threshold - _ROUNDING_TOLERANCE
                    ):
                        min_label, max_label = sorted((labels[row], labels[candidate]))
                        labels[tile][labels[tile] == max_label] = min_label
        yield pa.record_batch({"node": initial_labels, "neighbour": labels}).filter(
            initial_labels != labels
        )


def _iter_whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `tile` so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in iter_text_slices(batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or pending and pending[-1]["tile"][-1].as_py() != tiles[0]:
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)
