"""Tests for source mixing: targets against a SQL reference, sampling distributions and the full mix."""

import math
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import duckdb
import pytest
from pyspark.sql import functions as F

from cardsieve.llm.crosscheck import SOURCE_TARGETS_SQL
from cardsieve.llm.hypergeometric import sample_hypergeometric, split_quotas
from cardsieve.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from cardsieve.session import create_small_df
from tests.compare import sort_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    with_conflicting_columns,
)

SETTINGS = MixSettings(block_words=40, shard_blocks=30)
DOCS_PER_SOURCE = {"hot": 700, "Z": 2, "a": 25, "é": 60, "": 120, None: 90}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (id_, "w\xa0w\v" * (id_ % 23), None, source)
        for id_, source in enumerate(sources)
    ]
    return with_conflicting_columns(
        documents(
            spark,
            [
                *rows,
                *[(None, "one row", None, "copies")] * 400,
                (-1, None, None, "void"),
            ],
        )
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)), SETTINGS)


def test_targets_match_iterative_redistribution_in_sql(docs, mix):
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("source", "text").toArrow())
        expected = sort_rows(conn.sql(SOURCE_TARGETS_SQL).fetchall())
    actual = rows_of(mix.documents.select("source", "source_size", "target").distinct())
    assert actual == [
        (source, size, pytest.approx(target)) for source, size, target in expected
    ]
    assert sum(target == 3 * size > 0 for _, size, target in actual) >= 2


def test_each_source_is_within_half_a_document_of_target(docs, mix):
    rows_by_source = defaultdict(list)
    for row in mix.report().collect():
        rows_by_source[row.source].append(row)
    assert sum(
        map(len, rows_by_source.values())
    ) == docs.count() and "Python" not in get_physical_plan(mix.report())
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        copies = [row.copies for row in rows if row.size] or [0]
        assert max(copies) <= min(3, min(copies) + 1)


def test_shards_are_balanced_and_mixed_and_contain_planned_rows(docs, mix):
    mixed_rows = mix.rows_of(docs, "shard").collect()
    planned_copies = Counter()
    for row in mix.report().collect():
        planned_copies[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies and {
        row.key for row in mixed_rows
    } == {"mine"}
    shards = defaultdict(list)
    for row in mixed_rows:
        shards[row.shard].append(row)
    word_counts = [
        sum(len(row.text.encode().split()) for row in rows) for rows in shards.values()
    ]
    assert len(shards) > 8 and max(word_counts) < 1.25 * min(word_counts)
    assert all(len({row.source for row in rows}) >= 3 for rows in shards.values())


def test_mix_plan_is_independent_of_partitioning(docs, mix):
    repartitioned_mix = plan_mix(
        docs.repartition(5), assign_cyclic_weights(docs, (1, 2, 3)), SETTINGS
    )
    assert rows_of(repartitioned_mix.report()) == rows_of(mix.report())


def test_source_without_weight_is_not_sampled(spark):
    docs = documents(
        spark,
        [
            *[(id_, text, None, "odd") for id_, text in enumerate(EDGE_CASE_TEXTS)],
            (99, "a b", None, "x"),
        ],
    )
    weights = create_small_df(
        spark, [("odd", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    report = plan_mix(docs, weights).report()
    expected_sizes = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    *edge_case_rows, unweighted_row = rows_of(report.select("doc_id", "size", "copies"))
    assert [
        size for _, size, _ in edge_case_rows
    ] == expected_sizes and unweighted_row == (99, 2, 0)
    assert all((copies > 0) == (size > 0) for _, size, copies in edge_case_rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_table_without_words_produces_empty_mix(spark, texts):
    docs = numbered(spark, texts)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1,)))
    assert (
        rows_of(mix.report().select("target", "taken")),
        mix.rows_of(docs).count(),
    ) == ([(0.0, 0)] * len(texts), 0)


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *[F.lit(value).cast("long") for value in (20, 14, 9)], F.col("id")
    )
    counts = dict(spark.range(20_000).groupBy(sample_col).count().collect())
    assert counts.keys() <= set(range(3, 10))
    for outcome in range(3, 10):
        expected = (
            20_000
            * math.comb(14, outcome)
            * math.comb(6, 9 - outcome)
            / math.comb(20, 9)
        )
        assert abs(counts[outcome] - expected) < 4 * math.sqrt(expected)


def test_split_quotas_assigns_disjoint_ranges_with_full_shuffle_variance(spark):
    quotas, num_shards = [60_000, 0, 30_000, 7], 301
    ranges = rows_of(
        split_quotas(
            create_small_df(spark, [(quotas,)], "quotas array<long>"),
            num_shards,
            seed=1,
        )
    )
    shard_sizes = Counter()
    end_offsets = [0] * len(quotas)
    for shard, source, start, count in ranges:
        assert start == end_offsets[source]
        end_offsets[source] += count
        shard_sizes[shard] += count
    assert (
        end_offsets == quotas
        and len(shard_sizes) == num_shards
        and set(shard_sizes.values()) == {299, 300}
    )
    source_counts = [count for _, source, _, count in ranges if source == 2]
    assert pvariance(source_counts) == pytest.approx(
        fmean(source_counts) * 2 / 3, rel=0.25
    )
