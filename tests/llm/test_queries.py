"""Integration tests for the jobs and pipeline on the sample tables, evaluating models on held-out data."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardsieve.llm import queries
from cardsieve.llm.__main__ import main
from cardsieve.llm.crosscheck import SOURCE_TARGETS_SQL
from cardsieve.scratch import materialize
from tests.compare import area_under_roc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def collect_stage_results(spark, docs, data_dir: str) -> list[pd.DataFrame]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.toPandas())
    return results


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    rows = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert (
        0.2 < rows.held_out.mean() < 0.3
        and (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.99
    )


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_predicts_held_out_labels(spark, sample_dir, job, label, least):
    scores = job(spark, sample_dir).toPandas()
    rows = scores[scores.held_out].merge(table(sample_dir, "labels"))
    assert len(scores) == len(table(sample_dir, "documents"))
    assert (
        area_under_roc(rows.score, rows[label]) >= least
        and (rows.predicted == rows[label]).mean() >= 0.95
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = np.stack(table(sample_dir, "embeddings").sort_values("vec_id").embedding)
    true_neighbours = np.argsort(-vectors[::50] @ vectors.T)[:, 1:6]
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        len(actual) == true_neighbours.size
        and np.mean(
            [row.vec_id in true_neighbours[row.query_id // 50] for row in actual]
        )
        >= 0.9
    )


def test_mix_targets_match_sql_reference(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("documents", table(sample_dir, "documents"))
        expected = conn.sql(SOURCE_TARGETS_SQL).df().set_index("source").sort_index()
    by_source = queries.source_mix(spark, sample_dir).toPandas().groupby("source")
    assert np.allclose(by_source[["source_size", "target"]].max(), expected)
    assert (
        (by_source.taken.sum() - expected.target).abs() <= by_source["size"].max() / 2
    ).all()


def test_piece_checksums_match_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    docs = table(sample_dir, "documents")
    encodings = tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(docs.doc_id, encodings, strict=True)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["duplicate_classes", sample_dir, str(tmp_path / "classes.parquet")])
    rows = table(str(tmp_path), "classes").merge(table(sample_dir, "documents"))
    assert len(rows) == 1000 and (rows.groupby("text").class_id.nunique() == 1).all()


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    labels = table(sample_dir, "labels")
    *doc_outputs, pieces = high_quality, lang_filtered, deduplicated, mixed, _ = (
        collect_stage_results(spark, docs, sample_dir)
    )
    assert all(list(output.columns) == docs.columns for output in doc_outputs)
    assert (labels.doc_id.isin(high_quality.doc_id) == labels.quality).mean() > 0.99
    assert len(lang_filtered) >= 0.99 * len(high_quality) and set(
        lang_filtered.doc_id
    ) <= set(high_quality.doc_id)
    assert (
        deduplicated.text.is_unique
        and 0.95 * lang_filtered.text.nunique()
        < len(deduplicated)
        < lang_filtered.text.nunique()
    )
    assert (
        set(mixed.doc_id) < set(deduplicated.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert Counter(pieces.doc_id[pieces.start == 0]) == Counter(mixed.doc_id)
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()


def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(spark, sample_dir):
    generator = TextGenerator()
    edge_case_rows = [
        (-1 - id_, text, None, None) for id_, text in enumerate(EDGE_CASE_TEXTS)
    ]
    clean_rows = [(-20 - id_, generator.text(50), "north", "web") for id_ in range(6)]
    clean_rows.append((None, generator.text(50), "north", None))
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows + clean_rows + clean_rows[:2])
    )
    *doc_outputs, pieces = collect_stage_results(spark, docs, sample_dir)
    assert all(
        list(output.columns) == docs.columns and set(output.shard) == {"mine"}
        for output in doc_outputs
    )
    assert (
        {text for _, text, *_ in clean_rows} <= set(doc_outputs[2].text)
        and doc_outputs[2].text.is_unique
        and doc_outputs[2].text.all()
    )
    assert (pieces.start == 0).sum() == len(doc_outputs[3])


def test_pipeline_returns_no_rows_for_empty_input(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
