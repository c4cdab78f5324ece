"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
Training runs in parallel on shards of the examples, and the optimiser states are averaged after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import map_texts, iter_text_slices
from cardsieve.llm.examples import sample_labelled_examples
from cardsieve.llm.logistic import logistic
from cardsieve.llm.words import GOLDEN_GAMMA, Ragged, code_points, split_words
from cardsieve.operators.relational import sums

_REPEATED_WORD_SHAPE = 1


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality classifier.

    `examples_per_label` caps the training sample. The model has `slots` hash buckets plus one weight for the bias.
    """

    examples_per_label: int = 10_000
    examples_per_shard: int = 2_500
    passes: int = 3
    slots: int = 1 << 20
    longest_ngram: int = 2
    learning_rate: float = 0.3
    rate_damping: float = 0.5
    l1: float = 0.01
    l2: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    settings: QualitySettings

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text has label 1. Null and empty texts are scored on the bias alone."""
        return map_texts(self._probabilities, text, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        buckets, scales = _extract_features(texts, self.settings)
        return pa.array(
            logistic(
                self.weights[-1]
                + scales * buckets.holding(self.weights[buckets.values]).sums()
            )
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a classifier on the `text` column of `docs` using `labels` (`doc_id`, `label`).

    See `sample_labelled_examples` for how irregular rows are handled. With no examples, every text scores 0.5.
    """
    state = np.zeros((2, settings.slots + 1), np.float32)
    with sample_labelled_examples(
        docs, labels, settings.examples_per_label
    ) as examples:
        num_shards = max(1, math.ceil(examples.count() / settings.examples_per_shard))
        for epoch in range(settings.passes):
            key = F.xxhash64(F.lit(epoch), "text", "label")
            shards = examples.repartitionById(
                num_shards, F.pmod(key, num_shards).cast("int")
            ).sortWithinPartitions(key)
            deltas = shards.mapInArrow(
                partial(_train_shard, state, settings),
                "slot int, pull float, squares float",
            )
            totals = deltas.groupBy("slot").agg(*sums("pull", "squares")).toArrow()
            state[:, totals["slot"].to_numpy()] += (
                np.stack([totals["pull"], totals["squares"]]) / num_shards
            )
    return QualityModel(ftrl_weights(state.astype(float), settings), settings)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows whose `text` scores at least `min_score`, without modifying or deduplicating them."""
    return docs.where(model.score("text") >= min_score)


def ftrl_weights(state: np.ndarray, settings: QualitySettings) -> np.ndarray:
    """Compute weights from an FTRL state, whose two rows accumulate the adjusted (z) and squared (n) gradients."""
    z, n = state
    denominator = (
        settings.rate_damping + np.sqrt(n)
    ) / settings.learning_rate + settings.l2
    return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator


def ftrl_step(
    state: np.ndarray, features: np.ndarray, label: int, settings: QualitySettings
) -> np.ndarray:
    """Return the state of an example's features after one FTRL update."""
    weights = ftrl_weights(state, settings)
    gradient = (logistic(np.sum(weights * features)) - label) * features
    z, n = state
    new_n = n + gradient**2
    return np.stack(
        [
            z
            + gradient
            - weights * (np.sqrt(new_n) - np.sqrt(n)) / settings.learning_rate,
            new_n,
        ]
    )


def _train_shard(
    start: np.ndarray, settings: QualitySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train for one epoch on a shard and yield the state deltas relative to `start`."""
    state = start.astype(float)
    for batch in iter_text_slices(batches):
        buckets, scales = _extract_features(batch["text"], settings)
        for row, label in enumerate(batch["label"].to_pylist()):
            indices, counts = np.unique(buckets[row], return_counts=True)
            indices = np.append(indices, settings.slots)
            state[:, indices] = ftrl_step(
                state[:, indices], np.append(counts * scales[row], 1), label, settings
            )
    changed = np.flatnonzero((state != start).any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [changed, *(state - start)[:, changed].astype(np.float32)],
        ["slot", "pull", "squares"],
    )


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[Ragged, np.ndarray]:
    """Return each text's hash buckets, one per n-gram occurrence, and its length normalisation factor.

    N-grams are built from both lower-cased words and word shapes, since shapes generalise to unseen words.
    """
    vocabulary, words = split_words(texts)
    word_hashes = words.holding(
        code_points(pc.utf8_lower(vocabulary)).hashes()[words.values]
    )
    shape_hashes = words.holding(
        (_word_shapes(code_points(vocabulary)).hashes() + GOLDEN_GAMMA)[words.values]
    )
    shape_hashes.values[word_hashes.values == word_hashes.previous()] = (
        _REPEATED_WORD_SHAPE
    )
    ngrams = [
        hashes
        for terms in (word_hashes, shape_hashes)
        for hashes in terms.ngram_hashes(settings.longest_ngram)
    ]
    buckets = (np.stack(ngrams, axis=1).ravel() % settings.slots).astype(np.int64)
    return Ragged(buckets, words.offsets * len(ngrams)), 1 / np.sqrt(
        np.maximum(words.lengths(), 1)
    )


def _word_shapes(words: Ragged) -> Ragged:
    """Collapse each run of capitals, other letters or digits to one character, e.g. "McCoy!!" becomes "AaAa!!"."""
    characters = words.values.view("<U1")
    class_masks = [
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
        np.strings.isdigit(characters),
    ]
    shapes = words.holding(
        np.select(
            class_masks, [np.uint32(ord(symbol)) for symbol in "Aa0"], words.values
        )
    )
    return shapes.where(
        (shapes.values != shapes.previous()) | ~np.any(class_masks, axis=0)
    )
