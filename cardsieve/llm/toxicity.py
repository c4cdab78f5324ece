"""A toxicity classifier based on compression distance.

One zstandard dictionary is trained on toxic text and another on non-toxic text. A window of words is flagged
when the toxic dictionary's compression gain over the other reaches a threshold. The threshold and the mapping
from flagged windows to a probability are calibrated on the labelled examples.

Toxic documents consist mostly of non-toxic words, so zstandard's built-in frequency-based trainer produces two
dictionaries that differ only by noise. This trainer selects discriminative content instead: the stems (word
prefixes) that best cover the toxic examples, and their closest partial matches in non-toxic text.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import map_texts, iter_text_slices
from cardsieve.llm.compression import BYTES_PER_CHARACTER, DictionaryPair, plain
from cardsieve.llm.examples import sample_labelled_examples
from cardsieve.llm.logistic import fit_logistic, logistic

# Candidate thresholds for a window's compression gain, in bytes, evaluated during calibration.
_THRESHOLDS = range(1, 2 * BYTES_PER_CHARACTER + 1)

# Stem lengths in characters, including the spaces that pad the word.
_STEM_LENGTHS = range(5, 13)
_MIN_MATCH_LENGTH = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity classifier.

    `examples_per_label` caps the training sample; `candidate_stems` and `dictionary_stems` cap the model size.
    `false_alarm_cost` is the false positive penalty: the weight of a stem in non-toxic text relative to toxic text.
    """

    examples_per_label: int = 4_000
    candidate_stems: int = 4_096
    dictionary_stems: int = 512
    false_alarm_cost: float = 4.0
    window_words: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: DictionaryPair
    min_gain: int
    coefficients: np.ndarray
    settings: ToxicitySettings

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts have no flagged windows."""
        return map_texts(self._probabilities, text, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        counts = _window_counts(
            self.dictionaries, self.settings, [self.min_gain], texts
        )
        return pa.array(
            logistic(_window_features(counts[:, 0], counts[:, 1]) @ self.coefficients)
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a classifier on the `text` column of `docs` using `labels` (`doc_id`, `label`, where 1 is toxic).

    See `sample_labelled_examples` for how irregular rows are handled. If nothing separates the classes, all texts
    get the same score. With no examples, they score below 0.5.
    """
    with sample_labelled_examples(
        docs, labels, settings.examples_per_label
    ) as sampled_df:
        examples = sampled_df.repartition(
            sampled_df.sparkSession.sparkContext.defaultParallelism
        )
        stems = _select_toxic_stems(examples, settings)
        matches_df = examples.where("label = 0").mapInArrow(
            partial(_find_partial_matches, stems), "fragment string"
        )
        # Safe to collect: every fragment is a substring of a stem, which bounds the distinct count.
        dictionaries = DictionaryPair.of_fragments(
            stems, _maximal_fragments(matches_df.distinct().toArrow()[0].to_pylist())
        )

        def count_windows(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(_window_counts(dictionaries, settings, _THRESHOLDS, texts))
            )

        count_rows = examples.select(
            "label", map_texts(count_windows, "text", "array<long>").alias("counts")
        ).collect()
    table = np.array(sorted([label, *counts] for label, counts in count_rows)).reshape(
        -1, len(_THRESHOLDS) + 2
    )
    is_toxic, windows, *flagged = table.T
    fits = [
        fit_logistic(
            _window_features(windows, col), is_toxic, centre=np.array([-1.0, 0, 0])
        )
        for col in flagged
    ]
    # Among thresholds with near-minimal loss, pick the median because it has the widest margin.
    losses = np.array([loss for _, loss in fits])
    tied_indices = np.flatnonzero(losses <= losses.min() + 1)
    best_index = tied_indices[len(tied_indices) // 2]
    return ToxicityModel(
        dictionaries, _THRESHOLDS[best_index], fits[best_index][0], settings
    )


def _window_counts(
    dictionaries: DictionaryPair,
    settings: ToxicitySettings,
    thresholds: range | list[int],
    texts: pa.Array,
) -> np.ndarray:
    """Return one row per text: the total window count, then the number of windows whose gain meets each threshold."""
    gains = dictionaries.gains(texts, settings.window_words)
    flagged_counts = [
        gains.holding((gains.values >= threshold).astype(np.int64)).sums()
        for threshold in thresholds
    ]
    return np.stack([gains.lengths(), *flagged_counts], axis=1)


def _window_features(windows: np.ndarray, flagged: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept and the log-scaled count and percentage of flagged windows.

    The count detects a toxic passage in a long text, while the percentage detects a toxic remark in a short one.
    """
    return np.stack(
        [
            np.ones(len(windows)),
            np.log1p(flagged),
            np.log1p(100 * flagged / (windows + 1)),
        ],
        axis=1,
    )


def _select_toxic_stems(examples: DataFrame, settings: ToxicitySettings) -> list[str]:
    """Use greedy set cover to select stems that together match the toxic examples and few non-toxic ones."""
    num_toxic, num_non_toxic = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    class_weights = np.array(
        [-settings.false_alarm_cost * num_toxic / max(num_non_toxic, 1), 1.0]
    )
    scores_df = examples.mapInArrow(
        partial(_score_stems, class_weights), "stem string, merit double"
    )
    totals_df = (
        scores_df.groupBy("stem")
        .agg(F.round(F.sum("merit"), 6).alias("merit"))
        .where("merit >= 1")
    )
    top_stems_df = totals_df.orderBy(
        F.desc("merit"), F.length("stem").desc(), "stem"
    ).limit(settings.candidate_stems)
    candidates = [row.stem for row in top_stems_df.collect()]
    matches_df = examples.withColumn("example", F.xxhash64("text", "label")).mapInArrow(
        partial(_candidate_strengths, candidates),
        "example long, label int, stem int, strength double",
    )
    return _greedy_cover(
        candidates,
        matches_df.toArrow().sort_by("example"),
        class_weights,
        settings.dictionary_stems,
    )


def _greedy_cover(
    candidates: list[str], matches: pa.Table, worth: np.ndarray, max_stems: int
) -> list[str]:
    """Select up to `max_stems` stems by highest marginal gain, stopping when the gain falls below one example.

    `worth` holds the class weights. A toxic example's weight decays each time a selected stem covers it.
    """
    example_ids, labels, stem_ids, strengths = (
        column.to_numpy() for column in matches.columns
    )
    _, first_rows, example_ids = np.unique(
        example_ids, return_index=True, return_inverse=True
    )
    residual_weights = worth[labels[first_rows]]
    is_eligible = np.ones(len(candidates), bool)
    selected: list[str] = []
    while is_eligible.any() and len(selected) < max_stems:
        gains = (
            np.bincount(
                stem_ids, strengths * residual_weights[example_ids], len(candidates)
            )
            * is_eligible
        )
        best_id = gains.argmax()
        if gains[best_id] < 1:
            break
        selected.append(candidates[best_id])
        is_covered = (stem_ids == best_id) & (labels == 1)
        residual_weights[example_ids[is_covered]] *= 1 - strengths[is_covered] / 2
        is_eligible &= [
            not (stem.startswith(selected[-1]) or selected[-1].startswith(stem))
            for stem in candidates
        ]
    return selected


def _stem_strengths(texts: pa.Array) -> Iterator[dict[str, float]]:
    """Yield a mapping from stem to match strength (0 to 1) per text. Longer texts need more occurrences."""
    for words in _iter_normalised_words(texts):
        stem_counts: Counter[str] = Counter()
        for word, count in Counter(words).items():
            padded = f" {word} "
            for length in range(
                _STEM_LENGTHS.start, min(len(padded) + 1, _STEM_LENGTHS.stop)
            ):
                stem_counts[padded[:length]] += count
        decay = 0.5 ** ((1 + len(words) / 100) ** -0.5)
        yield {stem: 1 - decay**count for stem, count in stem_counts.items()}


def _score_stems(
    worth: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        scores: dict[str, float] = {}
        for weight, strengths in zip(
            worth[batch["label"]].tolist(), _stem_strengths(batch["text"]), strict=True
        ):
            for stem, strength in strengths.items():
                scores[stem] = scores.get(stem, 0.0) + weight * strength
        yield pa.record_batch(
            {
                "stem": pa.array(list(scores), pa.string()),
                "merit": np.array([*scores.values()]),
            }
        )


def _candidate_strengths(
    candidates: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stem_to_id = {stem: stem_id for stem_id, stem in enumerate(candidates)}
    schema = pa.schema(
        {
            "example": pa.int64(),
            "label": pa.int32(),
            "stem": pa.int32(),
            "strength": pa.float64(),
        }
    )
    for batch in iter_text_slices(batches):
        rows = zip(
            batch.select(["example", "label"]).to_pylist(),
            _stem_strengths(batch["text"]),
            strict=True,
        )
        matches = [
            row | {"stem": stem_to_id[stem], "strength": strengths[stem]}
            for row, strengths in rows
            for stem in strengths.keys() & stem_to_id.keys()
        ]
        yield pa.RecordBatch.from_pylist(matches, schema)


def _find_partial_matches(
    stems: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the longest proper substring, from each start position in each stem, that occurs in the texts."""
    for batch in iter_text_slices(batches):
        vocabulary = " ".join(
            ["", *set().union(*_iter_normalised_words(batch["text"])), ""]
        )
        fragments = []
        for stem in stems:
            for start in range(len(stem) - _MIN_MATCH_LENGTH + 1):
                stop, max_stop = start, len(stem) - (start == 0)
                while stop < max_stop and stem[start : stop + 1] in vocabulary:
                    stop += 1
                if stop - start >= _MIN_MATCH_LENGTH:
                    fragments.append(stem[start:stop])
        yield pa.record_batch({"fragment": pa.array(fragments, pa.string())})


def _maximal_fragments(fragments: list[str]) -> list[str]:
    """Return the sorted `fragments` that are not substrings of any other. The input must be deduplicated."""
    joined = "\0".join(fragments)
    return sorted(fragment for fragment in fragments if joined.count(fragment) == 1)


def _iter_normalised_words(texts: pa.Array) -> Iterator[list[str]]:
    characters = plain(texts)
    return (
        characters[row].tobytes().decode("utf-32-le").split()
        for row in range(len(characters))
    )
