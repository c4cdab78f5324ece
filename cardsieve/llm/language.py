"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
together, one bit per language in each row, so ANDing an n-gram's rows gives a bitmask of all languages
that contain it. A text's hits are counted per language, the false positives expected from each filter's
fill ratio are subtracted, and the language with the highest count is predicted.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.batches import clean_text, map_texts, iter_text_slices
from cardsieve.llm.words import Ragged, code_points, split_words
from cardsieve.operators.relational import filter_not_null
from cardsieve.scratch import staged
from cardsieve.session import create_small_df

UNDETERMINED = "und"

# Together with `filter_rows`, this bounds the model size: 64 MiB by default.
MAX_LANGUAGES = 512

_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageSettings:
    """Language identification settings. `examples_per_language` bounds the expected training sample size.

    An n-gram is typical of a language if it makes up at least `min_rate` of the language's n-grams, which bounds
    the filter's fill ratio, and its rate is at least `min_relative_rate` times its highest rate in any language.
    """

    examples_per_language: int = 5_000
    longest_ngram: int = 5
    min_rate: float = 2e-6
    min_relative_rate: float = 0.25
    filter_rows: int = 1 << 20
    probes: int = 3


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier, with `languages` in descending order of frequency.

    Bit `i % 8` of `masks[i // 8]` holds the Bloom filter for `languages[i]`.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    settings: LanguageSettings

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its `score`, the fraction of the text's n-grams typical of it.

        Ties go to the more frequent language. Texts that are null or contain no letters get `und` with score 0,
        as do all texts if the model has no languages.
        """
        return map_texts(
            partial(self._identify, self.false_positive_rates()),
            text,
            "lang string, score double",
        )

    def false_positive_rates(self) -> list[float]:
        """Return the false positive rate of each language's Bloom filter."""
        return [
            _get_language_bit(self.masks, lang_index).mean() ** self.settings.probes
            for lang_index in range(len(self.languages))
        ]

    def _identify(self, false_positive_rates: list[float], texts: pa.Array) -> pa.Array:
        vocabulary, words = split_words(texts)
        ngrams = _hash_ngrams(vocabulary, self.settings)
        row_indices = _bloom_row_indices(
            ngrams.values >> 32, ngrams.values & 0xFFFFFFFF, self.settings
        )
        masks = reduce(
            np.bitwise_and,
            (self.masks.take(indices, axis=1) for indices in row_indices),
        )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return words.holding(word_values[words.values]).sums()

        totals = sum_per_text(ngrams.lengths())
        # The last row represents `und`. It has the highest score only if the model has no languages.
        scores = np.full((len(self.languages) + 1, len(words)), -np.inf)
        for lang_index, fp_rate in enumerate(false_positive_rates):
            hits = sum_per_text(
                ngrams.holding(
                    _get_language_bit(masks, lang_index).astype(np.int64)
                ).sums()
            )
            scores[lang_index] = np.maximum(hits - fp_rate * totals, 0) / np.maximum(
                (1 - fp_rate) * totals, 1e-9
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        best_indices = np.where(totals > 0, scores.argmax(axis=0), len(self.languages))
        return pa.StructArray.from_arrays(
            [labels.take(best_indices), scores.max(axis=0).clip(0, 1)],
            ["lang", "score"],
        )


def fit_language_model(
    docs_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text`. Rows with a null in either are ignored; duplicates are kept."""
    labelled_df = filter_not_null(docs_df, "lang", "text").select(
        "lang", clean_text("text").alias("text")
    )
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages")
    sampling_rates = [
        (lang, lang_index, settings.examples_per_language / count)
        for lang_index, (lang, count) in enumerate(lang_counts)
    ]
    languages_df = create_small_df(
        docs_df.sparkSession, sampling_rates, "lang string, language int, chance double"
    )
    hash_fraction = F.pmod(F.xxhash64("text"), 1 << 53) / (1 << 53)
    sample_df = (
        labelled_df.join(F.broadcast(languages_df), "lang")
        .where(hash_fraction < F.col("chance"))
        .select("language", "text")
    )
    partial_counts_df = sample_df.mapInArrow(
        partial(_count_ngrams, settings), "language int, gram long, uses double"
    )
    with staged(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("uses").alias("uses")),
        "ngrams",
    ) as counts_df:
        cells = _build_bloom_cells(
            _select_typical_ngrams(counts_df, settings), settings
        ).toArrow()
    masks = np.zeros((-(-len(lang_counts) // 8), settings.filter_rows), np.uint8)
    masks[cells["byte"].to_numpy(), cells["row"].to_numpy()] = cells["mask"].to_numpy()
    return LanguageModel(tuple(lang for lang, _ in lang_counts), masks, settings)


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Filter `docs_df` to rows whose `text` is in one of `languages`, by default any language in the model.

    Drops texts without letters and texts that score below `min_score`, such as those in an unknown script.
    A model with no languages cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs_df.where(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs_df.where(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _hash_ngrams(vocabulary: pa.Array, settings: LanguageSettings) -> Ragged:
    """Hash the character n-grams of each lowercased, space-padded word. Non-letters are treated as spaces."""
    padded = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ")
    )
    cleaned = padded.holding(
        np.where(np.strings.isalpha(padded.values.view("<U1")), padded.values, _SPACE)
    )
    words = cleaned.where((cleaned.values != _SPACE) | (cleaned.previous() != _SPACE))
    hashes = np.stack(words.ngram_hashes(settings.longest_ngram), axis=1)
    is_valid = words.places()[:, None] >= np.arange(settings.longest_ngram)
    is_valid[:, 0] = words.values != _SPACE
    return Ragged.of_lengths(
        hashes[is_valid].view(np.int64), words.holding(is_valid.sum(axis=1)).sums()
    )


def _count_ngrams(
    settings: LanguageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-language n-gram counts for each slice. Each distinct word is counted once per text."""
    for batch in iter_text_slices(batches):
        for language in pc.unique(batch["language"]):
            vocabulary, words = split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            word_ids = np.unique(words.owners() << 32 | words.values) & 0xFFFFFFFF
            ngrams = _hash_ngrams(vocabulary, settings)
            encoded = pa.array(ngrams.values).dictionary_encode()
            counts = np.bincount(
                encoded.indices, ngrams.spread(np.bincount(word_ids))
            ).astype(float)
            columns = [pa.repeat(language, len(counts)), encoded.dictionary, counts]
            yield pa.record_batch(columns, ["language", "gram", "uses"])


def _select_typical_ngrams(
    counts_df: DataFrame, settings: LanguageSettings
) -> DataFrame:
    # The broadcast totals and each window partition have at most MAX_LANGUAGES rows.
    totals_df = F.broadcast(
        counts_df.groupBy("language").agg(F.sum("uses").alias("total"))
    )
    rate = F.col("uses") / F.col("total")
    frequent_df = counts_df.join(totals_df, "language").where(rate >= settings.min_rate)
    relative_rates_df = frequent_df.withColumn(
        "relative_rate", rate / F.max(rate).over(Window.partitionBy("gram"))
    )
    return relative_rates_df.where(F.col("relative_rate") >= settings.min_relative_rate)


def _build_bloom_cells(ngrams_df: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Compute the non-zero bytes of the bit-sliced Bloom filters."""
    row_indices = _bloom_row_indices(
        F.shiftright("gram", 32), F.col("gram").bitwiseAND(0xFFFFFFFF), settings
    )
    probes_df = ngrams_df.select(
        "language", F.explode(F.array(*row_indices).cast("array<int>")).alias("row")
    )
    mask = F.bit_or(F.expr("shiftleft(1, language % 8)")).cast("short")
    return probes_df.groupBy(
        F.shiftright("language", 3).cast("byte").alias("byte"), "row"
    ).agg(mask.alias("mask"))


def _bloom_row_indices(
    high: Column | np.ndarray, low: Column | np.ndarray, settings: LanguageSettings
) -> list:
    """Compute an n-gram's row indices by double hashing, from the signed upper and unsigned lower halves of its hash."""
    return [
        (low + probe * (2 * high + (1 << 32) + 1)) % settings.filter_rows
        for probe in range(settings.probes)
    ]


def _get_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return masks[lang_index // 8] >> (lang_index % 8) & 1
