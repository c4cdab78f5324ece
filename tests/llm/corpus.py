"""Synthetic text and edge-case rows for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.session import create_small_df

SYLLABLES = {
    "north": "th er on an in ed sh ou wh ble tion ly".split(),
    "east": "sch ung keit ä ü ach ge ver tz pf ein lich".split(),
    "south": "ción ñ que os ado ja rr ue ez ó ga bo".split(),
    "cyrillic": "ко на ст ов ри жи ще лю да ни пр ть".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345 !!",
    "\0",
    "😀 ǅİß\u0301 中文",
    "a" * 20_000,
    "so long " * 60_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "band bits block bucket class_id count key keys label lane language order parent part rank row score segments "
    "shard size sketch stretch target template tile twin weight word _group"
).split()


class TextGenerator:
    """Generate text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, language: str = "north", seed: int = 0):
        vocab_rng = random.Random(language)
        self.vocabulary = [
            "".join(vocab_rng.choices(SYLLABLES[language], k=1 + rank % 4))
            for rank in range(3000)
        ]
        self.random = random.Random(seed)
        self._weights = list(
            accumulate(1 / (rank + 8) for rank in range(len(self.vocabulary)))
        )

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(
        self, text: str, num_edits: int, replacements: Sequence[str] | None = None
    ) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(replacements or self.vocabulary)
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of doc_id, text and optional lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_in_id_order(df: DataFrame, column) -> list:
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
