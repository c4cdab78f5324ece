"""Document fingerprinting by consistent weighted sampling (weighted MinHash), using built-in Spark functions.

A text is a bag of lowercase words, weighted by their counts. Each sample of a fingerprint identifies one word
and one quantized weight level. The probability that two texts produce the same sample equals their generalised
Jaccard similarity: the sum of the minimum counts divided by the sum of the maximum counts. See Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching" (ICDM 2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SAMPLES = 64

_DIGITS_PER_SAMPLE = 4

# Samples per aggregated row. More would make the generated code too long for the JIT compiler.
_LANE_SAMPLES = 32

# A text's minimum rank times its total weight is a standard exponential, so it exceeds this cutoff about once
# in ten million samples. Four-digit hash collisions between different samples are a hundred times as frequent.
_RANK_CUTOFF = 16


def compute_fingerprints(
    docs_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = DEFAULT_SAMPLES,
) -> DataFrame:
    """Return the `keys` and a `fingerprint` of each document's full `text`, with four hex digits per sample.

    Null texts and texts without words share one fingerprint. Rows are deduplicated on keys and text, and
    null keys are kept. Other columns are ignored. Only the samples are shuffled, never the words,
    and no shuffle is needed if `docs_df` is already partitioned by a subset of the keys.
    """
    if samples <= 0 or samples % _LANE_SAMPLES:
        raise ValueError(
            f"The number of samples must be a positive multiple of {_LANE_SAMPLES}"
        )
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.lower(F.btrim(text, F.lit(" \t\n\v\f\r"))), r"\s+")
    # Alias the keys by position to avoid name collisions with the intermediate columns below.
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    word_hashes_df = docs_df.select(
        *keys,
        F.xxhash64(text),
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))),
    )
    doc_cols = [*key_aliases, "content"]
    runs_df = word_hashes_df.toDF(*doc_cols, "words").withColumn(
        "ends", _run_ends("words")
    )
    terms_df = runs_df.select(*doc_cols, F.inline(_run_length_encode("words", "ends")))
    lanes_df = terms_df.withColumn(
        "lane", F.explode(F.lit(list(range(samples // _LANE_SAMPLES))))
    )
    seeded_df = lanes_df.withColumn("seed", F.xxhash64("term", "lane"))
    sample_hashes = [
        _hash_rank(F.min(_term_rank(*map(F.col, ("seed", "weight", "share")), i)))
        for i in range(_LANE_SAMPLES)
    ]
    parts_df = seeded_df.groupBy(*doc_cols, "lane").agg(
        F.concat(*sample_hashes).alias("part")
    )
    fingerprint = F.array_join(
        F.sort_array(F.collect_list(F.struct("lane", "part")))["part"], ""
    )
    return (
        parts_df.groupBy(*doc_cols)
        .agg(F.lower(fingerprint))
        .drop("content")
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS_PER_SAMPLE))
    left, right = (F.encode(fingerprint, "utf-8") for fingerprint in (left, right))

    def samples_match(start: Column) -> Column:
        return F.substring(left, start, _DIGITS_PER_SAMPLE) == F.substring(
            right, start, _DIGITS_PER_SAMPLE
        )

    return F.size(F.filter(starts, samples_match)) / F.size(starts)


def _run_ends(words_col: str) -> Column:
    """Return the exclusive end index of each run of equal values in a sorted, non-empty array."""
    positions = F.sequence(F.lit(1), F.size(words_col))
    return F.filter(
        positions,
        lambda end: ~F.get(words_col, end).eqNullSafe(F.get(words_col, end - 1)),
    )


def _run_length_encode(words_col: str, ends_col: str) -> Column:
    def encode_run(end: Column, run_index: Column) -> Column:
        weight = (end - F.coalesce(F.get(ends_col, run_index - 1), F.lit(0))).cast(
            "double"
        )
        relative_weight = weight / F.size(words_col)
        return F.struct(
            F.get(words_col, end - 1).alias("term"),
            weight.alias("weight"),
            relative_weight.alias("share"),
        )

    return F.transform(ends_col, encode_run)


def _term_rank(
    seed: Column, weight: Column, relative_weight: Column, sample_index: int
) -> Column:
    """Compute a term's rank for one sample. The term with the lowest rank is selected.

    `relative_weight` is the term's fraction of the text's total weight.

    With r and c from Gamma(2, 1) and b uniform, the level is t = floor(ln(weight) / r + b) and the rank is
    c * exp(-r * (t - b + 1)). Here r = -ln(u * v), b = -ln(v) / r and c = -ln(x * y) for uniform u, v, x and y.
    If weight * u < 1, the level is 0 and the rank is c * u; otherwise the rank exceeds c * u * v / weight. Since
    c is at least 1 - x * y, most terms are pruned without computing a logarithm.
    """
    (u, v), (x, y) = (
        _uniform_pair(F.xxhash64(seed.bitwiseXOR(2 * sample_index + offset)))
        for offset in (0, 1)
    )
    r, c = -F.log(u * v), -F.log(x * y)
    is_level_zero = weight * u < 1
    level = F.floor(F.log(weight / v) / r)
    is_candidate = (1 - x * y) * u * F.when(is_level_zero, weight).otherwise(
        v
    ) < _RANK_CUTOFF * relative_weight
    return F.when(
        is_candidate, c * u * F.when(is_level_zero, 1.0).otherwise(F.exp(-r * level))
    )


def _hash_rank(rank: Column) -> Column:
    """Hash a rank to hex digits. A rank depends only on its term and level, so the hash identifies that pair."""
    return F.lpad(
        F.hex(F.pmod(F.xxhash64(rank), 16**_DIGITS_PER_SAMPLE)), _DIGITS_PER_SAMPLE, "0"
    )


def _uniform_pair(bits: Column) -> list[Column]:
    """Derive two uniform values in the open interval (0, 1) from the halves of a 64-bit hash."""
    return [
        (half + 0.5) * 2.0**-32
        for half in (F.shiftrightunsigned(bits, 32), bits.bitwiseAND(0xFFFFFFFF))
    ]
