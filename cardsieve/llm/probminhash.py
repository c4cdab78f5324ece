"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash sketches that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (TKDE 2020). When no shingle repeats, the measure reduces to the ordinary Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.words import GOLDEN_GAMMA, Ragged, code_points, mix64, split_words

_KEY_BITS = 48
_MAX_BURST_LENGTH = 128


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text, as hashed `keys` in ascending order with `weights` of 1 + ln(occurrences).

    Log scaling prevents a frequently repeated line from outweighing the rest of its text.
    """

    keys: Ragged
    weights: Ragged

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Build lowercase word shingles for a batch of texts. A text shorter than `shingle_words` forms one shingle."""
        if len(texts) > 1 << (64 - _KEY_BITS):
            raise ValueError(f"{len(texts)} texts are too many to shingle at once")
        vocabulary, words = split_words(texts)
        word_hashes = words.holding(
            code_points(pc.utf8_lower(vocabulary)).hashes()[words.values]
        )
        is_complete = words.places() + 1 >= words.spread(
            np.minimum(words.lengths(), shingle_words)
        )
        keys = word_hashes.ngram_hashes(shingle_words)[-1] >> (64 - _KEY_BITS)
        # Pack the text index into the high bits so that a single sort orders and counts the shingles of all texts.
        packed_keys, counts = np.unique(
            (words.owners().astype(np.uint64) << _KEY_BITS | keys)[is_complete],
            return_counts=True,
        )
        lengths = np.bincount(
            (packed_keys >> _KEY_BITS).astype(np.int64), minlength=len(words)
        )
        distinct_keys = Ragged.of_lengths(packed_keys & ((1 << _KEY_BITS) - 1), lengths)
        return cls(distinct_keys, distinct_keys.holding(1 + np.log(counts)))

    def sketches(self, slots: int) -> np.ndarray:
        """Return `slots` bytes per text. A slot's match probability is the texts' similarity, plus chance collisions.

        Each shingle is a Poisson process with rate equal to its weight, whose arrivals are assigned to random slots.
        Each slot stores a one-byte hash of its earliest arrival. A shingle is pruned once its arrival time exceeds the
        maximum across its text's slots, so a long text costs little more than one arrival per shingle.
        """
        # Positive floats sort like their bit patterns, so an arrival time can store the hash byte in its low bits.
        min_times = np.full((len(self.keys), slots), np.inf)
        seeds = mix64(self.keys.values)
        text_indices = self.keys.owners()
        mean_gaps = 1 / self.weights.values
        last_times = np.zeros(len(seeds))
        num_arrivals = 0
        while len(seeds):
            burst_length = min(1 + num_arrivals // 2, _MAX_BURST_LENGTH)
            random_bits = mix64(
                seeds
                + GOLDEN_GAMMA
                * np.arange(num_arrivals, num_arrivals + burst_length, dtype=np.uint64)[
                    :, None
                ]
            )
            times = (
                last_times
                - np.cumsum(np.log(((random_bits >> 28) + 0.5) / 2**36), axis=0)
                * mean_gaps
            )
            slot_indices = text_indices * slots + (
                (random_bits >> 8 & 0xFFFFF) * slots >> 20
            ).view(np.int64)
            packed_times = times.view(np.uint64) >> 8 << 8 | random_bits & 0xFF
            np.minimum.at(
                min_times.view(np.uint64).ravel(),
                slot_indices.ravel(),
                packed_times.ravel(),
            )
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_indices])
            seeds = seeds[active]
            text_indices = text_indices[active]
            mean_gaps = mean_gaps[active]
            last_times = times[-1, active]
            num_arrivals += burst_length
        return min_times.view(np.uint64).astype(np.uint8)

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at two indices, or 1 if neither has any words.

        For weights x and y it is the sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i).
        Sorting the shared shingles by x / y lets every inner sum be computed from cumulative sums.
        """
        left_keys = self.keys[left]
        right_keys = self.keys[right]
        if not len(left_keys) or not len(right_keys):
            return float(len(left_keys) == len(right_keys))
        right_indices = right_keys[:-1].searchsorted(left_keys)
        is_shared = right_keys[right_indices] == left_keys
        left_weights = self.weights[left]
        right_weights = self.weights[right]
        x = left_weights[is_shared]
        y = right_weights[right_indices[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        left_suffix_sums = left_weights.sum() - x.cumsum()
        right_prefix_sums = right_weights.sum() - y.sum() + y.cumsum()
        return float((1 / (left_suffix_sums / x + right_prefix_sums / y)).sum())
