"""Batches of text as flat, dictionary-encoded word arrays, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Ragged:
    """A ragged numeric array stored as flat values and offsets: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of `row_values` once per element of the corresponding row."""
        return np.repeat(row_values, self.lengths())

    def owners(self) -> np.ndarray:
        return self.spread(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return each value's index within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[mask], np.searchsorted(np.flatnonzero(mask), self.offsets)
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths()[rows]
        shifts = np.repeat(self.offsets[rows] - (np.cumsum(lengths) - lengths), lengths)
        return Ragged.of_lengths(self.values[np.arange(len(shifts)) + shifts], lengths)

    def sums(self) -> np.ndarray:
        non_empty = self.lengths() > 0
        totals = np.zeros(len(self), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def previous(self) -> np.ndarray:
        """Return the values lagged by one within each row, with 0 at the start of a row."""
        shifted = np.roll(self.values, 1)
        shifted[self.offsets[:-1][self.lengths() > 0]] = 0
        return shifted

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row. Values must be below 2**32."""
        return self.holding(
            mix64(((self.places() + 1) << 32 | self.values).astype(np.uint64))
        ).sums()

    def ngram_hashes(self, max_n: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each value, for n from 1 to `max_n`. N-grams are truncated at the row start."""
        values = self.values.astype(np.uint64)
        hashes = [mix64(values)]
        while len(hashes) < max_n:
            hashes.append(mix64(self.holding(hashes[-1]).previous() + values))
        return hashes


def code_points(strings: pa.Array) -> Ragged:
    """Return the Unicode code points of each string. The input must not contain nulls."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    return Ragged.of_lengths(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(strings).to_numpy(),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize on ASCII whitespace and return the vocabulary and each text's word indices. Nulls count as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_word), token_lists.offsets.to_numpy())
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)
