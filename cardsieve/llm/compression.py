"""Measure the bytes saved by one zstandard dictionary over another on each window of a text."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from cardsieve.llm.words import Ragged, code_points

BYTES_PER_CHARACTER = 4

# Odd multipliers for hashing the trigram that ends at each character.
_TRIGRAM_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

# The compressor stores a block raw unless it saves enough, and does not search its last bytes for matches.
# A compressible prefix and an incompressible suffix ensure that every match in between affects the output size.
_LEAD, _TAIL = bytes(32), bytes(range(1, 9))

_SPACE = ord(" ")


@dataclass(frozen=True)
class DictionaryPair:
    """Raw zstandard dictionary contents for the target class (`sought`) and for all other text (`other`)."""

    sought: bytes
    other: bytes

    @classmethod
    def of_fragments(
        cls, target_fragments: Iterable[str], other_fragments: Iterable[str]
    ) -> "DictionaryPair":
        """Build both dictionaries from text fragments normalized by `plain`."""
        contents = code_points(
            pa.array(
                [
                    "\0\0".join(["", *fragments, "\0"])
                    for fragments in (target_fragments, other_fragments)
                ]
            )
        )
        return cls(
            _widen_characters(contents[0]).tobytes(),
            _widen_characters(contents[1]).tobytes(),
        )

    def gains(self, texts: pa.Array, window_words: int) -> Ragged:
        """Return the bytes saved by `sought` over `other` for each window of each text, floored at 0."""
        chars = plain(texts)
        spaces = chars.holding(np.arange(len(chars.values))).where(
            chars.values == _SPACE
        )
        last_space_index = spaces.spread(spaces.offsets[1:] - 1)
        space_index = np.arange(len(spaces.values))
        is_window_start = (spaces.places() % window_words == 0) & (
            space_index < last_space_index
        )
        starts = spaces.values[is_window_start] + 2
        stops = (
            spaces.values[
                np.minimum(space_index + window_words, last_space_index)[
                    is_window_start
                ]
            ]
            + 1
        )
        wide_chars = _widen_characters(chars.values)
        # Skip compressing windows with no match in the target dictionary, since they cannot gain from it.
        matches = np.flatnonzero(
            np.isin(
                _match_keys(wide_chars),
                _match_keys(np.frombuffer(self.sought, wide_chars.dtype)),
            )
        )
        has_match = np.searchsorted(matches, starts) < np.searchsorted(
            matches, stops - 1
        )
        padded_windows = [
            _LEAD + wide_chars[start:stop].tobytes() + _TAIL
            for start, stop in zip(starts[has_match], stops[has_match])
        ]
        gains = np.zeros(len(starts), np.int64)
        gains[has_match] = np.maximum(
            _compressed_lengths(padded_windows, self.other)
            - _compressed_lengths(padded_windows, self.sought),
            0,
        )
        return spaces.where(is_window_start).holding(gains)


def plain(texts: pa.Array) -> Ragged:
    """Normalize each text to lowercase alphanumeric tokens surrounded by single spaces, and return its code points."""
    padded = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " ")
    )
    cleaned = padded.holding(
        np.where(np.strings.isalnum(padded.values.view("<U1")), padded.values, _SPACE)
    )
    return cleaned.where((cleaned.values != _SPACE) | (cleaned.previous() != _SPACE))


def _widen_characters(chars: np.ndarray) -> np.ndarray:
    """Encode each character as a four-byte hash of itself and the two preceding characters.

    Encoding a match costs about as many bytes as a short word, so on plain text the gain would be lost to rounding.
    After widening, each additional matching character saves four bytes, and spurious matches of one or two
    letters are eliminated.
    """
    shifted = [
        np.roll(chars, lag) * multiplier
        for lag, multiplier in enumerate(_TRIGRAM_MULTIPLIERS)
    ]
    return np.bitwise_xor.reduce(shifted).astype("<u4")


def _match_keys(wide_chars: np.ndarray) -> np.ndarray:
    """Return a short hash of each pair of adjacent widened characters, the compressor's minimum match."""
    return (wide_chars[:-1] + 3 * wide_chars[1:]) >> 12


def _compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=14,
        chain_log=14,
        search_log=6,
        window_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )
