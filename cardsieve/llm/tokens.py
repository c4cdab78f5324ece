"""Batch-encode texts as token ids using a `tokenizers` JSON definition."""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardsieve.llm.words import Ragged, split_words

# Pipeline config for a tokenizer that lower-cases, drops whitespace and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_WORD_CACHE_SIZE = 600_000


class Encoder:
    """A batch encoder that exactly matches `Tokenizer.encode` with no added special tokens, truncation or padding.

    When the tokenizer pipeline guarantees that a word's ids are independent of its context, each distinct
    word is encoded once and cached, which is about five times as fast.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            _WordIdCache(self._tokenizer)
            if _is_wordwise(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids as uint32 values. Nulls are treated as empty strings."""
        if self._words is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return _unpack_ids(
                [array("I", encoding.ids).tobytes() for encoding in encodings]
            )
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words.clear()
        vocab, words = split_words(texts)
        token_ids = _unpack_ids(
            [self._words[word] for word in vocab.to_numpy(zero_copy_only=False)]
        ).take(words.values)
        return Ragged(token_ids.values, token_ids.offsets[words.offsets])


class _WordIdCache(dict[str, bytes]):
    """A lazily populated cache of token ids per word. Lower-case Latin words go directly to the BPE model."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        letters = filter(_LATIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }

    def __missing__(self, word: str) -> bytes:
        latin_match = _LATIN_WORD.fullmatch(word)
        if latin_match is None:
            ids = array("I", self._encode(word, add_special_tokens=False).ids).tobytes()
        elif (letters := latin_match[1].lower()) != word:
            ids = self[letters] + self[latin_match[2]]
        else:
            tokens = self._merge(
                word if word.isascii() else word.translate(self._spelling)
            )
            ids = array("I", [token.id for token in tokens]).tobytes()
        self[word] = ids
        return ids


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRETOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _unpack_ids(buffers: list[bytes]) -> Ragged:
    ids = np.frombuffer(b"".join(buffers), np.uint32)
    return Ragged.of_lengths(
        ids, np.fromiter(map(len, buffers), np.int64, len(buffers)) // ids.itemsize
    )
