"""Pack documents into fixed-capacity training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into groups, and each group is packed independently. Spark sorts a group's
pieces by length; a task streams through them and holds only a tournament tree of the remaining bin capacities.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.llm.batches import clean_text, iter_text_slices
from cardsieve.llm.tokens import Encoder
from cardsieve.llm.words import Ragged

_ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, ticket long"
)


@dataclass(frozen=True)
class PackingSettings:
    """Packing settings. Larger groups pack more tightly; smaller groups keep the sequence order closer to random."""

    end_id: int
    capacity: int = 2048
    docs_per_group: int = 4096
    seed: int = 0


class TournamentTree:
    """Tracks the free space in each bin. Every internal node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Allocate `length` tokens in the first bin that fits them; return the bin index and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {self._capacity}"
            )
        if self._room[1] < length:
            self._double()
        free_space = self._room
        num_bins = len(self._room) // 2
        node = 1
        while node < num_bins:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - num_bins, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        num_bins = len(self._room) // 2
        free_space = self._room = (
            [0] * (2 * num_bins) + self._room[num_bins:] + [self._capacity] * num_bins
        )
        for node in reversed(range(1, 2 * num_bins)):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | Path, settings: PackingSettings
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the tokens into full-capacity pieces and a remainder.

    Each piece has a `doc_id`, its `start` and `length` within the document's `doc_tokens`, its token `ids` as
    little-endian unsigned 32-bit integers, and a `ticket`, a salt that distinguishes duplicate rows.
    Null text is treated as empty and yields one piece containing only the end id. Every row counts as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("long"), clean_text("text").alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, settings), _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, doc_count: int, settings: PackingSettings
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence. `doc_count` may be approximate.

    The `ticket` salt spreads duplicate documents across groups. All other columns are passed through.
    """
    groups = max(1, math.ceil(doc_count / settings.docs_per_group))
    piece_hash = F.xxhash64(F.lit(settings.seed), "doc_id", "start", "ticket")
    unassigned = pieces.drop("sequence_id", "offset", "_group")
    partitioned = unassigned.withColumn(
        "_group", F.pmod(piece_hash, groups)
    ).repartition("_group")
    ordered = partitioned.sortWithinPartitions(
        "_group", F.desc("length"), piece_hash
    ).drop("ticket")
    output_schema = (
        StructType(ordered.drop("_group").schema.fields)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return ordered.mapInArrow(
        partial(_pack_first_fit, settings.capacity, groups), output_schema
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str | Path, settings: PackingSettings
) -> DataFrame:
    """Run `tokenize_and_split` followed by `pack_pieces`. Empty input produces no pieces."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file, settings), docs.count(), settings
    )


def assemble_sequences(
    packed: DataFrame, settings: PackingSettings, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token `ids`, unpadded `length`, and its pieces' `doc_ids` and `offsets`.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    # The collected list is bounded by the sequence capacity.
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("length"),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        settings.capacity
    )
    padded = F.rpad(
        token_ids,
        (padded_length * _ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize_batches(
    definition: str, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    occurrences: Counter[tuple] = Counter()
    for batch in iter_text_slices(batches):
        encoder = encoder or Encoder(definition)
        encoded = encoder.encode(batch["text"])
        token_ids = np.insert(
            encoded.values, encoded.offsets[1:], settings.end_id
        ).astype(_ID_TYPE, copy=False)
        docs = Ragged.of_lengths(token_ids, encoded.lengths() + 1)
        # Number duplicates within the partition, so a retried task produces the same salts regardless of row order.
        salts = np.full(len(docs), TaskContext.get().partitionId() << 32)
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            checksum = zlib.crc32(docs[row])
            occurrences[doc_id, checksum] += 1
            salts[row] += (checksum + occurrences[doc_id, checksum]) % (1 << 32)

        piece_counts = -(-docs.lengths() // settings.capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        starts = (
            Ragged.of_lengths(doc_indices, piece_counts).places() * settings.capacity
        )
        piece_offsets = np.append(docs.offsets[doc_indices] + starts, len(token_ids))
        buffers = [
            None,
            pa.py_buffer((piece_offsets * token_ids.itemsize).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": docs.lengths()[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
                "ticket": salts[doc_indices],
            }
        )


def _pack_first_fit(
    capacity: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group, tree = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        for row, (group, length) in enumerate(
            zip(*batch.select(["_group", "length"]).to_pydict().values())
        ):
            if group != current_group:
                current_group = group
                tree = TournamentTree(capacity)
            bin_index, offset = tree.place(length)
            placements[:, row] = bin_index * groups + group, offset
        columns = {name: batch[name] for name in batch.column_names if name != "_group"}
        yield pa.record_batch(
            columns | {"sequence_id": placements[0], "offset": placements[1]}
        )
