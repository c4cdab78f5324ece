"""Helpers for running vectorized code in Spark tasks on size-bounded slices, regardless of Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size. Limits a slice of very short texts to a few thousand rows.
_ROW_BYTES = 512

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about two slices, unless a size is already configured.

    By default a batch holds up to 64 MB. For every running task, the JVM keeps two off-heap copies and the
    Python worker a third. DataFrames are evaluated lazily, so the setting must persist after they are defined.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def clean_text(text: Column | str) -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_run_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values in `keys`."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if stop > start)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` in order, each with about `SLICE_BYTES` of `text`. Texts are never split."""
    for batch in batches:
        for row_slice in _slice_by_size(batch["text"]):
            yield batch[row_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to slices of `text` in an Arrow UDF, returning one value of SQL type `return_type` per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slice_by_size(texts)]
        )

    return F.arrow_udf(apply, return_type)(clean_text(text))


def _slice_by_size(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return iter_run_slices(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
