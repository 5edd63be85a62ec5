"""Run NumPy code over Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES, SLICE_ROWS = 1 << 19, 2048


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows within ``max_bytes``. A longer text is a range of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        used = ends[start - 1] if start else 0
        fitting = int(np.searchsorted(ends, used + max_bytes, side="right"))
        stop = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def sliced_udf(
    work: Callable[..., pa.Array], returns: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that calls ``work`` on slices, cut by the bytes of its first argument.

    That argument is text or binary and never null.
    """

    def run(*columns: pa.Array) -> pa.Array:
        cuts = slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [work(*(column[rows] for column in columns)) for rows in cuts]
        )

    # Unmarked, the function would run once more for every filter on its result.
    return arrow_udf(run, returns).asNondeterministic()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Each text as a string, with U+FFFD in place of bytes that are not UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_struct_array(**fields) -> pa.StructArray:
    """A struct array from its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A list array whose row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before them."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``; 0 for an empty run."""
    filled = np.diff(bounds) > 0
    found = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros((len(filled), *values.shape[1:]), found.dtype)
    sums[filled] = found
    return sums
