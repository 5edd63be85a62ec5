"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each shingle is hashed to one of 256 buckets. A bucket's 16-bit register encodes its minimum hash
like a floating-point number: the count of leading zeros and the next ten bits. Zero means empty.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyfold.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    run_start_mask,
    segment_sums,
    concat_ranges,
)
from tallyfold.llm.words import GOLDEN_RATIO_64, Words, mix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
FRACTION_BITS = 53
BUCKETS = 1 << BUCKET_BITS

SKETCH_SCHEMA = "size long, set_digest binary, registers binary"

# Fixed pseudo-random probe order per bucket, used to find a non-empty bucket to copy from.
DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, -1)
).astype("u1")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    A text shorter than ``shingle_words`` forms a single shingle. A text with no words has none.
    """
    words = Words(as_bytes(texts))
    padding = shingle_words - 1
    starts = lengths_to_offsets(words.counts + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    rolling_hashes = padded[: starts[-1]].copy()
    for step in range(1, shingle_words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.maximum(words.counts - padding, words.counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = _first_occurrence_mask(shingles, offsets)
    return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return ``shingle_sets`` as an Arrow array with one list per text."""
    shingles, offsets = shingle_sets(texts, shingle_words)
    return to_list_array(shingles.view(np.int64), offsets)


def compute_sketches(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the size, 128-bit digest and registers of each text's shingle set."""
    shingles, offsets = shingle_sets(texts, shingle_words)
    buckets = shingles >> (64 - BUCKET_BITS)
    min_indices = np.flatnonzero(_first_occurrence_mask(buckets, offsets))
    fraction = (shingles[min_indices] << BUCKET_BITS) >> (64 - FRACTION_BITS)
    significand, exponent = np.frexp(np.maximum(fraction, 1).astype(np.float64))
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(min_indices, offsets))
    )
    registers = np.zeros((len(texts), BUCKETS), "<u2")
    registers[text_indices, buckets[min_indices]] = (
        FRACTION_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return to_struct_array(
        size=np.diff(offsets),
        set_digest=[
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ],
        registers=[row.tobytes() for row in registers],
    )


def band_keys(packed: pa.Array, band_rows: int) -> pa.Array:
    """Return one LSH key per band of ``band_rows`` registers, for sketches of non-empty sets.

    Empty buckets are first filled from non-empty ones (optimal densification; Shrivastava, 2017).
    Otherwise all short texts would collide on their empty bands.
    """
    registers = _unpack_registers(packed)
    densified = registers + (np.arange(BUCKETS, dtype=np.uint64) << 16)
    sketch, bucket = np.nonzero(registers == 0)
    for probes in DENSIFICATION_ORDER.T:
        if not len(sketch):
            break
        source_bucket = probes[bucket]
        found = registers[sketch, source_bucket] > 0
        densified[sketch[found], bucket[found]] = densified[
            sketch[found], source_bucket[found]
        ]
        sketch, bucket = sketch[~found], bucket[~found]
    num_bands = BUCKETS // band_rows
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(band_rows):
        keys = mix64(keys + densified[:, row * num_bands : (row + 1) * num_bands])
    return to_list_array(
        keys.ravel().view(np.int64), num_bands * np.arange(len(packed) + 1)
    )


def choose_band_rows(similarity: float, miss_rate: float) -> int:
    """Return the largest band size with a false negative rate at ``similarity`` within ``miss_rate``."""
    band_sizes = range(1, BUCKETS + 1)
    valid_sizes = [
        rows
        for rows in band_sizes
        if (1 - similarity**rows) ** (BUCKETS // rows) <= miss_rate
    ]
    return max(valid_sizes, default=1)


def jaccard_estimates(
    packed: pa.Array, other_packed: pa.Array, size: pa.Array, other_size: pa.Array
) -> pa.Array:
    """Return the Jaccard ``estimate`` and number of ``occupied`` buckets for each sketch pair.

    The estimate is the fraction of occupied buckets that match, corrected for expected collisions.
    """
    left = _unpack_registers(packed)
    right = _unpack_registers(other_packed)
    matches = ((left == right) & (left > 0)).sum(axis=1)
    occupied = ((left > 0) | (right > 0)).sum(axis=1)
    collisions = expected_collisions(size.to_numpy(), other_size.to_numpy())
    return to_struct_array(
        estimate=(matches - collisions) / np.maximum(occupied, 1), occupied=occupied
    )


def expected_collisions(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of these sizes."""
    log_survival = np.log1p(-(0.5 ** np.arange(FRACTION_BITS + 1)) / BUCKETS)
    probs = [
        np.diff(np.exp(np.outer(count, log_survival))) for count in (size, other_size)
    ]
    same_leading_zeros = (probs[0] * probs[1]).sum(axis=1)
    return BUCKETS * same_leading_zeros / (1 << MANTISSA_BITS)


def _first_occurrence_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values within a text."""
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return is_first


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<u2").reshape(-1, BUCKETS)
