"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyfold.llm.batches import lengths_to_offsets, segment_sums, concat_ranges

SPACE = ord(" ")
ASCII_FOLD = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# The published constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MIXER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


class Words:
    """A batch of texts tokenized into words, in their original order.

    ``fold`` is a ``bytes.translate`` table that maps every separator to a space. Text ``i`` spans
    the words ``bounds[i]:bounds[i + 1]`` and the bytes ``raw[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: Sequence[bytes], fold: bytes = ASCII_FOLD):
        joined = b" ".join([b"", *texts, b" " * 8])
        normalized = joined.translate(fold)
        in_word = np.frombuffer(normalized, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.raw = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self._eight_bytes_at = np.ndarray(
            len(normalized) - 7, "<u8", normalized, strides=(1,)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(mix64(self.heads()) + self.lengths.view(np.uint64))
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = self._read(
            self.starts[word_ids] + offsets, self.lengths[word_ids] - offsets
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += segment_sums(
            chunk_hashes, lengths_to_offsets(chunk_counts)
        )
        return hashes

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
