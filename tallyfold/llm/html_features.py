"""Extract tag-path, hashed-word and numeric features for each block of a page."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np

from tallyfold.llm.html_blocks import (
    BY_ARTICLE,
    HEADINGS,
    TEXT_TAGS,
    UNDECLARED,
    Block,
    Element,
)
from tallyfold.llm.words import Words

PATH_DEPTH, PATH_BUCKETS, WORD_BUCKETS = 4, 64, 32
MEASURES, MARKUP_MEASURES = 13, 5
NUM_FEATURES = PATH_BUCKETS + WORD_BUCKETS + MEASURES

# Scale the inputs so the network relies most on explicit markup and least on hashed features.
HASHED_SCALE, MARKUP_SCALE = 0.25, 3.0


def block_vectors(
    pages: Sequence[Sequence[Block]], *, anonymous: bool = False
) -> np.ndarray:
    """Build a feature matrix with one row per block, concatenated in page order.

    ``anonymous`` masks semantic markup by treating every layout element as a plain ``div``.
    """
    blocks = [block for page in pages for block in page]
    vectors = np.zeros((len(blocks), NUM_FEATURES), np.float32)
    if blocks:
        vectors[:, :PATH_BUCKETS] = HASHED_SCALE * _tag_path_features(blocks, anonymous)
        vectors[:, PATH_BUCKETS:-MEASURES] = HASHED_SCALE * _hashed_word_features(
            blocks
        )
        vectors[:, -MEASURES:] = [
            row for page in pages for row in _numeric_features(page)
        ]
        vectors[:, -MARKUP_MEASURES:] *= 0 if anonymous else MARKUP_SCALE
    return vectors


def find_container(block: Block) -> Element:
    """Return a block's nearest enclosing layout element, skipping paragraphs, lists and tables."""
    element = block.element
    for _ in range(2 * PATH_DEPTH):
        if element.tag not in TEXT_TAGS:
            break
        element = element.parent
    return element


def prose_length_by_container(blocks: Sequence[Block]) -> Counter[Element]:
    """Count the non-link characters in each container."""
    prose_lengths: Counter[Element] = Counter()
    for block in blocks:
        prose_lengths[find_container(block)] += len(block.text) * (1 - block.link_share)
    return prose_lengths


def max_declaration_level(blocks: Sequence[Block]) -> int:
    """Return the highest article declaration level among a page's non-boilerplate blocks."""
    levels = (
        block.element.declared for block in blocks if not block.element.is_furniture
    )
    return max(levels, default=UNDECLARED)


def _tag_path_features(blocks: Sequence[Block], anonymous: bool) -> np.ndarray:
    """Hash the nearest ancestors' (distance, tag) pairs and name tokens into multi-hot vectors."""
    bucket_cache: dict[tuple, list[int]] = {}
    flat_indices = []
    for row, block in enumerate(blocks):
        element, path = block.element, []
        while element.parent and len(path) < PATH_DEPTH:
            path.append((element.tag, element.names))
            element = element.parent
        if (key := tuple(path)) not in bucket_cache:
            bucket_cache[key] = _path_buckets(path, anonymous)
        flat_indices.extend(row * PATH_BUCKETS + bucket for bucket in bucket_cache[key])
    features = np.zeros(len(blocks) * PATH_BUCKETS, np.float32)
    features[flat_indices] = 1
    return features.reshape(-1, PATH_BUCKETS)


def _path_buckets(path: list[tuple[str, frozenset[str]]], anonymous: bool) -> list[int]:
    tokens = []
    for distance, (tag, names) in enumerate(path):
        tokens.append(
            f"{distance} {'div' if anonymous and tag not in TEXT_TAGS else tag}"
        )
        tokens.extend(() if anonymous else names)
    return [zlib.crc32(token.encode()) % PATH_BUCKETS for token in tokens]


def _hashed_word_features(blocks: Sequence[Block]) -> np.ndarray:
    words = Words([block.text.encode() for block in blocks])
    flat_indices = words.owners() * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).view(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])


def _numeric_features(blocks: Sequence[Block]) -> list[tuple]:
    """Compute each block's length and structural features, followed by its markup features."""
    prose_lengths = prose_length_by_container(blocks)
    max_level = max_declaration_level(blocks)
    total_length = sum(prose_lengths.values()) + 1
    max_length = max(prose_lengths.values(), default=0)
    containers = [find_container(block) for block in blocks]
    block_counts = Counter(containers)
    return [
        (
            math.log1p(len(text)) / 5,
            link_density,
            element.tag in HEADINGS,
            element.tag in TEXT_TAGS,
            container is not previous_container,
            prose_lengths[container] / total_length,
            prose_lengths[container] == max_length,
            1 / block_counts[container],
            element.is_furniture,
            0 if element.is_furniture else element.declared / BY_ARTICLE,
            element.declared < max_level,
            element.declared == max_level > UNDECLARED and not element.is_furniture,
            max_level > UNDECLARED,
        )
        for (text, link_density, element), container, previous_container in zip(
            blocks, containers, [None, *containers]
        )
    ]
