"""Exchange clustering over a distributed bigram table (Uszkoreit and Brants, 2008).

Unit ``u`` has local index ``u // n_shards`` in shard ``u % n_shards``. A shard holds all bigrams of
its units and is never reshuffled. In each sweep it receives the class bigram counts and the classes
of its units' neighbours, aggregates bigrams by unit and class, and sends the updated classes to the
neighbouring shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from tallyfold.llm.batches import run_start_mask
from tallyfold.llm.exchange import best_classes, exchange_clustering, log_likelihood
from tallyfold.operators.workers import gc_freeze_imports

# Bigram key layout: row (2 * local index + side) in the high bits, neighbour id in the low bits.
UNIT_BITS = 38
FOLLOWING, PRECEDING = 0, 1
OWN = -1

# The first units are clustered before the sweeps to give every unit an initial class.
START_UNITS = 1024
MERGED_KEYS, WEIGHED_UNITS = 1 << 21, 2048


def cluster(
    sequences: DataFrame, n_shards: int, classes: int, max_sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``class`` of every ``unit`` and the matrix of class bigram counts.

    Each row of ``sequences`` holds packed unit ids and ends in unit 0, the text boundary and only
    member of class 0. Local indices within a shard are contiguous, with frequent units first.

    Units are reassigned in parallel, so updates can conflict. A sweep that does not improve the
    likelihood is rolled back, and the next one reassigns a smaller random fraction of the units.
    """
    spark = sequences.sparkSession
    partial_counts = sequences.rdd.flatMap(
        partial(_count_bigrams, n_shards)
    ).partitionBy(n_shards)
    # The shuffle gives the table the same serializer as the messages. Otherwise their union would
    # reserialize each partition, even an empty one, in a separate Python call on every pass.
    shard_rdd = partial_counts.mapPartitions(
        partial(_build_shards, n_shards)
    ).partitionBy(n_shards)
    # Checkpointing truncates lineage, so checkpoint a copy to still allow shuffle cleanup.
    table = spark.sparkContext.union([shard_rdd])
    table.checkpoint()
    bigrams = table.coalesce(n_shards)
    initial_classes = exchange_clustering(
        _initial_bigrams(bigrams), classes, max_sweeps
    )
    shard_rdd.cleanShuffleDependencies()

    def apply_to_shards(messages: RDD, func: Callable[..., Iterable]) -> RDD:
        # Both RDDs are co-partitioned, so the union pairs their partitions without a shuffle.
        return (
            table.union(messages)
            .coalesce(n_shards)
            .mapPartitions(partial(_map_shards, func))
        )

    def aggregate_pair_counts(messages: RDD) -> np.ndarray:
        shard_counts = apply_to_shards(messages, partial(_count_class_pairs, classes))
        return shard_counts.fold(np.zeros((classes, classes)), np.add)

    messages = bigrams.flatMap(
        partial(_send_initial_classes, initial_classes)
    ).partitionBy(n_shards)
    pair_counts = aggregate_pair_counts(messages)
    fraction = 1.0
    for sweep in range(max_sweeps):
        n_moves = spark.sparkContext.accumulator(0)
        new_messages = apply_to_shards(
            messages, partial(_reassign_units, pair_counts, sweep, fraction, n_moves)
        ).partitionBy(n_shards)
        new_pair_counts = aggregate_pair_counts(new_messages)
        if not n_moves.value and fraction == 1:
            break
        if not n_moves.value or log_likelihood(new_pair_counts) > log_likelihood(
            pair_counts
        ):
            messages.cleanShuffleDependencies()
            messages, pair_counts, fraction = (
                new_messages,
                new_pair_counts,
                min(1.25 * fraction, 1.0),
            )
        else:
            fraction /= 2
    assignment_rdd = apply_to_shards(
        messages, lambda _, shard, own, __: [(shard["units"].tolist(), own.tolist())]
    )
    assignments = spark.createDataFrame(
        assignment_rdd, "unit array<long>, class array<int>"
    )
    return assignments.select(inline(arrays_zip("unit", "class"))), pair_counts


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.copy()
    return (
        bytes([width])
        + planes.size.to_bytes(8)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into an int64 array."""
    planes = pa.decompress(packed[9:], int.from_bytes(packed[1:9]), "zstd")
    *lower_planes, top_plane = np.frombuffer(planes, np.uint8).reshape(packed[0], -1)
    values = top_plane.astype(f"u{packed[0]}")
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values.astype(np.int64)


def _count_bigrams(
    n_shards: int, row: tuple[bytes]
) -> Iterator[tuple[int, tuple[bytes, bytes]]]:
    """Count a sequence's bigrams and emit each to the shards of both its units."""
    gc_freeze_imports()
    units = unpack(row[0])
    local_indices, shard_ids = np.divmod(units, n_shards)
    sides = np.roll(units, -1), np.roll(units, 1)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    for positions in np.split(
        order, np.flatnonzero(run_start_mask(shard_ids[order]))[1:]
    ):
        keys = [
            (2 * local_indices[positions] + side) << UNIT_BITS | neighbours[positions]
            for side, neighbours in enumerate(sides)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield int(shard_ids[positions[0]]), (
            pack(np.diff(keys, prepend=0)),
            pack(counts),
        )


def _build_shards(
    n_shards: int, partial_counts: Iterable[tuple]
) -> Iterator[tuple[int, dict]]:
    gc_freeze_imports()
    for shard_id, group in groupby(partial_counts, itemgetter(0)):
        buffer, n_pending = [], 0
        for _, (key_deltas, counts) in group:
            buffer.append((np.cumsum(unpack(key_deltas)), unpack(counts)))
            if (n_pending := n_pending + len(buffer[-1][0])) > max(
                MERGED_KEYS, len(buffer[0][0])
            ):
                buffer, n_pending = [_merge_counts(buffer)], 0
        buffer = _merge_counts(buffer)
        yield shard_id, _build_shard(shard_id, n_shards, *buffer)


def _merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts into sorted distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys := keys[order]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _build_shard(
    number: int, n_shards: int, keys: np.ndarray, counts: np.ndarray
) -> dict:
    """Build a shard's bigrams by side and a routing table of the local units each shard needs.

    Neighbours are sorted by shard and local index, matching the order in which their classes arrive.
    """
    rows, (local_indices, shard_ids) = keys >> UNIT_BITS, np.divmod(
        keys & (1 << UNIT_BITS) - 1, n_shards
    )
    n_units = rows[-1] // 2 + 1
    stride = local_indices.max() + 1
    neighbours, neighbour_indices = np.unique(
        shard_ids * stride + local_indices, return_inverse=True
    )
    route_keys = np.sort(shard_ids * n_units + rows // 2)
    targets, source_indices = np.divmod(route_keys[run_start_mask(route_keys)], n_units)
    starts = np.flatnonzero(run_start_mask(targets))
    routes = np.split(source_indices.astype(np.min_scalar_type(n_units)), starts[1:])
    is_self_loop = (shard_ids == number) & (rows == 2 * local_indices + PRECEDING)
    return {
        "units": np.arange(n_units) * n_shards + number,
        "loops": pack(
            np.bincount(
                local_indices[is_self_loop], counts[is_self_loop], n_units
            ).astype(np.int64)
        ),
        "neighbours": pack(neighbours % stride * n_shards + neighbours // stride),
        "routes": list(zip(targets[starts].tolist(), routes, strict=True)),
        "sides": [
            (
                pack(np.bincount(rows[mask] // 2)),
                pack(neighbour_indices[mask]),
                pack(counts[mask]),
            )
            for mask in (rows & 1 == FOLLOWING, rows & 1 == PRECEDING)
        ],
    }


def _initial_bigrams(table: RDD) -> np.ndarray:
    """Return the bigram count matrix of the first units, with all later units in a single bucket."""

    def count_shard_bigrams(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        lengths, neighbour_indices, counts = map(unpack, shard["sides"][FOLLOWING])
        left_units = np.repeat(np.minimum(shard["units"], START_UNITS - 1), lengths)
        right_units = np.minimum(unpack(shard["neighbours"]), START_UNITS - 1)[
            neighbour_indices
        ]
        sums = np.bincount(left_units * START_UNITS + right_units, counts)
        return np.flatnonzero(sums), sums[sums > 0]

    def merge(
        *partial_counts: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        return _merge_counts(partial_counts)

    zero_value = np.zeros(0, np.int64), np.zeros(0)
    flat_indices, counts = (
        table.values().map(count_shard_bigrams).treeAggregate(zero_value, merge, merge)
    )
    return np.bincount(flat_indices, counts, START_UNITS**2).reshape(START_UNITS, -1)


def _send_initial_classes(
    start: np.ndarray, entry: tuple[int, dict]
) -> Iterator[tuple]:
    downcast_classes = start.astype(np.min_scalar_type(start.max()))
    return _send_classes(
        *entry, downcast_classes[np.minimum(entry[1]["units"], len(start) - 1)]
    )


def _send_classes(number: int, shard: dict, own: np.ndarray) -> Iterator[tuple]:
    yield number, (OWN, own)
    for target, local_indices in shard["routes"]:
        yield target, (number, own[local_indices])


def _map_shards(func: Callable[..., Iterable], entries: Iterable[tuple]) -> Iterator:
    """Call ``func`` with each shard, the classes of its units and those of their neighbours."""
    gc_freeze_imports()
    for shard_id, group in groupby(entries, itemgetter(0)):
        shard, *messages = map(itemgetter(1), group)
        own, *neighbour_classes = map(
            itemgetter(1), sorted(messages, key=itemgetter(0))
        )
        yield from func(shard_id, shard, own, np.concatenate(neighbour_classes))


def _count_class_pairs(
    classes: int, _: int, shard: dict, own: np.ndarray, neighbour_classes: np.ndarray
) -> Iterator[np.ndarray]:
    lengths, neighbour_indices, counts = map(unpack, shard["sides"][FOLLOWING])
    flat_indices = np.repeat(own.astype(np.int64) * classes, lengths)
    flat_indices += neighbour_classes.take(neighbour_indices)
    yield np.bincount(flat_indices, counts, classes**2).reshape(classes, -1)


def _reassign_units(
    pair_counts: np.ndarray,
    sweep: int,
    fraction: float,
    n_moves: Accumulator,
    number: int,
    shard: dict,
    own: np.ndarray,
    neighbour_classes: np.ndarray,
) -> Iterator[tuple]:
    """Reassign a random ``fraction`` of a shard's units, each independently to its best class."""
    classes, contexts = len(pair_counts), []
    for packed in shard["sides"]:
        lengths, neighbour_indices, counts = map(unpack, packed)
        flat_indices = np.repeat(np.arange(len(own)) * classes, lengths)
        flat_indices += neighbour_classes.take(neighbour_indices)
        contexts.append(
            np.bincount(flat_indices, counts, len(own) * classes).reshape(-1, classes)
        )
    contexts.append(unpack(shard["loops"]))
    is_sampled = np.random.default_rng([sweep, number]).random(len(own)) < fraction
    sampled_indices = np.flatnonzero(is_sampled & (shard["units"] > 0))
    new_classes = own.astype(np.min_scalar_type(classes))
    for offset in range(0, len(sampled_indices), WEIGHED_UNITS):
        batch = sampled_indices[offset : offset + WEIGHED_UNITS]
        new_classes[batch] = best_classes(
            pair_counts, own[batch], *(context[batch] for context in contexts)
        )
    n_moves.add(int((new_classes != own).sum()))
    return _send_classes(number, shard, new_classes)
