"""Hamming distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more, such that the thresholds sum to
distance - m + 1. Two fingerprints within the distance are then within the threshold in at least one partition.
Thresholds are chosen per fingerprint to minimise estimated cost, so the estimates affect only performance and
never the result. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.words import mix64

BITS = 64
GREATEST_DISTANCE = 3

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20.0

_GREATEST_THRESHOLD = 2
_MOST_COUNTERS = 1 << 20
_VALUES_AT_ONCE = 1 << 19


def find_similar_pairs(
    fingerprints: DataFrame, distance: int, probe_cost: float = PROBE_COST
) -> DataFrame:
    """Return all pairs with ``source > target`` that differ in at most ``distance`` bits, possibly with duplicates.

    ``fingerprints`` must be unique on ``fingerprint``. It is read four times and should be materialized.
    """
    if not 0 <= distance <= GREATEST_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {GREATEST_DISTANCE}")
    count, correlation = _bit_correlation(fingerprints)
    partitions = group_bits(correlation, partition_count(count, distance, probe_cost))
    search = HammingSearch(
        partitions,
        _estimate_bucket_sizes(fingerprints, partitions, count),
        distance,
        probe_cost,
    )
    probes = _flat_map_fingerprints(
        fingerprints, search.probes, "part", "signature", "source"
    )
    entries = _flat_map_fingerprints(
        fingerprints, search.entries, "part", "signature", "target"
    )
    within_distance = (
        F.bit_count(F.col("source").bitwiseXOR(F.col("target"))) <= distance
    )
    candidates = probes.join(entries, ["part", "signature"])
    return candidates.filter(
        (F.col("source") > F.col("target")) & within_distance
    ).select("source", "target")


def partition_count(count: int, distance: int, probe_cost: float) -> int:
    """Return the cheapest partition count for ``count`` uniform fingerprints. Larger inputs favour wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        thresholds = [
            (distance + 1 + part_idx) // num_partitions - 1
            for part_idx in range(num_partitions)
        ]
        return sum(_hamming_ball_size(width, threshold) for threshold in thresholds) * (
            probe_cost + count / 2**width
        )

    return min(
        range(distance // (_GREATEST_THRESHOLD + 1) + 1, distance + 2),
        key=estimate_cost,
    )


def group_bits(correlation: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    This confines skew to a few partitions, which a query can skip if its buckets there are large.
    """
    affinity = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        selected: list[int] = []
        for _ in range(len(unassigned) // remaining):
            selected.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, selected or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(sorted(selected))
    return partitions


def allocate_thresholds(
    costs: list[np.ndarray], distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's cheapest thresholds and their cost, using dynamic programming over the partitions.

    ``costs[part_idx][query, share]`` is the cost of threshold ``share - 1``; the shares sum to ``distance + 1``.
    """
    queries = np.arange(len(costs[0]))
    budget = distance + 1
    min_costs = np.full((len(queries), budget + 1), np.inf)
    min_costs[:, 0] = 0
    backpointers = []
    for cost in costs:
        candidate_costs = np.full((*min_costs.shape, cost.shape[1]), np.inf)
        for share in range(min(cost.shape[1], budget + 1)):
            candidate_costs[:, share:, share] = (
                min_costs[:, : budget + 1 - share] + cost[:, [share]]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    remaining_budget = np.full(len(queries), budget)
    shares = []
    for backpointer in reversed(backpointers):
        shares.insert(0, backpointer[queries, remaining_budget])
        remaining_budget = remaining_budget - shares[0]
    return np.column_stack(shares) - 1, min_costs[:, budget]


class HammingSearch:
    """Generates index entries and probes for fingerprints.

    In a large cluster of near duplicates, every partition has a hot bucket. Those fingerprints instead probe all
    their possible neighbours in an extra partition that spans all bits. This bounds the work per fingerprint by a
    constant regardless of cluster size, and buckets too large to ever be probed need not be indexed.
    """

    def __init__(
        self,
        partitions: list[list[int]],
        bucket_sizes: np.ndarray,
        distance: int,
        probe_cost: float,
    ):
        self._sizes = bucket_sizes
        self._distance = distance
        self._probe_cost = probe_cost
        self._masks = [_bit_mask(bits) for bits in (*partitions, range(BITS))]
        self._rings = [
            _rings(bits, min(distance, _GREATEST_THRESHOLD)) for bits in partitions
        ]
        self._rings.append(_rings(range(BITS), distance))
        self._cost_limit = probe_cost * _hamming_ball_size(BITS, distance)

    def _candidates(self, part_idx: int, signatures: np.ndarray) -> np.ndarray:
        return self._sizes[part_idx, _counter_index(signatures, self._sizes.shape[1])]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row of thresholds per fingerprint. The last column is for the partition that spans all bits."""
        costs = []
        for part_idx, masks_by_radius in enumerate(self._rings[:-1]):
            signatures = (fingerprints & self._masks[part_idx])[:, None]
            radius_costs = [
                (
                    self._probe_cost
                    + self._candidates(part_idx, signatures ^ flip_masks)
                ).sum(axis=1)
                for flip_masks in masks_by_radius
            ]
            costs.append(
                np.column_stack([np.zeros(len(fingerprints)), *radius_costs]).cumsum(
                    axis=1
                )
            )
        thresholds, cost = allocate_thresholds(costs, self._distance)
        use_fallback = cost >= self._cost_limit
        thresholds[use_fallback] = -1
        return np.column_stack([thresholds, np.where(use_fallback, self._distance, -1)])

    def probes(self, fingerprints: np.ndarray) -> Iterator[tuple]:
        for queries in _iter_chunks(fingerprints, len(self._rings[0][-1])):
            thresholds = self.thresholds(queries)
            for part_idx, masks_by_radius in enumerate(self._rings):
                for radius, flip_masks in enumerate(masks_by_radius):
                    for chunk in _iter_chunks(
                        queries[thresholds[:, part_idx] >= radius], len(flip_masks)
                    ):
                        yield part_idx, (chunk & self._masks[part_idx])[
                            :, None
                        ] ^ flip_masks, chunk[:, None]

    def entries(self, fingerprints: np.ndarray) -> Iterator[tuple]:
        for part_idx, mask in enumerate(self._masks[:-1]):
            indexable = fingerprints[
                self._candidates(part_idx, fingerprints & mask) < self._cost_limit
            ]
            yield part_idx, indexable & mask, indexable
        yield len(self._masks) - 1, fingerprints, fingerprints


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def count_cooccurrences(values: np.ndarray) -> Iterator[tuple]:
        bits = (
            np.unpackbits(values.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .astype(float)
        )
        yield np.arange(BITS**2 + 1), np.append(bits.T @ bits, len(values))

    totals = _sum_by_cell(
        _flat_map_fingerprints(fingerprints, count_cooccurrences, "cell", "amount"),
        BITS**2 + 1,
    )
    joint_probs = totals[:-1].reshape(BITS, BITS) / max(totals[-1], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return int(totals[-1]), covariance / np.outer(stddev, stddev)


def _estimate_bucket_sizes(
    fingerprints: DataFrame, partitions: list[list[int]], count: int
) -> np.ndarray:
    """Estimate entries per signature as the uniform bucket size plus its hashed counter's excess over noise."""
    num_counters = min(1 << max(count // 16, 255).bit_length(), _MOST_COUNTERS)
    masks = [_bit_mask(bits) for bits in partitions]

    def count_signatures(values: np.ndarray) -> Iterator[tuple]:
        for part_idx, mask in enumerate(masks):
            yield np.unique(
                part_idx * num_counters + _counter_index(values & mask, num_counters),
                return_counts=True,
            )

    totals = _sum_by_cell(
        _flat_map_fingerprints(fingerprints, count_signatures, "cell", "amount"),
        len(masks) * num_counters,
    ).reshape(-1, num_counters)
    uniform_size = np.array([[count / 2 ** len(bits)] for bits in partitions])
    median_count = np.median(totals, axis=1, keepdims=True)
    return uniform_size + np.maximum(
        totals - median_count - 4 * np.sqrt(median_count * (1 + uniform_size)), 0
    )


def _flat_map_fingerprints(
    fingerprints: DataFrame,
    func: Callable[[np.ndarray], Iterator[tuple]],
    *column_names: str,
) -> DataFrame:
    """Flat-map ``func`` over fingerprint batches into long columns. It must yield NumPy-broadcastable arrays."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch[0].to_numpy().view(np.uint64)):
                yield pa.record_batch(
                    [
                        column.astype(np.int64).ravel()
                        for column in np.broadcast_arrays(*columns)
                    ],
                    column_names,
                )

    return fingerprints.select("fingerprint").mapInArrow(
        map_batches, ", ".join(f"{name} long" for name in column_names)
    )


def _sum_by_cell(partial_counts: DataFrame, num_cells: int) -> np.ndarray:
    sums = partial_counts.groupBy("cell").sum("amount").toArrow()
    totals = np.zeros(num_cells)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _counter_index(signatures: np.ndarray, num_counters: int) -> np.ndarray:
    return mix64(signatures).view(np.int64) & (num_counters - 1)


def _bit_mask(bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _rings(bits, radius: int) -> list[np.ndarray]:
    """Return, for each count from 0 to ``radius``, all XOR masks that flip exactly that many of ``bits``."""
    return [
        np.array([_bit_mask(flipped) for flipped in combinations(bits, count)])
        for count in range(radius + 1)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _iter_chunks(values: np.ndarray, fan_out: int) -> Iterator[np.ndarray]:
    chunk_size = max(_VALUES_AT_ONCE // fan_out, 1)
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )
