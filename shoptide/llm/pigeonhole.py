"""Plans the probes for a Hamming distance search over 64-bit fingerprints.

Uses the generalised pigeonhole principle (Qin et al., "GPH: similarity search in Hamming space",
2018): split the bits into ``m`` partitions and assign thresholds of at least -1 that sum to
``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold on at
least one partition. Any such allocation is exact, so estimates affect only the running time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

FINGERPRINT_BITS = 64

# Candidate counts are estimated from exact histograms over sub-partitions of up to this many bits.
HISTOGRAM_BITS = 11

# Shuffling one more probe costs about as much as verifying this many candidates.
PROBE_COST = 4


@dataclass(frozen=True)
class BitPartition:
    """A group of fingerprint ``bits``, split into sub-partitions (``pieces``).

    Each sub-partition has a table of corpus fractions, indexed by value and Hamming distance.
    """

    bits: tuple[int, ...]
    pieces: tuple[tuple[Sequence[int], np.ndarray], ...]

    def shares_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate selectivity per fingerprint and threshold, assuming independent ``pieces``."""
        tables = [
            table[_extract_bits(fingerprints, bits)] for bits, table in self.pieces
        ]
        joint, distances = tables[0], range(tables[0].shape[1])
        for table in tables[1:]:
            convolved = [
                (joint[:, : d + 1] * table[:, d::-1]).sum(axis=1) for d in distances
            ]
            joint = np.column_stack(convolved)
        return joint.cumsum(axis=1)


@dataclass(frozen=True)
class ProbePlan:
    """The bit ``partitions`` for a search within ``distance`` among ``size`` fingerprints."""

    partitions: tuple[BitPartition, ...]
    distance: int
    size: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by fingerprint and partition."""
        costs = np.zeros((len(fingerprints), len(self.partitions), self.distance + 2))
        for idx, partition in enumerate(self.partitions):
            probe_counts = _hamming_ball_sizes(len(partition.bits), self.distance)
            candidate_counts = self.size * partition.shares_within(fingerprints)
            costs[:, idx, 1:] = PROBE_COST * probe_counts + candidate_counts
        return allocate_thresholds(costs)


def plan_probes(fingerprints: DataFrame, size: int, distance: int) -> ProbePlan:
    """Build a probe plan from fixed-size statistics over all ``size`` distinct fingerprints."""
    groups = group_correlated_bits(
        _compute_bit_correlations(fingerprints, size), partition_count(size, distance)
    )
    pieces_by_group = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS)) for bits in groups
    ]
    histograms = iter(
        _compute_histograms(
            fingerprints, [piece for pieces in pieces_by_group for piece in pieces]
        )
    )
    partitions = [
        BitPartition(
            tuple(bits),
            tuple(
                (piece, _sum_shares_by_distance(next(histograms) / size, distance))
                for piece in pieces
            ),
        )
        for bits, pieces in zip(groups, pieces_by_group)
    ]
    return ProbePlan(tuple(partitions), distance, size)


def partition_count(size: int, distance: int) -> int:
    """Return the minimum-cost number of partitions, assuming uniformly distributed bits.

    A larger ``size`` favours fewer, wider partitions.
    """

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        costs = np.insert(
            _hamming_ball_sizes(width, distance) * (PROBE_COST + size / 2**width), 0, 0
        )
        return costs[allocate_thresholds(np.tile(costs, (1, count, 1))) + 1].sum()

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` evenly sized groups, greedily adding the most correlated bit.

    This concentrates skew in a few partitions, which a fingerprint with a common value can skip.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(abs_corr)))
    groups = []
    for width in map(len, np.array_split(unassigned, count)):
        group = []
        for _ in range(width):
            corr_sums = abs_corr[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(corr_sums.argmax()))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds per row of ``costs[row, partition, threshold + 1]``.

    Uses dynamic programming over the partitions, tracking the minimum cost for each threshold sum.
    """
    num_rows, num_partitions, num_choices = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for idx in range(1, num_partitions):
        total_costs = np.full((num_rows, num_choices, num_choices), np.inf)
        for choice in range(num_choices):
            total_costs[:, choice:, choice] = (
                min_costs[:, : num_choices - choice] + costs[:, idx, choice, None]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))
    remaining = np.full(num_rows, num_choices - 1)
    allocations = []
    for best_choices in reversed(backpointers):
        allocations.append(best_choices[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given ``bits`` set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).astype(np.int64))


def build_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every mask that sets at most ``radius`` of ``bits``, starting with the zero mask."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.array([bit_mask(subset) for subset in subsets], np.int64)


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum([float(math.comb(width, count)) for count in range(distance + 1)])


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract ``bits`` from each fingerprint and pack them into an integer."""
    return sum(((fingerprints >> bit) & 1) << pos for pos, bit in enumerate(bits))


def _sum_shares_by_distance(shares: np.ndarray, distance: int) -> np.ndarray:
    """For each value, sum the ``shares`` of the values at each Hamming distance from it."""
    values = np.arange(len(shares))
    table = np.zeros((len(shares), distance + 1))
    for mask in build_flip_masks(range(len(shares).bit_length() - 1), distance):
        table[:, int(mask).bit_count()] += shares[values ^ mask]
    return table


def _compute_bit_correlations(fingerprints: DataFrame, size: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                (
                    batch["fingerprint"].to_numpy()[:, None]
                    >> np.arange(FINGERPRINT_BITS)
                )
                & 1
            ).astype(float)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {"pair": np.arange(FINGERPRINT_BITS**2), "together": pair_counts.ravel()}
        )

    partial_counts = fingerprints.mapInArrow(
        count_bit_pairs, "pair bigint, together double"
    )
    pairs, sums = partial_counts.groupBy("pair").sum("together").toArrow().columns
    joint_probs = (
        np.bincount(pairs.to_numpy(), sums.to_numpy(), FINGERPRINT_BITS**2).reshape(
            FINGERPRINT_BITS, FINGERPRINT_BITS
        )
        / size
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    return covariance / np.outer(stddev, stddev)


def _compute_histograms(
    fingerprints: DataFrame, pieces: Sequence[Sequence[int]]
) -> list[np.ndarray]:
    masked = array(*(col("fingerprint").bitwiseAND(bit_mask(bits)) for bits in pieces))
    value_counts = (
        fingerprints.select(posexplode(masked)).groupBy("pos", "col").count().toArrow()
    )
    piece_ids, values, counts = (column.to_numpy() for column in value_counts.columns)
    return [
        np.bincount(
            _extract_bits(values[piece_ids == idx], bits),
            counts[piece_ids == idx],
            2 ** len(bits),
        )
        for idx, bits in enumerate(pieces)
    ]
