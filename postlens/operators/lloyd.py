"""Lloyd's algorithm for many k-means fits at once, starting from given centers.

Run as separate fits, a search over 19 values of k would scan all vectors about 400 times. Here one
pass advances every active fit by an iteration. Each task sums its vectors per center, and only the
sums are collected. For term counts, only the deltas since the previous iteration are collected.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from postlens.defaults import MAX_ITERATIONS, MIN_GAIN, TOLERANCE
from postlens.functions.sparse import (
    split_by_group,
    pack_matrix,
    squared_norms,
    unpack_matrix,
)
from postlens.operators.centers import Centers
from postlens.operators.points import aggregate_points

log = logging.getLogger(__name__)

# Maximum total number of center weights across the fits that share a pass (128 MB).
WEIGHTS_PER_PASS = 16_777_216


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """The count, total squared distance and sum of the vectors assigned to each center."""

    centers: Centers
    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    def means(self) -> Centers:
        """Return the cluster means as new centers. Empty clusters keep their current center."""
        means = self.sums / np.maximum(self.counts, 1)[:, None]
        means[self.counts == 0] = self.centers.weights[self.counts == 0]
        is_integral = np.array_equal(self.sums, np.rint(self.sums))
        return replace(
            self.centers, weights=means, counts=self.counts if is_integral else None
        )

    def variances(self) -> np.ndarray:
        """Return the mean squared distance of each cluster's vectors to the cluster mean."""
        shifts = squared_norms(self.means().weights - self.centers.weights)
        return np.maximum(self.costs / np.maximum(self.counts, 1) - shifts, 0)


@dataclass(frozen=True, eq=False)
class FitResult:
    """Final centers, cluster sizes from the last iteration, and the number of iterations run."""

    centers: Centers
    counts: np.ndarray
    iterations: int


def converge(
    points: DataFrame,
    initial_centers: Sequence[Centers],
    max_iterations: int = MAX_ITERATIONS,
    min_gain: float = MIN_GAIN,
) -> Iterator[dict[int, FitResult]]:
    """Run k-means from each set of initial centers, yielding fits keyed by index as they finish.

    A fit converges when no center moves further than ``TOLERANCE``, or when the relative
    improvement in its squared error is less than ``min_gain``.
    """
    active = dict(enumerate(initial_centers))
    errors = [np.inf] * len(initial_centers)
    for iteration in range(1, max_iterations + 1):
        finished = {}
        for run, totals in zip(
            list(active), cluster_totals(points, list(active.values()))
        ):
            active[run], error = totals.means(), totals.costs.sum()
            shift = squared_norms(active[run].weights - totals.centers.weights).max()
            stalled, errors[run] = abs(errors[run] - error) < min_gain * error, error
            if shift <= TOLERANCE**2 or stalled or iteration == max_iterations:
                finished[run] = FitResult(active.pop(run), totals.counts, iteration)
        log.info(
            "iteration %d: %d of %d fits still moving",
            iteration,
            len(active),
            len(initial_centers),
        )
        if finished:
            yield finished
        if not active:
            break


def refine_centers(
    points: DataFrame,
    initial_centers: Sequence[Centers],
    max_iterations: int = MAX_ITERATIONS,
    min_gain: float = MIN_GAIN,
) -> list[FitResult]:
    """Run :func:`converge` to completion and return the fits in input order."""
    fits = {}
    for finished in converge(points, initial_centers, max_iterations, min_gain):
        fits |= finished
    return [fits[run] for run in range(len(initial_centers))]


def cluster_totals(
    points: DataFrame, center_sets: Sequence[Centers]
) -> list[ClusterTotals]:
    """Assign every point to its nearest center in each set and aggregate per center."""
    sizes = [centers.weights.size for centers in center_sets]
    return [
        totals
        for sets in group_into_passes(center_sets, sizes)
        for totals in _compute_cluster_totals(points, sets)
    ]


def group_into_passes(items: Sequence, weights: Sequence[int]) -> Iterator[list]:
    """Yield groups of consecutive items whose combined weight count fits in one pass."""
    group, group_size = [], 0
    for item, size in zip(items, weights):
        if group and group_size + size > WEIGHTS_PER_PASS:
            yield group
            group, group_size = [], 0
        group.append(item)
        group_size += size
    if group:
        yield group


def _compute_cluster_totals(
    points: DataFrame, center_sets: Sequence[Centers]
) -> list[ClusterTotals]:
    """Aggregate each center's count, cost and per-dimension sums in a flat buffer, in that order.

    Partition 0 subtracts the previous iteration's sums and sets a flag in the last element. Only
    the terms of points that changed cluster are then collected, and the driver adds the rest back.
    """
    width = 2 + center_sets[0].weights.shape[1]
    offsets = np.cumsum([len(centers.clusters) * width for centers in center_sets])
    groups = [centers.group for centers in center_sets]
    counts = [centers.counts for centers in center_sets]

    def add_previous_sums(acc, packed, factor):
        for (_, flat_indices, means, _), sizes, buffer in zip(
            packed, counts, np.split(acc, offsets)
        ):
            if sizes is not None:
                center_indices, dimensions = np.divmod(flat_indices, width - 2)
                sums = np.rint(means * sizes[center_indices])
                buffer[center_indices * width + 2 + dimensions] += factor * sums

    def add_points(acc, packed, batches):
        matrices = [unpack_matrix(matrix) for matrix in packed]
        for batch in batches:
            grouped = split_by_group(batch, groups)
            for (rows, group_batch), matrix, buffer in zip(
                grouped, matrices, np.split(acc, offsets)
            ):
                center_indices, distances = rows.nearest(*matrix)
                center_offsets = center_indices * width
                copies = group_batch["copies"].to_numpy().astype(float)
                np.add.at(buffer, center_offsets, copies)
                np.add.at(buffer, center_offsets + 1, copies * distances)
                sum_indices = center_offsets[rows.rows] + 2 + rows.dimensions
                np.add.at(buffer, sum_indices, copies[rows.rows] * rows.values)
        if TaskContext.get().partitionId() == 0:
            add_previous_sums(acc, packed, -1)
            acc[-1] = 1

    packed = [pack_matrix(centers.weights) for centers in center_sets]
    total = aggregate_points(points, int(offsets[-1]) + 1, add_points, packed)
    add_previous_sums(total, packed, total[-1])
    tables = [buffer.reshape(-1, width) for buffer in np.split(total, offsets)[:-1]]
    return [
        ClusterTotals(centers, table[:, 0].astype(np.int64), table[:, 1], table[:, 2:])
        for centers, table in zip(center_sets, tables)
    ]
