"""Random k-means initialization over all points using k-means|| (Bahmani et al., 2012).

Each round samples candidates, favoring points far from the existing candidates so that small,
distant clusters are not missed. The initial centers are then chosen from the candidates, each
weighted by the number of points nearest to it. Sampling hashes the vector and the seed, so unlike
in MLlib, a fit depends neither on partitioning nor on the other fits that share its passes.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import MAX_ITERATIONS, SEED
from postlens.functions.sampling import uniform
from postlens.functions.sparse import TIE_TOLERANCE, SparseRows, split_by_group
from postlens.operators.centers import Centers, check_model_size
from postlens.operators.lloyd import refine_centers
from postlens.operators.ordering import top_per_group
from postlens.operators.points import aggregate_points, cached

# The first round weights points by duplicate count only; later rounds also weight by distance.
INIT_ROUNDS = 3

# Each round samples max(2k, MIN_CANDIDATES) candidates, so runs with small k can share a sample.
MIN_CANDIDATES = 48

# Per-partition top candidates are collected directly if their total cannot exceed this limit.
MAX_COLLECTED_LEADERS = 8_192

# Candidates tried per initial center. Multiple trials make choosing an outlier unlikely.
INIT_TRIALS = 2


class RunConfig(NamedTuple):
    """Settings for one fit: cluster count, seed, and the ``group`` of points (None for all)."""

    k: int
    seed: int = SEED
    group: int | None = None


def check_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 2."""
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")


def fit_kmeans(
    points: DataFrame,
    dimensions: int,
    runs: Sequence[RunConfig],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Centers]:
    """Fit Euclidean k-means for each run in shared passes. ``points`` must not be empty."""
    with cached(points) as cached_points:
        fits = refine_centers(
            cached_points, init_centers(cached_points, dimensions, runs), max_iterations
        )
    return [fit.centers for fit in fits]


def init_centers(
    points: DataFrame, dimensions: int, runs: Sequence[RunConfig]
) -> list[Centers]:
    """Return k initial centers for each run, or fewer if there are fewer than k points."""
    check_k(min(run.k for run in runs))
    check_model_size(sum(run.k for run in runs), dimensions)
    sampling_configs = [run._replace(k=max(2 * run.k, MIN_CANDIDATES)) for run in runs]
    unique_configs = list(dict.fromkeys(sampling_configs))
    pools = None
    for round_index in range(INIT_ROUNDS):
        sampled = _sample_candidates(points, unique_configs, pools, round_index)
        pools = (
            [pa.concat_tables(parts) for parts in zip(pools, sampled)]
            if pools
            else sampled
        )
    weighted = dict(
        zip(
            unique_configs,
            zip(pools, _compute_candidate_weights(points, unique_configs, pools)),
        )
    )
    return [
        _kmeans_plus_plus(*weighted[config], dimensions, run)
        for config, run in zip(sampling_configs, runs)
    ]


def _sample_candidates(
    points: DataFrame,
    configs: Sequence[RunConfig],
    pools: Sequence[pa.Table] | None,
    round_index: int,
) -> list[pa.Table]:
    """Sample up to k points per config using weighted reservoir sampling.

    Each point gets an exponential random key with its weight as the rate. The k smallest are kept.
    """
    pools_bc = points.sparkSession.sparkContext.broadcast(pools)
    sizes, _, groups = zip(*configs)

    def sample_partition(batches):
        reservoirs = [[] for _ in sizes]
        for batch in batches:
            for i, (rows, group_batch) in enumerate(split_by_group(batch, groups)):
                rates = group_batch["copies"].to_numpy()
                if pools_bc.value:
                    distances = rows.distances_to(SparseRows.of(pools_bc.value[i])).min(
                        axis=1
                    )
                    rates = np.where(distances > TIE_TOLERANCE, distances * rates, 0)
                group_batch = group_batch.filter(rates > 0)
                keys = (
                    pc.list_element(group_batch["clocks"], i).to_numpy()
                    / rates[rates > 0]
                )
                columns = [
                    group_batch["indices"],
                    group_batch["values"],
                    keys,
                    np.full(len(group_batch), i),
                ]
                candidates = pa.record_batch(
                    columns, ["indices", "values", "time", "draw"]
                )
                candidates = pa.concat_batches([*reservoirs[i], candidates])
                reservoirs[i] = [
                    candidates.take(pc.sort_indices(candidates["time"])[: sizes[i]])
                ]
        return chain.from_iterable(reservoirs)

    vector_hash = F.xxhash64("indices", "values", F.lit(round_index))
    exponential_keys = F.array(
        *(-F.log(uniform(vector_hash, config.seed)) for config in configs)
    )
    schema = "indices array<int>, values array<double>, time double, draw long"
    sampled = points.withColumn("clocks", exponential_keys).mapInArrow(
        sample_partition, schema
    )
    if points.rdd.getNumPartitions() * sum(sizes) > MAX_COLLECTED_LEADERS:
        sampled = top_per_group(sampled, ["draw"], ["time"], max(sizes))
    ranked = sampled.toArrow().sort_by("time")
    pools_bc.destroy()
    return [
        ranked.filter(pc.equal(ranked["draw"], i))[:size]
        for i, size in enumerate(sizes)
    ]


def _compute_candidate_weights(
    points: DataFrame, configs: Sequence[RunConfig], pools: Sequence[pa.Table]
) -> list[np.ndarray]:
    """Count the vectors nearest to each candidate in each pool."""
    offsets = np.cumsum([len(pool) for pool in pools])
    groups = [config.group for config in configs]

    def count_nearest(acc, pool_tables, batches):
        for batch in batches:
            grouped = split_by_group(batch, groups)
            for (rows, group_batch), pool, counts in zip(
                grouped, pool_tables, np.split(acc, offsets)
            ):
                distances = rows.distances_to(SparseRows.of(pool))
                nearest = np.argmax(
                    distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE,
                    axis=1,
                )
                counts += np.bincount(
                    nearest, group_batch["copies"].to_numpy(), len(counts)
                )

    return np.split(
        aggregate_points(points, int(offsets[-1]), count_nearest, pools), offsets[:-1]
    )


def _kmeans_plus_plus(
    pool: pa.Table, weights: np.ndarray, dimensions: int, run: RunConfig
) -> Centers:
    """Select up to k centers from the weighted candidates using greedy k-means++."""
    rng = np.random.default_rng([run.seed % 2**64, run.k])
    candidates = SparseRows.of(pool)
    pairwise_distances = candidates.distances_to(candidates)
    costs = (
        np.where(pairwise_distances > TIE_TOLERANCE, pairwise_distances, 0) * weights
    )
    selected = [rng.choice(len(pool), p=weights / weights.sum())]
    min_costs = costs[selected[0]]
    while len(selected) < run.k and min_costs.any():
        trials = rng.choice(len(pool), INIT_TRIALS, p=min_costs / min_costs.sum())
        selected.append(
            trials[np.minimum(costs[trials], min_costs).sum(axis=1).argmin()]
        )
        min_costs = np.minimum(costs[selected[-1]], min_costs)
    return Centers.numbered(
        [candidates.dense_row(row, dimensions) for row in selected], run.group
    )
