"""Project post vectors onto their principal components (PCA) to get 2D map coordinates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import SEED
from postlens.functions import vectors
from postlens.functions.sparse import SparseRows
from postlens.operators.centers import Centers, check_model_size
from postlens.operators.lloyd import cluster_totals
from postlens.operators.points import aggregate_points, as_points, cached

# Number of directions multiplied by the covariance matrix per pass, and retained between passes.
DIRECTIONS_PER_PASS = 8
MAX_BASIS_DIRECTIONS = 24

# A component has converged once its residual norm falls to this fraction of its variance.
TOLERANCE = 1e-4

# A variance below this fraction of the vectors' mean squared norm is treated as rounding noise.
_EPSILON = 1e-12


def with_map_position(
    vectorized: DataFrame, dimensions: int, seed: int = SEED
) -> DataFrame:
    """Add ``x`` and ``y``, the first two principal coordinates; 0 where there is no variance."""
    with cached(as_points(vectorized)) as points:
        mean, axes = principal_axes(points, dimensions, 2, seed)
    broadcast_axes = vectorized.sparkSession.sparkContext.broadcast(axes)
    projected_mean = axes @ mean

    @F.arrow_udf("x double, y double")
    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        coordinates = (
            SparseRows(indices, values).products(broadcast_axes.value)
            - projected_mean[:, None]
        )
        return pa.StructArray.from_arrays(list(coordinates), ["x", "y"])

    projected = vectorized.withColumn(
        "_position", project(vectors.indices(), vectors.values())
    )
    return projected.select("*", "_position.*").drop("_position")


def principal_axes(
    points: DataFrame, dimensions: int, num_components: int, seed: int = SEED
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the leading components as unit rows, or zeros where missing.

    The covariance matrix is far too large to build. Each pass multiplies a few search directions by
    it, and the residuals of the leading components in the current subspace become the next ones.
    """
    check_model_size(MAX_BASIS_DIRECTIONS + DIRECTIONS_PER_PASS, dimensions)
    (totals,) = cluster_totals(points, [Centers.numbered([np.zeros(dimensions)])])
    mean = totals.means().weights[0]
    num_posts = max(totals.counts[0], 1)
    noise_floor = _EPSILON * totals.costs[0] / num_posts

    axes = np.zeros((num_components, dimensions))
    basis = cov_products = np.zeros((0, dimensions))
    directions = np.random.default_rng(seed).normal(
        size=(DIRECTIONS_PER_PASS, dimensions)
    )
    while len(directions := _orthonormalize(directions, basis)):
        moments = (
            aggregate_points(points, directions.size, _add_moments, directions).reshape(
                directions.shape
            )
            / num_posts
        )
        basis = np.vstack([basis, directions])
        cov_products = np.vstack(
            [cov_products, moments - np.outer(directions @ mean, mean)]
        )
        variances, rotation = np.linalg.eigh(basis @ cov_products.T)
        variances = variances[::-1][:MAX_BASIS_DIRECTIONS]
        rotation = rotation.T[::-1][:MAX_BASIS_DIRECTIONS]
        basis = rotation @ basis
        cov_products = rotation @ cov_products
        axes[: len(basis)] = (basis * (variances > noise_floor)[:, None])[
            :num_components
        ]
        residuals = cov_products - variances[:, None] * basis
        unconverged = (
            np.linalg.norm(residuals, axis=1) > TOLERANCE * variances + noise_floor
        )
        if not unconverged[:num_components].any():
            break
        directions = residuals[unconverged][:DIRECTIONS_PER_PASS]
    return mean, axes


def _orthonormalize(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal rows spanning the part of ``directions`` orthogonal to ``basis``."""
    directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    _, singular_values, vt = np.linalg.svd(
        directions - directions @ basis.T @ basis, full_matrices=False
    )
    return vt[singular_values > 1e-6]


def _add_moments(total: np.ndarray, directions: np.ndarray, batches) -> None:
    for batch in batches:
        rows = SparseRows.of(batch)
        weighted_projections = rows.products(directions) * batch["copies"].to_numpy()
        for acc, projection in zip(
            total.reshape(directions.shape), weighted_projections
        ):
            np.add.at(acc, rows.dimensions, projection[rows.rows] * rows.values)
