"""Cluster centers and nearest-center assignment."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import vectors
from postlens.functions.sparse import TIE_TOLERANCE, SparseRows, squared_norms
from postlens.operators.vocabulary import Vocabulary

# Centers are broadcast, so clusters * terms is capped at 512 MB of weights. This allows
# 256 clusters with a full vocabulary.
MAX_WEIGHTS = 67_108_864

# Centers with up to this many non-zero weights, such as keyword lists, are inlined as SQL.
MAX_INLINE_WEIGHTS = 128


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster ids in ascending order and a ``weights`` matrix of shape (clusters, dimensions).

    If ``group`` is set, the centers are fitted only to that group's points. Centers that are means
    of integer values may store the denominators of those means in ``counts``.
    """

    clusters: tuple[int, ...]
    weights: np.ndarray
    group: int | None = None
    counts: np.ndarray | None = None

    @classmethod
    def numbered(cls, weights, group: int | None = None) -> "Centers":
        """Create centers with sequential cluster ids starting at 0."""
        return cls(tuple(range(len(weights))), np.array(weights, dtype=float), group)

    @classmethod
    def from_table(cls, table: DataFrame, vocabulary: Vocabulary) -> "Centers":
        """Load centers from ``(cluster, term, weight)`` rows, ignoring out-of-vocabulary terms."""
        table = table.select("cluster", "term", "weight")
        if table.count() > MAX_WEIGHTS:
            raise ValueError(f"centers cannot have more than {MAX_WEIGHTS} weights")
        return cls.from_rows(table.toArrow(), vocabulary)

    @classmethod
    def from_rows(cls, rows: pa.Table, vocabulary: Vocabulary) -> "Centers":
        """Load centers from an already collected Arrow table. See :meth:`from_table`."""
        if not len(rows):
            raise ValueError("the table of centers is empty")
        cluster_ids = np.unique(rows["cluster"].to_numpy())
        check_model_size(len(cluster_ids), len(vocabulary))

        indexed_rows = rows.append_column(
            "dimension", pc.index_in(rows["term"], vocabulary.terms)
        )
        indexed_rows = indexed_rows.drop_null()
        weights = np.zeros((len(cluster_ids), len(vocabulary)))
        center_indices = cluster_ids.searchsorted(indexed_rows["cluster"].to_numpy())
        weights[center_indices, indexed_rows["dimension"].to_numpy()] = indexed_rows[
            "weight"
        ].to_numpy()
        return cls(tuple(cluster_ids.tolist()), weights)

    def to_table(self, vocabulary: Vocabulary, **extra_cols: np.ndarray) -> DataFrame:
        """Return the non-zero weights as ``(cluster, term, weight)`` rows.

        An all-zero center is represented by one row with a null term. Each keyword argument adds a
        column with one value per center.
        """
        center_indices, dimensions = np.nonzero(self.weights)
        zero_centers = np.flatnonzero(~self.weights.any(axis=1))
        center_per_row = np.concatenate([center_indices, zero_centers])
        terms = [
            vocabulary.terms.take(dimensions),
            pa.nulls(len(zero_centers), pa.string()),
        ]
        columns = {
            "cluster": np.array(self.clusters, np.int32)[center_per_row],
            "term": pa.concat_arrays(terms),
            "weight": np.concatenate(
                [self.weights[center_indices, dimensions], np.zeros(len(zero_centers))]
            ),
            **{name: values[center_per_row] for name, values in extra_cols.items()},
        }
        return vocabulary.spark.createDataFrame(pa.table(columns))

    def numbers(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` id, so reports can include clusters with no posts."""
        return spark.createDataFrame(
            pa.table({"cluster": pa.array(self.clusters, pa.int32())})
        )


def check_model_size(num_clusters: int, dimensions: int) -> None:
    """Raise ``ValueError`` if centers of this shape are too large to broadcast."""
    if num_clusters * dimensions > MAX_WEIGHTS:
        raise ValueError(
            f"{num_clusters} centers over {dimensions} terms exceed {MAX_WEIGHTS} weights; "
            "use fewer clusters or a smaller vocabulary"
        )


def assign_nearest_center(vectors_df: DataFrame, centers: Centers) -> DataFrame:
    """Add each vector's nearest ``cluster`` and its ``sq_distance``, breaking ties by lowest id.

    MLlib neither accepts predefined centers nor returns distances. Both code paths avoid a shuffle.
    """
    if np.count_nonzero(centers.weights) + len(centers.clusters) <= MAX_INLINE_WEIGHTS:
        return _nearest_by_expression(vectors_df, centers)
    return _nearest_by_matrix(vectors_df, centers)


def _nearest_by_expression(vectors_df: DataFrame, centers: Centers) -> DataFrame:
    """Minimize ``|c|^2 - 2 dot(x, c)`` over centers in SQL, then add the common term ``|x|^2``."""

    def to_sql_array(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value}D' for value in values)})"

    offsets_sql = to_sql_array(squared_norms(centers.weights))
    nonzero_dims = np.flatnonzero(centers.weights.any(axis=0))
    if len(nonzero_dims):
        weights_sql = ", ".join(
            f"{dim}, {to_sql_array(centers.weights[:, dim])}" for dim in nonzero_dims
        )
        offsets_sql = f"""aggregate(
            filter(_entries, e -> e.dimension IN ({", ".join(map(str, nonzero_dims))})),
            {offsets_sql},
            (sums, e) -> zip_with(sums, map({weights_sql})[e.dimension], (s, w) -> s - 2 * w * e.value)
        )"""
    when_clauses = " ".join(
        f"WHEN _offsets[{index}] <= array_min(_offsets) + {TIE_TOLERANCE}D THEN {cluster_id}"
        for index, cluster_id in enumerate(centers.clusters)
    )
    sq_norm_sql = "aggregate(_entries, 0D, (total, e) -> total + e.value * e.value)"
    return (
        vectors_df.withColumn("_entries", vectors.vector_entries())
        .selectExpr("*", f"{offsets_sql} AS _offsets")
        .selectExpr(
            "*",
            f"CASE {when_clauses} ELSE {centers.clusters[0]} END AS cluster",
            f"greatest({sq_norm_sql} + array_min(_offsets), 0D) AS sq_distance",
        )
        .drop("_entries", "_offsets")
    )


def _nearest_by_matrix(vectors_df: DataFrame, centers: Centers) -> DataFrame:
    broadcast_weights = vectors_df.sparkSession.sparkContext.broadcast(centers.weights)
    sq_norms = squared_norms(centers.weights)
    cluster_ids = np.array(centers.clusters, np.int32)

    @F.arrow_udf("cluster int, sq_distance double")
    def find_nearest(indices: pa.Array, values: pa.Array) -> pa.Array:
        center_indices, sq_distances = SparseRows(indices, values).nearest(
            broadcast_weights.value, sq_norms
        )
        fields = [cluster_ids[center_indices], sq_distances]
        return pa.StructArray.from_arrays(fields, ["cluster", "sq_distance"])

    labeled_df = vectors_df.withColumn(
        "_nearest", find_nearest(vectors.indices(), vectors.values())
    )
    return labeled_df.select("*", "_nearest.*").drop("_nearest")
