"""Relationships between clusters: hierarchical merging, transitions and ID alignment across runs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.sparse import squared_norms
from postlens.operators.centers import Centers
from postlens.operators.lloyd import cluster_totals
from postlens.operators.ordering import with_range_slices

# Relative tolerance within which merge costs are considered tied.
MERGE_TIE_TOLERANCE = 1e-9

_MERGE_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "group_a": pa.int32(),
        "group_b": pa.int32(),
        "posts": pa.int64(),
        "added": pa.float64(),
        "wssse": pa.float64(),
    }
)


def build_ward_tree(points: DataFrame, centers: Centers) -> DataFrame:
    """Build the Ward linkage of non-empty clusters: one row per merge, with its added squared error.

    A group is identified by its lowest cluster ID, and ties go to the lowest IDs. Merge costs depend
    only on cluster sizes and means, which are computed in a single pass.
    """
    (totals,) = cluster_totals(points, [centers])
    sizes = totals.counts.astype(float)
    means = totals.means().weights
    wssse = sizes @ totals.variances()
    groups = np.flatnonzero(sizes).tolist()
    merges = []
    costs = np.full((len(sizes), len(sizes)), np.inf)

    def update_merge_costs(group: int) -> None:
        others = [other for other in groups if other != group]
        weights = sizes[group] * sizes[others] / (sizes[group] + sizes[others])
        added_error = weights * squared_norms(means[others] - means[group])
        costs[group, others] = costs[others, group] = added_error

    for group in groups:
        update_merge_costs(group)
    for step in range(1, len(groups)):
        a, b = np.argwhere(costs <= costs.min() * (1 + MERGE_TIE_TOLERANCE))[0]
        means[a] = np.average(means[[a, b]], axis=0, weights=sizes[[a, b]])
        sizes[a] += sizes[b]
        wssse += costs[a, b]
        cluster_ids = centers.clusters[a], centers.clusters[b]
        merges.append(
            dict(
                zip(
                    _MERGE_SCHEMA.names,
                    (step, *cluster_ids, int(sizes[a]), costs[a, b], wssse),
                )
            )
        )
        groups.remove(b)
        costs[b] = costs[:, b] = np.inf
        update_merge_costs(a)
    return points.sparkSession.createDataFrame(
        pa.Table.from_pylist(merges, _MERGE_SCHEMA)
    )


def cluster_transitions(labeled: DataFrame) -> DataFrame:
    """Count cluster transitions between each user's consecutive timestamped posts.

    Each cluster pair has its ``transitions`` and ``users``, its ``probability`` given the source
    cluster, and its ``lift`` over chance. One user's posts may not fit in a task, so they are
    paired within range slices, and pairs across slice boundaries come from per-slice summary rows.
    """
    sort_cols = ["username", "created_at", "id"]
    sliced = with_range_slices(
        labeled.dropna(subset=["created_at"]).select(*sort_cols, "cluster"), sort_cols
    )
    slice_window = Window.partitionBy("username", "slice").orderBy("created_at", "id")
    slice_transitions = sliced.select(
        "username", "cluster", F.lead("cluster").over(slice_window)
    )

    post = F.struct("created_at", "id", "cluster")
    slice_boundaries = sliced.groupBy("username", "slice").agg(
        F.min(post)["cluster"].alias("opening"), F.max(post)["cluster"].alias("closing")
    )
    next_cluster = F.lead("opening").over(
        Window.partitionBy("username").orderBy("slice")
    )
    transitions = slice_transitions.union(
        slice_boundaries.select("username", "closing", next_cluster)
    )

    def sum_transitions(*keys: str):
        return F.sum("transitions").over(Window.partitionBy(*keys))

    return (
        transitions.toDF("username", "from_cluster", "to_cluster")
        .dropna(subset=["to_cluster"])
        .groupBy("from_cluster", "to_cluster")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("username").alias("users"),
        )
        .withColumn(
            "probability", F.col("transitions") / sum_transitions("from_cluster")
        )
        .withColumn(
            "lift",
            F.col("probability") * sum_transitions() / sum_transitions("to_cluster"),
        )
    )


def align_cluster_ids(labeled: DataFrame, k: int) -> list[int]:
    """Map each new ``cluster`` to a distinct ID below k, maximizing overlap with ``old_cluster``."""
    overlap = np.zeros((k, k), dtype=np.int64)
    comparable = labeled.filter(F.col("old_cluster").between(0, k - 1))
    for new_id, old_id, num_posts in (
        comparable.groupBy("cluster", "old_cluster").count().collect()
    ):
        overlap[new_id, old_id] = num_posts
    return max_weight_matching(overlap)


def max_weight_matching(weights: np.ndarray) -> list[int]:
    """Assign each row of a square matrix to a distinct column, maximizing the total weight.

    Rows are added one at a time, each along the maximum-gain augmenting path that ends at an
    unmatched column.
    """
    row_by_col = np.full(len(weights), -1)
    for row in range(len(weights)):
        best_gains = weights[row].copy()
        predecessors = np.full(len(weights), -1)
        pending = set(np.flatnonzero(row_by_col >= 0))
        while pending:
            column = pending.pop()
            path_gains = (
                best_gains[column]
                - weights[row_by_col[column], column]
                + weights[row_by_col[column]]
            )
            improved = path_gains > best_gains
            best_gains[improved], predecessors[improved] = path_gains[improved], column
            pending.update(np.flatnonzero(improved & (row_by_col >= 0)))
        column = max(np.flatnonzero(row_by_col < 0), key=best_gains.__getitem__)
        while predecessors[column] >= 0:
            row_by_col[column], column = (
                row_by_col[predecessors[column]],
                predecessors[column],
            )
        row_by_col[column] = row
    return np.argsort(row_by_col).tolist()
