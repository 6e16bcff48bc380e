"""Clustering quality metrics: squared error, silhouette and agreement with hand-labeled topics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.sparse import (
    SparseRows,
    pack_matrix,
    silhouette_scores,
    unpack_matrix,
)
from postlens.operators.centers import Centers
from postlens.operators.lloyd import ClusterTotals, cluster_totals, group_into_passes


@dataclass(frozen=True)
class Score:
    """The sum of squared distances to the nearest centers, and the mean silhouette.

    The silhouette is ``None`` if all points are in one cluster.
    """

    wssse: float
    silhouette: float | None


def score(points: DataFrame, center_sets: Sequence[Centers]) -> list[Score]:
    """Score each set of centers on all points. Sets are batched to share two passes over the data."""
    scores = []
    for group in group_into_passes(
        center_sets, [centers.weights.size for centers in center_sets]
    ):
        totals = cluster_totals(points, group)
        silhouette_by_run = dict(
            _compute_silhouettes(points, totals)
            .select("run", "overall")
            .distinct()
            .collect()
        )
        scores += [
            Score(float(t.costs.sum()), silhouette_by_run.get(run))
            for run, t in enumerate(totals)
        ]
    return scores


def silhouette_by_cluster(points: DataFrame, centers: Centers) -> DataFrame:
    """Return each non-empty cluster's post count and mean ``silhouette``, plus the ``overall`` mean."""
    return _compute_silhouettes(points, cluster_totals(points, [centers])).drop("run")


def squared_error_by_cluster(labeled: DataFrame, centers: Centers) -> DataFrame:
    """Return the post count and squared error per cluster, even if empty, plus the total error."""
    sums = labeled.groupBy("cluster").agg(
        F.count("*").alias("posts"), F.sum("sq_distance").alias("wssse")
    )
    per_center = (
        centers.numbers(labeled.sparkSession).join(sums, "cluster", "left").fillna(0)
    )
    return per_center.withColumn(
        "total_wssse", F.sum("wssse").over(Window.partitionBy())
    )


def label_agreement(labeled: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare clusters with the ``topic`` labels of a subset of posts, keyed by ``post_id``.

    Returns one row with the number of ``posts`` compared, the ``purity``, the mutual information
    normalized by the mean of the two entropies (``nmi``), and the adjusted Rand index (``ari``). A
    metric whose denominator is zero is null.
    """
    topics = labels.dropna(subset=["topic"]).select(
        F.col("post_id").alias("id"), "topic"
    )
    contingency = labeled.join(topics, "id").groupBy("cluster", "topic").count()
    marginals = contingency.cube("cluster", "topic").agg(
        F.sum("count").alias("n"),
        F.max("count").alias("largest"),
        F.grouping_id().alias("level"),
    )

    def sum_by_level(value: Column) -> list[Column]:
        """Sum the value at each grouping level: cell, cluster, topic and grand total."""
        return [F.sum(F.when(F.col("level") == level, value)) for level in range(4)]

    n = F.col("n")
    num_posts = sum_by_level(n)[-1]
    _, majority_count, _, _ = sum_by_level(F.col("largest"))

    # Entropies, scaled by the number of posts, are differences of these sums of n ln n.
    cell, cluster, topic, total = sum_by_level(n * F.log(n))
    mutual_information = (cell - cluster) + (total - topic)
    nmi = F.try_divide(2 * mutual_information, (total - cluster) + (total - topic))

    # Count the pairs of posts in the same cell, the same cluster, the same topic, and overall.
    cell, cluster, topic, total = sum_by_level(n * (n - 1.0) / 2)
    ari = F.try_divide(
        2 * (cell * total - cluster * topic),
        cluster * (total - topic) + topic * (total - cluster),
    )
    return marginals.agg(
        F.coalesce(num_posts, F.lit(0)).alias("posts"),
        F.try_divide(majority_count, num_posts).alias("purity"),
        nmi.alias("nmi"),
        ari.alias("ari"),
    )


def _compute_silhouettes(points: DataFrame, runs: Sequence[ClusterTotals]) -> DataFrame:
    """Compute exact silhouettes per run and cluster in one pass, using squared Euclidean distance.

    No pairwise distances are needed: a point's mean squared distance to the members of a cluster is
    its squared distance to their mean plus their variance.
    """
    broadcast_summaries = points.sparkSession.sparkContext.broadcast(
        [_summarize_clusters(totals) for totals in runs]
    )

    def score_partition(batches):
        clusterings = [
            (clusters, counts, variances, unpack_matrix(centers), unpack_matrix(means))
            for clusters, counts, variances, centers, means in broadcast_summaries.value
        ]
        for batch in batches:
            rows = SparseRows.of(batch)
            weights = batch["copies"].to_numpy()
            for run, (clusters, counts, variances, centers, means) in enumerate(
                clusterings
            ):
                assignments, _ = rows.nearest(*centers)
                mean_sq_distances = rows.squared_distances(*means) + variances[:, None]
                scores = silhouette_scores(mean_sq_distances, assignments, counts)
                yield pa.record_batch(
                    {
                        "run": np.full(len(clusters), run, np.int32),
                        "cluster": clusters,
                        "posts": np.bincount(
                            assignments, weights, len(clusters)
                        ).astype(np.int64),
                        "total": np.bincount(
                            assignments, weights * scores, len(clusters)
                        ),
                    }
                )

    sums = (
        points.mapInArrow(
            score_partition, "run int, cluster int, posts long, total double"
        )
        .groupBy("run", "cluster")
        .agg(F.sum("posts").alias("posts"), F.sum("total").alias("total"))
        .filter(F.col("posts") > 0)
    )
    run_window = Window.partitionBy("run")
    has_multiple_clusters = F.count("*").over(run_window) > 1
    return sums.select(
        "run",
        "cluster",
        "posts",
        F.when(has_multiple_clusters, F.col("total") / F.col("posts")).alias(
            "silhouette"
        ),
        F.when(
            has_multiple_clusters,
            F.sum("total").over(run_window) / F.sum("posts").over(run_window),
        ).alias("overall"),
    )


def _summarize_clusters(totals: ClusterTotals) -> tuple:
    """Pack one clustering's statistics for broadcast. Empty clusters are treated as infinitely distant."""
    centers = totals.centers.weights
    means = totals.means().weights
    variances = np.where(totals.counts > 0, totals.variances(), np.inf)
    clusters = np.array(totals.centers.clusters, np.int32)
    return clusters, totals.counts, variances, pack_matrix(centers), pack_matrix(means)
