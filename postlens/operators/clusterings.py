"""Clustering variants. Each takes the materialized sample and labels every row."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import IDF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.defaults import CLUSTERS, SEED
from postlens.functions import text, vectors
from postlens.functions.sampling import drawn
from postlens.functions.sparse import SparseRows, pack_matrix, unpack_matrix
from postlens.functions.vectors import FEATURES
from postlens.operators.centers import assign_nearest_center
from postlens.operators.joins import fits_broadcast, join_lookup
from postlens.operators.kmeans import RunConfig, fit_kmeans
from postlens.operators.points import as_points
from postlens.operators.users import build_user_vectors
from postlens.operators.vocabulary import Vocabulary
from postlens.workspace import materialize


def cluster_on_fraction(
    sample: DataFrame, fraction: float = 0.1, k: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Fit k-means on a random fraction of the posts (flagged ``drawn``) and label every post.

    If the vocabulary or training set is empty, every post is assigned to cluster 0.
    """
    vocabulary = Vocabulary.of_sample(sample)
    vectorized = vocabulary.vectorize(
        sample.withColumn("drawn", drawn("id", fraction, seed))
    )
    training = vectorized.filter("drawn")
    if not vocabulary or training.isEmpty():
        return vectorized.select("id", F.lit(0).alias("cluster"), "drawn")
    (centers,) = fit_kmeans(as_points(training), len(vocabulary), [RunConfig(k, seed)])
    return assign_nearest_center(vectorized, centers).select("id", "cluster", "drawn")


def cluster_by_tfidf(
    sample: DataFrame, k: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster L2-normalized TF-IDF vectors of cleaned words. Zero vectors get a null cluster."""
    vocabulary = Vocabulary.of_common_words(sample)
    if not vocabulary:
        return sample.select("id", F.lit(None).cast("int").alias("cluster"))
    tf = vocabulary.vectorize(sample, text.words("desc_image"))
    tf = materialize(tf.select("id", F.col(FEATURES).alias("counts")))
    idf_model = IDF(inputCol="counts", outputCol="weights").fit(tf)
    tfidf = Normalizer(inputCol="weights", outputCol=FEATURES).transform(
        idf_model.transform(tf)
    )
    return _cluster_nonzero(tfidf, len(vocabulary), k, seed).select("id", "cluster")


def segment_users(sample: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Cluster equally weighted users into segments. Zero vectors get a null segment."""
    vocabulary = Vocabulary.of_sample(sample)
    user_vectors = materialize(build_user_vectors(sample, vocabulary))
    segments = _cluster_nonzero(user_vectors, len(vocabulary), k, seed)
    return (
        sample.groupBy("username")
        .agg(F.count("*").alias("posts"))
        .join(
            segments.select("username", F.col("cluster").alias("segment")),
            "username",
            "left",
        )
    )


def split_clusters(
    labeled: DataFrame, dimensions: int, k: int = 4, seed: int = SEED
) -> DataFrame:
    """Fit k-means within each cluster of labeled vectors, adding ``subcluster``.

    The fits share passes: each pass reads a vector once and routes it to its parent cluster's fit.
    """
    labeled = materialize(labeled.select("id", "cluster", FEATURES))
    clusters = [row.cluster for row in labeled.select("cluster").distinct().collect()]
    if not clusters or not dimensions:
        return labeled.select("id", "cluster", F.lit(0).alias("subcluster"))
    points = as_points(labeled.withColumnRenamed("cluster", "group"), "group")
    fits = fit_kmeans(
        points, dimensions, [RunConfig(k, seed, cluster) for cluster in clusters]
    )
    centers_bc = labeled.sparkSession.sparkContext.broadcast(
        {f.group: pack_matrix(f.weights) for f in fits}
    )

    @F.arrow_udf("int")
    def assign_subcluster(
        parents: pa.Array, indices: pa.Array, values: pa.Array
    ) -> pa.Array:
        nearest = np.zeros(len(parents), np.int32)
        for parent in parents.unique().to_pylist():
            mask = parents.to_numpy() == parent
            members = SparseRows(indices.filter(mask), values.filter(mask))
            nearest[mask], _ = members.nearest(*unpack_matrix(centers_bc.value[parent]))
        return pa.array(nearest)

    nearest = assign_subcluster("cluster", vectors.indices(), vectors.values())
    return labeled.select("id", "cluster", nearest.alias("subcluster"))


def cluster_stability(
    sample: DataFrame, num_runs: int = 5, k: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each post's ``clusters`` across randomly initialized fits, and its ``stability``."""
    vocabulary = Vocabulary.of_sample(sample).required()
    labeled = vocabulary.vectorize(sample)
    fits = fit_kmeans(
        as_points(labeled),
        len(vocabulary),
        [RunConfig(k, seed + n) for n in range(num_runs)],
    )
    label_cols = [f"run_{run}" for run in range(num_runs)]
    for label_col, centers in zip(label_cols, fits):
        labeled = assign_nearest_center(labeled, centers).drop("sq_distance")
        labeled = labeled.withColumnRenamed("cluster", label_col)
    return with_stability(
        materialize(labeled.select("id", *label_cols)), label_cols
    ).select("id", F.array(*label_cols).alias("clusters"), "stability")


def with_stability(labeled: DataFrame, label_cols: list[str]) -> DataFrame:
    """Add ``stability``, the mean pairwise Jaccard similarity of a row's clusters across labelings.

    Rows with the same labels have the same score, so it is computed once per label combination.
    """

    def count_by(*cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*cols))

    jaccard_scores = [
        count_by(left, right)
        / (count_by(left) + count_by(right) - count_by(left, right))
        for left, right in combinations(label_cols, 2)
    ]
    stability = (sum(jaccard_scores) / len(jaccard_scores)).alias("stability")
    labeled = labeled.withColumn("_labels", F.concat_ws(" ", *label_cols))
    counts = materialize(labeled.groupBy("_labels", *label_cols).count())
    if fits_broadcast(counts):
        # Coalesce to a single partition to avoid a shuffle per window.
        counts = counts.coalesce(1)
    scored = materialize(counts.select("_labels", stability))
    key_counts = counts.select("_labels", "count")
    return join_lookup(labeled, scored, "_labels", key_counts).drop("_labels")


def _cluster_nonzero(
    vectorized: DataFrame, dimensions: int, k: int, seed: int
) -> DataFrame:
    nonzero = vectorized.filter(vectors.is_nonzero())
    if nonzero.isEmpty():
        return vectorized.withColumn("cluster", F.lit(None).cast("int"))
    (centers,) = fit_kmeans(as_points(nonzero), dimensions, [RunConfig(k, seed)])
    labeled = assign_nearest_center(vectorized, centers)
    return labeled.withColumn("cluster", F.when(vectors.is_nonzero(), F.col("cluster")))
