"""Tests for k-means assignment, iteration and scoring against dense NumPy and MLlib references."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator

from postlens.functions.vectors import FEATURES
from postlens.operators import centers as center_operators
from postlens.operators import kmeans, lloyd
from postlens.operators import points as point_operators
from postlens.operators.centers import Centers, assign_nearest_center
from postlens.operators.clusterings import cluster_stability
from postlens.operators.kmeans import RunConfig, init_centers
from postlens.operators.points import as_points
from postlens.operators.scores import score
from postlens.operators.vocabulary import Vocabulary
from postlens.plans.clustering import Corpus
from postlens.plans.search import KSearch, fit_each_k
from postlens.queries import models, streams
from postlens.queries.inputs import build_labeled_sample, read
from tests import brute_force
from tests.brute_force import Sample
from tests.tables import make_captions_df


def make_points(spark, coordinates):
    """Build 2D points by encoding coordinates as counts of the terms "x" and "y" in captions."""
    vocabulary = Vocabulary(spark.sql("SELECT explode(array('x', 'y')) AS term"))
    posts = make_captions_df(spark, ["x " * x + "y " * y for x, y in coordinates])
    return as_points(vocabulary.vectorize(posts))


def make_posts_with_outliers(spark, inlier_expr: str):
    """Build 200,000 posts, including ten outliers that each repeat a unique word 300 times."""
    outlier_expr = "repeat(concat('w', chr(97 + id DIV 20000), ' '), 300)"
    caption_expr = f"IF(id % 20000 = 7, {outlier_expr}, {inlier_expr}) AS desc_image"
    return spark.range(200_000).selectExpr("id", "'ann' AS username", caption_expr)


def assert_same_centers(rows, sample, clusters, expected, counts):
    weights = {
        (cluster, term): weight
        for cluster, center in zip(clusters, expected)
        for term, weight in zip(sample.terms, center)
        if weight
    }
    assert {(row.cluster, row.term): row.weight for row in rows} == pytest.approx(
        weights
    )
    assert all(row.posts == counts[clusters.index(row.cluster)] for row in rows)


def test_fits_two_well_separated_clusters(spark):
    points = make_points(spark, [(1, 0), (2, 0), (0, 4), (0, 5)])
    fit_k2, fit_k8 = lloyd.refine_centers(
        points, init_centers(points, 2, [RunConfig(2, 1), RunConfig(8, 1)])
    )
    assert sorted(fit_k2.centers.weights.tolist()) == [[0, 4.5], [1.5, 0]]
    assert len(fit_k8.centers.clusters) == 4
    scores_k2, scores_k8 = score(points, [fit_k2.centers, fit_k8.centers])
    assert (scores_k2.wssse, scores_k2.silhouette) == pytest.approx(
        (1.0, 0.9555635887861802)
    )
    assert (scores_k8.wssse, scores_k8.silhouette) == (0.0, 0.0)


def test_outliers_get_dedicated_centers(spark):
    corpus = Corpus(make_posts_with_outliers(spark, "IF(id % 2 = 0, 'sky', 'sea')"))
    fits = {
        k: (len(fit.clusters), scores.wssse)
        for k, fit, scores in fit_each_k(corpus, range(2, 14), 42)
    }
    assert [num_clusters for num_clusters, _ in fits.values()] == [*range(2, 13), 12]
    assert fits[8][1] == pytest.approx(370_000, rel=0.3) and fits[12][1] == 0


def test_finds_outliers_when_distinct_vectors_far_outnumber_candidates(spark):
    inlier_expr = "concat(repeat('a ', id % 7), repeat('b ', id % 11), repeat('c ', id % 13), 'd')"
    posts = make_posts_with_outliers(spark, f"IF(id < 5000, {inlier_expr}, 'sky')")
    centers = Corpus(posts).cluster(k=20).centers
    assert (centers.weights.max(axis=1) == 300).sum() == 10


def test_k_search_and_stability_runs_detect_outliers(spark, tmp_path):
    posts = make_posts_with_outliers(spark, "'sky'")
    k, centers, scores = KSearch(Corpus(posts), str(tmp_path)).best(range(2, 5))
    assert len(centers.clusters) == k and scores.silhouette > 0.99
    assignments = cluster_stability(posts).select("clusters").distinct().collect()
    assert [len(set(run)) for run in zip(*(row.clusters for row in assignments))] == [
        8
    ] * 5


def test_fit_is_independent_of_partitioning(spark, small_dir, request, monkeypatch):
    posts = read(spark, small_dir)
    baseline_fit = Corpus(posts).cluster()
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(kmeans, "MAX_COLLECTED_LEADERS", 0)
    repartitioned_fit = Corpus(posts.repartition(5)).cluster()
    assert [
        fit.corpus.points.rdd.getNumPartitions()
        for fit in (baseline_fit, repartitioned_fit)
    ] == [1, 8]
    assert np.array_equal(
        repartitioned_fit.centers.weights, baseline_fit.centers.weights
    )


def test_silhouette_matches_mllib(spark, odd_dir):
    labeled, model = build_labeled_sample(spark, odd_dir)
    expected = ClusteringEvaluator(
        featuresCol=FEATURES, predictionCol="cluster"
    ).evaluate(labeled)
    assert score(as_points(labeled), [model.centers])[0].silhouette == pytest.approx(
        expected
    )


def test_inline_and_matrix_assignments_match(spark, odd_dir, monkeypatch):
    labeled, model = build_labeled_sample(spark, odd_dir, "id")
    monkeypatch.setattr(center_operators, "MAX_INLINE_WEIGHTS", 0)
    matrix_labeled = assign_nearest_center(
        labeled.drop("cluster", "sq_distance"), model.centers
    )
    assert matrix_labeled.orderBy("id").collect() == labeled.orderBy("id").collect()


def test_batched_fits_match_individual_fits(spark, monkeypatch):
    points = make_points(spark, [(n % 7, n % 5) for n in range(40)])
    initial_centers = init_centers(
        points, 2, [RunConfig(2, 5), RunConfig(3, 5), RunConfig(3, 6)]
    )
    batched_fits = lloyd.refine_centers(points, initial_centers, max_iterations=2)
    monkeypatch.setattr(lloyd, "WEIGHTS_PER_PASS", 1)
    monkeypatch.setattr(point_operators, "MAX_COLLECTED_CELLS", 0)
    for batched, individual in zip(
        batched_fits,
        lloyd.refine_centers(points, initial_centers, max_iterations=2),
        strict=True,
    ):
        assert np.array_equal(batched.centers.weights, individual.centers.weights)


def test_rejects_centers_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer clusters"):
        init_centers(make_points(spark, [(1, 1)]), 262_144, [RunConfig(1_000)])


def test_table_round_trip_preserves_all_zero_center(spark):
    vocabulary = Vocabulary.of_sample(make_captions_df(spark, ["x y"]))
    centers = Centers((2, 5), np.array([[0.0, 0.0], [0.5, -1.0]]))
    loaded = Centers.from_table(centers.to_table(vocabulary), vocabulary)
    assert loaded.clusters == centers.clusters
    assert np.array_equal(loaded.weights, centers.weights)


def test_warm_start_matches_reference_lloyd_algorithm(spark, data_dir):
    sample = Sample(data_dir)
    clusters, initial_centers = sample.centers(
        brute_force.rows(data_dir, "start_centers"), "cluster_no"
    )
    expected, labels, iterations = brute_force.run_lloyd(
        sample.vectors, initial_centers
    )
    rows = models.kmeans_warm_start(spark, data_dir).collect()
    assert_same_centers(
        rows,
        sample,
        clusters,
        expected,
        np.bincount(labels, minlength=len(initial_centers)),
    )
    assert {row.rounds for row in rows} == {iterations}


def test_streaming_centers_match_running_means_over_weekly_batches(spark, odd_dir):
    sample = Sample(odd_dir)
    clusters, sums = sample.centers(
        brute_force.rows(odd_dir, "start_centers"), "cluster_no"
    )
    counts = np.zeros(len(clusters))
    posts_by_week = defaultdict(list)
    for post in brute_force.filter_captioned_posts(
        brute_force.rows(odd_dir, "new_posts")
    ):
        updated_at = post["updated_at"]
        posts_by_week[
            (
                updated_at.date() - timedelta(updated_at.weekday())
                if updated_at
                else date.max
            )
        ].append(post)
    for week in sorted(posts_by_week):
        points = sample.vectorize(posts_by_week[week])
        labels = brute_force.nearest(points, sums / (counts[:, None] + 1))
        np.add.at(sums, labels, points)
        np.add.at(counts, labels, 1)

    rows = streams.stream_update_centers(spark, odd_dir).collect()
    assert_same_centers(rows, sample, clusters, sums / (counts[:, None] + 1), counts)
