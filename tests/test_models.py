"""Tests for post clustering variants, user segmentation and topic models."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import clusterings
from postlens.operators.topics import TopicMixtures, classify_topics
from postlens.queries import models
from postlens.queries.inputs import read
from tests import brute_force
from tests.brute_force import Sample, assert_good_clustering
from tests.tables import TOPIC_WORDS, make_captions_df


def test_fit_on_ten_percent_sample_generalizes_to_all_posts(spark, medium_dir):
    sample = Sample(medium_dir)
    rows = models.cluster_posts_quick(spark, medium_dir).collect()
    assert (
        abs(sample.column(rows, "drawn").sum() - len(rows) / 10)
        <= 1.5 * len(rows) ** 0.5
    )
    points = sample.vectors[:, sample.vectors.sum(axis=0) > 2]
    baseline_error = brute_force.squared_error(points, np.zeros(len(points)))
    best_error = min(brute_force.kmeans_errors(points, 8))
    error = brute_force.squared_error(points, sample.column(rows, "cluster"))
    assert baseline_error - error > 0.4 * (baseline_error - best_error)


def test_sampling_is_independent_of_partitioning(spark):
    posts = make_captions_df(spark, ["sky sky", "cat", "\t"] * 100)
    labeled = [
        clusterings.cluster_on_fraction(posts.repartition(n)).collect() for n in (1, 3)
    ]
    assert (
        len({frozenset(row.id for row in rows if row.drawn) for rows in labeled}) == 1
    )
    assert len({(row.id % 3, row.cluster) for row in labeled[0]}) == 3
    assert {row.cluster for row in labeled[0]} == {0, 1, 2}


def test_empty_training_sample_assigns_all_posts_to_cluster_zero(spark):
    labeled = clusterings.cluster_on_fraction(
        make_captions_df(spark, ["sky", "cat"]), fraction=0.0
    )
    assert labeled.collect() == [(0, 0, False), (1, 0, False)]


def test_tfidf_clustering_quality(spark, data_dir):
    sample = Sample(data_dir)
    counts = brute_force.count_matrix(sample.words, sorted(set().union(*sample.words)))
    points = brute_force.normalize_rows(
        counts * np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
    )
    labels = sample.column(
        models.cluster_posts_tfidf(spark, data_dir).collect(), "cluster"
    )
    nonzero_mask = points.any(axis=1)
    assert [label is not None for label in labels] == nonzero_mask.tolist()
    assert_good_clustering(points[nonzero_mask], labels[nonzero_mask].astype(int))


@pytest.mark.parametrize("captions", [["sky", "Sky sky!"], ["42", "\t"]])
def test_zero_tfidf_vectors_get_null_cluster(spark, captions):
    labeled = clusterings.cluster_by_tfidf(make_captions_df(spark, captions))
    assert labeled.collect() == [(0, None), (1, None)]


def test_subclusters_are_fitted_per_parent_cluster(spark, odd_dir):
    sample = Sample(odd_dir)
    rows = models.cluster_subtopics(spark, odd_dir).collect()
    clusters, centers = sample.centers(
        brute_force.rows(odd_dir, "start_centers"), "cluster_no"
    )
    parents = sample.column(rows, "cluster")
    children = sample.column(rows, "subcluster")
    assert parents.tolist() == [
        clusters[n] for n in brute_force.nearest(sample.vectors, centers)
    ]
    for parent in set(parents):
        assert_good_clustering(
            sample.vectors[parents == parent], children[parents == parent], k=4
        )


def test_stability_is_mean_jaccard_similarity_across_five_runs(spark, data_dir):
    sample = Sample(data_dir)
    rows = models.cluster_stability(spark, data_dir).collect()
    runs = sample.column(rows, "clusters").T
    assert len({run.tobytes() for run in runs}) == 5
    for run in runs:
        assert_good_clustering(sample.vectors, run)
    same_cluster_masks = [run[:, None] == run for run in runs]
    jaccard_scores = [
        (a & b).sum(axis=1) / (a | b).sum(axis=1)
        for a, b in combinations(same_cluster_masks, 2)
    ]
    assert sample.column(rows, "stability") == pytest.approx(
        np.mean(jaccard_scores, axis=0)
    )


def test_user_segments(spark, data_dir):
    sample = Sample(data_dir)
    rows = sorted(models.user_segments(spark, data_dir).collect())
    usernames, points = sample.users()
    assert [row.username for row in rows] == usernames
    assert {r.username: r.posts for r in rows} == Counter(
        post["username"] for post in sample.posts
    )
    nonzero_mask = points.any(axis=1)
    assert [row.segment is not None for row in rows] == nonzero_mask.tolist()
    segments = np.array([row.segment for row in rows if row.segment is not None])
    assert_good_clustering(points[nonzero_mask], segments)


def test_classifier_matches_naive_bayes_with_laplace_smoothing(spark, medium_dir):
    predictions = dict(models.topic_classifier(spark, medium_dir).collect())
    posts = brute_force.filter_captioned_posts(brute_force.rows(medium_dir))
    words_by_post = {
        post["id"]: brute_force.words(post["desc_image"]) for post in posts
    }
    labels = brute_force.rows(medium_dir, "post_labels")
    labels = [
        label
        for label in labels
        if label["topic"] is not None and label["post_id"] in words_by_post
    ]
    training = [
        (label["topic"], words_by_post[label["post_id"]])
        for label in labels
        if not label["holdout"]
    ]
    priors = Counter(topic for topic, _ in training)
    counts = Counter((topic, word) for topic, words in training for word in words)
    totals = Counter(topic for topic, _ in counts.elements())
    vocabulary = {word for _, word in counts}

    def compute_log_score(topic: str, words: list[str]) -> float:
        likelihoods = [
            (counts[topic, w] + 1) / (totals[topic] + len(vocabulary))
            for w in words
            if w in vocabulary
        ]
        return sum(map(math.log, [priors[topic], *likelihoods]))

    assert set(predictions) == set(words_by_post)
    for post_id, words in words_by_post.items():
        best_score = max(compute_log_score(topic, words) for topic in priors)
        assert compute_log_score(predictions[post_id], words) >= best_score - 1e-6
    hits = [
        predictions[label["post_id"]] == label["topic"]
        for label in labels
        if label["holdout"]
    ]
    assert len(hits) > 200 and np.mean(hits) > 0.75


def test_classifier_report_computes_metrics_on_holdout_labels(spark, odd_dir):
    predictions = dict(models.topic_classifier(spark, odd_dir).collect())
    holdout_pairs = [
        (label["topic"], predictions[label["post_id"]])
        for label in brute_force.rows(odd_dir, "post_labels")
        if label["holdout"]
        and label["topic"] is not None
        and label["post_id"] in predictions
    ]
    report = models.topic_classifier_report(spark, odd_dir).collect()
    assert {row.topic for row in report} == set(TOPIC_WORDS)
    for row in report:
        support, num_predicted = (
            sum(pair[i] == row.topic for pair in holdout_pairs) for i in (0, 1)
        )
        num_correct = holdout_pairs.count((row.topic, row.topic))
        assert row[1:] == (
            support,
            num_predicted,
            num_correct,
            num_correct / num_predicted,
            num_correct / support,
        )


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir):
    posts = read(spark, odd_dir)
    labels = read(spark, odd_dir, "post_labels")
    corrupted_labels = labels.withColumn(
        "topic", F.when(F.col("holdout"), "leak").otherwise(F.col("topic"))
    )
    predictions = dict(classify_topics(posts, labels).collect())
    assert set(predictions.values()) == set(TOPIC_WORDS)
    assert dict(classify_topics(posts, corrupted_labels).collect()) == predictions


@pytest.mark.parametrize(
    ("kept", "topic"), [("holdout", None), ("topic = 'meals'", "meals")]
)
def test_prediction_is_constant_with_zero_or_one_training_topic(
    spark, odd_dir, kept, topic
):
    labels = read(spark, odd_dir, "post_labels").filter(kept)
    predictions = classify_topics(read(spark, odd_dir), labels)
    assert {row.topic for row in predictions.collect()} == {topic}


def test_topic_mixtures_sum_to_one_and_align_with_ground_truth(spark, medium_dir):
    sample = Sample(medium_dir)
    rows = models.caption_topics(spark, medium_dir).collect()
    mixtures = sample.column(rows, "mixture")
    assert mixtures.shape[1] == 8 and mixtures.min() >= 0
    assert mixtures.sum(axis=1) == pytest.approx(1)

    true_topics = {
        row["post_id"]: row["topic"]
        for row in brute_force.rows(medium_dir, "post_labels")
    }
    topic_pairs = [
        (row.main_topic, true_topics[row.id]) for row in rows if true_topics.get(row.id)
    ]
    majority_counts = {
        main_topic: n
        for (main_topic, _), n in reversed(Counter(topic_pairs).most_common())
    }
    assert sum(majority_counts.values()) / len(topic_pairs) > 0.6


def test_topic_words_are_ranked_by_probability(spark, data_dir):
    rows = sorted(models.caption_topic_words(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(product(range(8), range(1, 11)))
    assert rows == sorted(rows, key=lambda row: (row.topic, -row.probability))
    assert {row.word for row in rows} <= {
        word for words in Sample(data_dir).words for word in words
    }


def test_topic_reports_are_consistent_across_partitionings(spark, small_dir, request):
    post_topics = models.caption_topics(spark, small_dir).dropna().collect()
    request.getfixturevalue("as_if_large")
    top_words = sorted(
        models.caption_topic_words(spark, small_dir).filter("rank <= 3").collect()
    )
    for row in post_topics:
        assert row.main_words == [
            entry.word for entry in top_words if entry.topic == row.main_topic
        ]


def test_topic_model_includes_word_occurring_in_single_post(spark):
    posts = spark.range(50_000).selectExpr(
        "IF(id = 7, 'rare', 'sky sea') AS desc_image"
    )
    rare_word_rows = (
        TopicMixtures.fit(posts, 2, passes=2)
        .top_words()
        .filter("word = 'rare'")
        .collect()
    )
    assert max(row.probability for row in rare_word_rows) >= 1 / 100_000


def test_mixed_caption_gets_weight_on_both_topics(spark):
    captions = ["beach wave sand", "food plate rice", "cat dog sofa"]
    captions += ["car road bus", "hat shoe bag"]
    model = TopicMixtures.fit(make_captions_df(spark, captions * 40), topics=5)
    posts = make_captions_df(
        spark, [captions[0], captions[1], f"{captions[0]} {captions[1]}", "42"]
    )
    beach_row, food_row, mixed_row, no_words_row = (
        model.describe(posts).orderBy("id").collect()
    )
    assert beach_row.main_topic != food_row.main_topic
    assert (
        min(
            mixed_row.mixture[beach_row.main_topic],
            mixed_row.mixture[food_row.main_topic],
        )
        > 0.3
    )
    assert (no_words_row.main_topic, no_words_row.mixture) == (None, [0.2] * 5)
    top_words = model.top_words(limit=6).filter(F.col("topic") == beach_row.main_topic)
    assert {row.word for row in top_words.collect()} >= set(captions[0].split())
