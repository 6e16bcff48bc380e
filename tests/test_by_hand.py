"""Small tests with hand-computed results for analyses otherwise validated against SQL."""

from datetime import date
from math import log

import numpy as np
import pytest

from postlens.operators import (
    accounts,
    audience,
    changes,
    coverage,
    profiles,
    relations,
    scores,
    words,
)
from postlens.operators.centers import Centers
from postlens.operators.vocabulary import Vocabulary
from postlens.plans.index import build_index, search_index
from tests.tables import (
    make_captions_df,
    make_changes_df,
    make_posts_df,
    make_timestamp,
)

TWO_CENTERS = Centers.numbered(list(np.eye(2)))


def test_reverted_attribute_creates_new_version(spark):
    rows = [
        (n, "ann", make_timestamp(n), lang)
        for n, lang in enumerate(["en", "en", "de", "en"])
    ]
    history_df = accounts.account_history(
        make_posts_df(spark, rows, "id username updated_at lang")
    )
    versions_df = history_df.orderBy("version").select(
        "lang", "valid_from", "valid_to", "posts"
    )
    assert [tuple(row.values()) for row in versions_df.toArrow().to_pylist()] == [
        ("en", make_timestamp(0), make_timestamp(2), 2),
        ("de", make_timestamp(2), make_timestamp(3), 1),
        ("en", make_timestamp(3), None, 1),
    ]


def test_current_accounts_uses_latest_non_null_attribute(spark):
    rows = [
        (1, "ann", make_timestamp(1), "en", 5),
        (2, "ann", make_timestamp(2), None, 9),
        (3, "ann", None, "de", 1),
    ]
    current_df = accounts.current_accounts(
        make_posts_df(spark, rows, "id username updated_at lang followers")
    )
    assert current_df.select("lang", "followers", "variants").collect() == [
        ("en", 9, 3)
    ]


def test_trending_words_are_ranked_by_share_increase(spark):
    rows = [
        (make_timestamp(0), "sky sky sky sea"),
        (make_timestamp(31), "sea sea sky cat"),
        (make_timestamp(100), "dog"),
    ]
    trends_df = words.trending_words(
        make_posts_df(spark, rows, "created_at desc_image")
    )
    february = date(2024, 2, 1)
    assert sorted(trends_df.collect()) == [
        (february, 1, "cat", 1, 0, 0.25),
        (february, 2, "sea", 2, 1, 0.25),
    ]


def test_word_shared_by_all_users_has_zero_tfidf(spark):
    posts_df = make_posts_df(
        spark, [(1, "ann", "sky sky sky cat cat"), (2, "bob", "sky")]
    )
    assert sorted(words.user_top_words(posts_df).collect()) == [
        ("ann", 1, "cat", 2, pytest.approx(2 * log(2))),
        ("ann", 2, "sky", 3, 0.0),
        ("bob", 1, "sky", 1, 0.0),
    ]


def test_cluster_audience_groups_users_by_main_cluster(spark):
    posts = [
        ("ann", 0),
        ("ann", 1),
        ("bob", 0),
        ("cyd", 0),
        ("dee", 1),
        ("dee", 1),
        ("dee", 0),
    ]
    users = [
        ("ann", "en", 10),
        ("bob", "en", 21),
        ("cyd", "en", None),
        ("dee", None, 4),
    ]
    result_df = audience.cluster_audience(
        spark.createDataFrame(posts, "username string, cluster int"),
        spark.createDataFrame(users, "username string, lang string, followers long"),
    )
    assert sorted(result_df.collect()) == [(0, "en", 3, 31, 15.5), (1, None, 1, 4, 4.0)]


def test_outliers_exceed_95th_percentile_distance(spark):
    labeled_df = spark.range(1, 44).selectExpr(
        "id", "int(id > 40) cluster", "double(id) sq_distance"
    )
    outliers_df = profiles.cluster_outliers(labeled_df).select("id", "cutoff")
    assert sorted(outliers_df.collect()) == [(39, 38.0), (40, 38.0)]


def test_label_agreement_for_two_clusters_and_two_topics(spark):
    labeled_df = spark.createDataFrame(
        enumerate([0, 0, 1, 1, 1]), "id long, cluster int"
    )
    topics_df = spark.createDataFrame(
        enumerate([*"aaab", None]), "post_id long, topic string"
    )
    topic_entropy = log(4) - 0.75 * log(3)
    nmi = (topic_entropy - 0.5 * log(2)) / ((topic_entropy + log(2)) / 2)
    agreement = scores.label_agreement(labeled_df, topics_df).first()
    assert tuple(agreement) == pytest.approx((4, 0.75, nmi, 0))


def test_delta_includes_unchanged_posts_when_user_crosses_threshold(spark):
    usernames = ["ann", "ann", "bob", "cyd", "cyd"]
    posts_df = make_posts_df(
        spark, [(n, username, "old") for n, username in enumerate(usernames)]
    )
    events = [
        (1, "delete", 0),
        (2, "insert", 9, "bob", "new"),
        (3, "update", 3, "cyd", "new"),
    ]
    delta = changes.sample_delta(
        posts_df, make_changes_df(spark, events), min_captions=2
    )
    assert sorted(changes.sample_actions(delta).collect()) == [
        (0, "remove", "ann", "old"),
        (1, "remove", "ann", "old"),
        (2, "add", "bob", "old"),
        (3, "change", "cyd", "new"),
        (9, "add", "bob", "new"),
    ]


def test_keywords_are_common_inside_cluster_and_rare_outside(spark):
    rows = [(0, "sky sea"), (0, "sky sky"), (1, "sky cat"), (1, "cat")]
    keywords_df = profiles.cluster_keywords(
        spark.createDataFrame(rows, ["cluster", "desc_image"]), 1
    )
    assert sorted(keywords_df.collect()) == [
        (0, 1, "sea", 1, 0.5),
        (1, 1, "cat", 2, 1.0),
    ]


def test_transitions_are_partitioned_by_user_and_ordered_by_time(spark, as_if_large):
    rows = [(4, "ann", 1, 0), (1, "ann", 2, 0), (2, "ann", 2, 1), (3, "ann", 3, 1)]
    rows += [(5, "ann", None, 0), (6, "bob", 4, 0)]
    labeled_df = spark.createDataFrame(
        rows, "id long, username string, created_at long, cluster int"
    )
    assert sorted(relations.cluster_transitions(labeled_df).collect()) == [
        (0, 0, 1, 1, 0.5, 1.5),
        (0, 1, 1, 1, 0.5, 0.75),
        (1, 1, 1, 1, 1.0, 1.5),
    ]


def test_search_sums_duplicate_term_weights_and_pushes_down_filter(
    spark, store, capsys
):
    build_index(store, make_captions_df(spark, ["sky sky cat", "cat", "42"]))
    keywords = [(7, "Sky", 1.0), (7, "sky!", 0.5), (8, "absent", 1.0)]
    matches_df = search_index(
        store, spark.createDataFrame(keywords, ["search_no", "term", "weight"])
    )
    bm25_score = 1.5 * log(2) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    assert matches_df.collect() == [(7, 1, 0, pytest.approx(bm25_score))]
    matches_df.explain("formatted")
    assert "In(word, [absent,sky])" in capsys.readouterr().out


def test_main_cluster_tie_is_broken_by_lowest_cluster_id(spark):
    rows = [("ann", 2), ("ann", 1), ("bob", 0), ("bob", 3), ("bob", 3), ("bob", 3)]
    mix_df = audience.user_cluster_mix(
        spark.createDataFrame(rows, ["username", "cluster"])
    )
    assert sorted(mix_df.collect()) == [
        ("ann", 1, 1, 0.5, True),
        ("ann", 2, 1, 0.5, False),
        ("bob", 0, 1, 0.25, False),
        ("bob", 3, 3, 0.75, True),
    ]


def test_month_without_posts_has_zero_counts_and_null_share(spark):
    rows = [
        (0, "ann", make_timestamp(0)),
        (0, "ann", make_timestamp(30.9)),
        (1, "bob", make_timestamp(60)),
        (1, "bob", None),
    ]
    labeled_df = make_posts_df(spark, rows, "id username created_at").withColumnRenamed(
        "id", "cluster"
    )
    assert sorted(audience.cluster_trend(labeled_df, TWO_CENTERS).collect()) == [
        (date(2024, 1, 1), 0, 2, 1, 1.0, None),
        (date(2024, 1, 1), 1, 0, 0, 0.0, None),
        (date(2024, 2, 1), 0, 0, 0, None, -2),
        (date(2024, 2, 1), 1, 0, 0, None, 0),
        (date(2024, 3, 1), 0, 0, 0, 0.0, 0),
        (date(2024, 3, 1), 1, 1, 1, 1.0, 1),
    ]


def test_drift_includes_cluster_with_only_new_posts(spark):
    old_df, new_df = (
        spark.createDataFrame(rows, "cluster int, sq_distance double")
        for rows in ([(0, 1.0), (0, 3.0)], [(0, 5.0), (1, 1.0), (1, 2.0), (1, 6.0)])
    )
    assert sorted(audience.cluster_drift(old_df, new_df, TWO_CENTERS).collect()) == [
        (0, 2, 1, 1.0, 0.25, 2.0, 5.0),
        (1, 0, 3, 0.0, 0.75, None, 3.0),
    ]


def test_threshold_sweep_counts_words_from_any_qualifying_user(spark):
    posts_df = make_posts_df(
        spark, [(1, "ann", "sky cat"), (2, "ann", " "), (3, "bob", "sky dog")]
    )
    assert coverage.threshold_sweep(posts_df, [1, 2, 3]).collect() == [
        (1, 2, 2, 3),
        (2, 1, 1, 2),
        (3, 0, 0, 0),
    ]


def test_funnel_assigns_first_matching_reason_to_each_post(spark):
    rows = [(None, "sky"), (None, None), ("bob", "sky"), ("bob", None)]
    rows += [("ann", caption) for caption in (None, " ", "sky,", "sky", "Sky sea")]
    posts_df = make_posts_df(spark, rows, "username desc_image")
    assert coverage.sample_funnel(posts_df, min_captions=2).collect() == [
        ("no_username", 2, 0),
        ("inactive_user", 2, 1),
        ("null_caption", 1, 1),
        ("blank_caption", 1, 1),
        ("zero_vector", 1, 1),
        ("usable", 2, 1),
    ]


def test_cleaning_recovers_punctuated_tokens_but_not_numbers(spark):
    sample_df = make_captions_df(spark, ["Sky, sky, sea", "sky, 42"])
    assert sorted(
        coverage.ignored_tokens(sample_df, Vocabulary.of_sample(sample_df)).collect()
    ) == [
        ("42", 1, 1, "", False),
        ("sky,", 3, 2, "sky", True),
    ]


def test_find_unknown_words_deduplicates_posts(spark):
    rows = [
        *[(1, "ann", "sky cat cat", make_timestamp(5))] * 2,
        (2, None, "Cat!", make_timestamp(3)),
    ]
    new_posts_df = make_posts_df(spark, rows, "id username desc_image created_at")
    unknown_df = words.find_unknown_words(
        new_posts_df, words.count_words(make_captions_df(spark, ["sky"]))
    )
    assert unknown_df.toArrow().to_pylist() == [
        {"word": "cat", "occurrences": 3, "users": 1, "first_seen": make_timestamp(3)}
    ]


def test_cluster_means_include_posts_without_terms(spark):
    rows = [(0, "sky sky sea"), (0, "42"), (1, "sea")]
    posts_df = spark.createDataFrame(rows, ["cluster", "desc_image"])
    vocabulary = Vocabulary.of_sample(posts_df)
    assert sorted(
        profiles.cluster_means(vocabulary.vectorize(posts_df), vocabulary).collect()
    ) == [
        (0, "sea", 0.5, 2),
        (0, "sky", 1.0, 2),
        (1, "sea", 1.0, 1),
    ]


def test_cluster_word_counts_include_empty_token_between_spaces(spark):
    labeled_df = spark.createDataFrame(
        [(0, "Sky  sky!"), (1, "T-shirt")], ["cluster", "desc_image"]
    )
    counts_df = profiles.cluster_word_counts(labeled_df)
    assert sorted(counts_df.collect()) == [(0, "", 1), (0, "sky", 2), (1, "tshirt", 1)]


def test_exemplar_distance_tie_is_broken_by_caption_frequency(spark):
    rows = [
        (0, 1, "sea", 1.0),
        (0, 3, "sky", 1.0),
        (0, 2, "sky", 1.0),
        (0, 4, "cat", 2.0),
    ]
    labeled_df = spark.createDataFrame(
        rows, ["cluster", "id", "desc_image", "sq_distance"]
    )
    assert sorted(profiles.cluster_exemplars(labeled_df, 2).collect()) == [
        (0, 1, 2, "sky", 2, 1.0),
        (0, 2, 1, "sea", 1, 1.0),
    ]


def test_word_count_delta_uses_only_latest_change_per_post(spark):
    posts_df = make_captions_df(spark, ["sky sea sea", "cat"])
    events = [
        (3, "update", 0, "ann", "sky dog"),
        (2, "delete", 0),
        (1, "update", 0, "ann", "owl"),
    ]
    delta = changes.sample_delta(
        posts_df, make_changes_df(spark, events + events[:1]), min_captions=2
    )
    assert sorted(changes.word_count_delta(delta).collect()) == [
        ("dog", 1),
        ("sea", -2),
    ]
