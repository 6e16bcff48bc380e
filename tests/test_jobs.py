"""Tests for the clustering and k-search jobs and their CLI commands."""

import logging
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens import cli
from postlens.operators import lloyd
from postlens.plans import search
from postlens.plans.clustering import (
    Corpus,
    run_clustering,
    run_standalone,
    read_result_totals,
)
from postlens.plans.search import KSearch, run_choose_k, run_sweep
from postlens.queries import accounts, jobs, words
from postlens.queries.inputs import read
from postlens.schema import PER_POST_COLUMNS, POST_COLUMNS
from tests import brute_force
from tests.brute_force import Sample, assert_good_clustering
from tests.comparison import assert_matches_sql
from tests.tables import make_captions_df


def list_written_tables(output_dir) -> set[str]:
    return {path.stem for path in output_dir.glob("*.parquet")}


def test_main_job_writes_five_consistent_tables(spark, data_dir, store, tmp_path):
    cli.main([data_dir, "--destination", str(tmp_path)])

    assert len(list_written_tables(tmp_path)) == 5
    assert spark.table("posts").count() == len(brute_force.rows(data_dir))
    assert_matches_sql(store.read("accounts"), data_dir, accounts.ACCOUNTS_SQL)
    assert_matches_sql(
        store.read("sample_accounts"), data_dir, accounts.SAMPLE_ACCOUNTS_SQL
    )
    assert_matches_sql(
        store.read("word_counts").drop("id"), data_dir, words.WORD_COUNTS_SQL
    )
    expected_sql = f"SELECT * EXCLUDE (image_count) FROM ({accounts.ACTIVE_SAMPLE_SQL})"
    assert_matches_sql(
        store.read("sample_posts").drop("cluster"), data_dir, expected_sql
    )

    sample = Sample(data_dir)
    labeled = store.read("sample_posts").collect()
    assert_good_clustering(sample.vectors, sample.column(labeled, "cluster"))
    expected_counts = Counter(
        (post.cluster, token)
        for post in labeled
        for token in brute_force.clean(post.desc_image).split(" ")
    )
    profiles = store.read("cluster_words").collect()
    assert {
        (p.cluster, w): n for p in profiles for w, n in zip(p.words, p.counts)
    } == expected_counts


def test_rerun_overwrites_outputs_and_recovers_known_clusters(spark, store, tmp_path):
    captions = [
        f"{['sky', 'food', 'cat'][n % 3]} " * 20 + "abcde"[n % 5] for n in range(60)
    ]
    store.overwrite(
        "posts",
        make_captions_df(spark, captions).withColumn("home.town", F.lit("Oslo")),
    )
    run_clustering(store, make_captions_df(spark, ["stale", "rows"] * 20), k=2)
    run_clustering(store, "posts", k=3)

    labeled = store.read("sample_posts")
    assert labeled.columns == [*POST_COLUMNS, "home.town", "cluster"]
    contingency_counts = Counter((row.id % 3, row.cluster) for row in labeled.collect())
    assert list(contingency_counts.values()) == [20] * 3
    assert store.read("sample_accounts").collect() == [
        (60, "ann", None, None, None, "Oslo")
    ]
    assert dict(read_result_totals(store).collect()) == {
        "accounts": 1,
        "sample_accounts": 1,
        "word_counts": 8,
        "sample_posts": 60,
        "cluster_words": 60 * 21,
    }
    assert {row.words[0] for row in store.read("cluster_words").collect()} == {
        "sky",
        "food",
        "cat",
    }


@pytest.mark.parametrize("column", ["username", *PER_POST_COLUMNS])
def test_missing_column_error_includes_column_name(spark, store, column):
    with pytest.raises(ValueError, match=column):
        run_clustering(store, make_captions_df(spark, ["sky"] * 25).drop(column))


def test_rejects_input_with_reserved_column(spark, store):
    with pytest.raises(ValueError, match="cluster"):
        run_clustering(
            store, make_captions_df(spark, ["sky"] * 25).withColumn("cluster", F.lit(1))
        )


@pytest.mark.parametrize(
    ("captions", "k", "message"),
    [
        (["sky"] * 25, 1, "at least 2"),
        (["sky"] * 24, 8, "empty"),
        (["42"] * 25, 8, "no words"),
    ],
)
def test_failed_fit_writes_no_tables(spark, store, tmp_path, captions, k, message):
    with pytest.raises(ValueError, match=message):
        run_clustering(store, make_captions_df(spark, captions), k=k)
    assert not list_written_tables(tmp_path)


def test_report_metrics_match_reported_centers(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "postlens")
    sample = Sample(data_dir)
    report = jobs.cluster_report(spark, data_dir).collect()
    _, centers = sample.centers(report)
    labels = brute_force.nearest(sample.vectors, centers)

    ((k, wssse, silhouette),) = {row[3:] for row in report}
    assert k == len(centers) == 8
    assert wssse == pytest.approx(
        brute_force.squared_distances(sample.vectors, centers).min(axis=1).sum()
    )
    assert silhouette == pytest.approx(brute_force.silhouette(sample.vectors, labels))
    assert "center 7" in caplog.text and str(silhouette) in caplog.text


def test_all_zero_vectors_yield_single_cluster_with_null_silhouette(spark):
    clustering = Corpus(make_captions_df(spark, ["sky,"] * 25)).cluster()
    assert clustering.report().collect() == [(0, None, 0.0, 8, 0.0, None)]
    assert clustering.model.heaviest_terms() == {0: []}


def test_center_summary_lists_top_terms_by_weight(spark):
    model = (
        Corpus(make_captions_df(spark, ["sky sky sky sea sea cat"] * 25))
        .cluster()
        .model
    )
    assert model.heaviest_terms(limit=2) == {0: [("sky", 3.0), ("sea", 2.0)]}


def test_standalone_job_retains_tokens_column(spark, odd_dir):
    sample = Sample(odd_dir)
    labeled = jobs.standalone_clustering(spark, odd_dir)
    rows = labeled.collect()
    assert labeled.columns == [*POST_COLUMNS, "tokens", "cluster"]
    assert all(row.tokens == brute_force.tokens(row.desc_image) for row in rows)
    assert_good_clustering(sample.vectors, sample.column(rows, "cluster"))


def test_standalone_job_requires_two_columns_and_writes_two_tables(
    spark, store, tmp_path, caplog
):
    store.overwrite(
        "posts",
        make_captions_df(spark, ["a", "b b"] * 15).select("username", "desc_image"),
    )
    cli.standalone_main([str(tmp_path)])
    assert list_written_tables(tmp_path) == {"posts", "word_counts", "sample_posts"}
    assert store.read("word_counts").columns == ["value", "word_count"]
    assert dict(store.read("word_counts").collect()) == {"a": 15, "b": 30}
    assert "squared error 0.0, silhouette 1.0" in caplog.text
    with pytest.raises(ValueError, match="desc_image"):
        run_standalone(store, store.read("posts").drop("desc_image"))


def test_sweep_scores_are_close_to_reference_medians(spark, small_dir, store, tmp_path):
    scores = run_sweep(store, read(spark, small_dir)).collect()
    assert [row.k for row in scores] == list(range(2, 21))
    assert list_written_tables(tmp_path) == {
        "accounts",
        "sample_accounts",
        "word_counts",
        "wsse",
        "evaluator",
    }
    assert store.read("wsse").dtypes == [("cluster", "int"), ("value", "double")]
    assert dict(store.read("wsse").collect()) == {row.k: row.wssse for row in scores}
    assert dict(store.read("evaluator").collect()) == {
        row.k: row.silhouette for row in scores
    }

    points = Sample(small_dir).vectors
    runs_by_k = [brute_force.kmeans_runs(points, k) for k in range(2, 21)]
    median_errors, median_silhouettes = (
        [np.median([metric(points, labels) for labels in runs]) for runs in runs_by_k]
        for metric in (brute_force.squared_error, brute_force.silhouette)
    )
    assert [row.wssse for row in scores] == pytest.approx(median_errors, rel=0.3)
    assert sum(row.wssse for row in scores) == pytest.approx(
        sum(median_errors), rel=0.1
    )
    assert (
        abs(
            np.median([row.silhouette for row in scores])
            - np.median(median_silhouettes)
        )
        <= 0.15
    )


def test_sweep_scores_match_main_job(spark, small_dir):
    sample = Sample(small_dir)
    rows = jobs.sweep_then_cluster(spark, small_dir).collect()
    ((wssse, silhouette, *sweep_scores),) = {row[4:] for row in rows}
    assert sweep_scores == pytest.approx([wssse, silhouette], rel=1e-12)
    labels = brute_force.nearest(sample.vectors, sample.centers(rows)[1])
    assert {row.cluster: row.posts for row in rows} == Counter(labels)


def test_search_scores_match_fitted_centers(spark, odd_dir):
    sample = Sample(odd_dir)
    corpus = Corpus(read(spark, odd_dir))
    for k, fitted_centers, scores in search.fit_each_k(corpus, [2, 9, 20], seed=1):
        _, centers = sample.centers(
            fitted_centers.to_table(corpus.vocabulary).collect()
        )
        labels = brute_force.nearest(sample.vectors, centers)
        expected_wssse = (
            brute_force.squared_distances(sample.vectors, centers).min(axis=1).sum()
        )
        assert len(centers) == k
        assert scores.wssse == pytest.approx(expected_wssse)
        assert scores.silhouette == pytest.approx(
            brute_force.silhouette(sample.vectors, labels)
        )


def test_sweep_over_two_distinct_vectors_scores_perfectly_for_every_k(
    spark, store, tmp_path
):
    store.overwrite("posts", make_captions_df(spark, ["sky", "\t", None, "  "] * 9))
    assert jobs.sweep_k(spark, str(tmp_path)).collect() == [
        (k, 0.0, 1.0) for k in range(2, 21)
    ]


def test_empty_k_range_writes_empty_score_tables(spark, odd_dir, store, tmp_path):
    cli.main(
        [
            odd_dir,
            "--destination",
            str(tmp_path),
            "--mode",
            "sweep",
            "--range",
            "5",
            "4",
        ]
    )
    assert store.read("wsse").isEmpty() and store.read("evaluator").isEmpty()


def test_choose_k_returns_labels_and_matching_silhouette(spark, odd_dir):
    sample = Sample(odd_dir)
    rows = jobs.choose_k(spark, odd_dir).collect()
    labels = sample.column(rows, "cluster")
    ((k, silhouette),) = {(row.k, row.silhouette) for row in rows}
    assert silhouette == pytest.approx(brute_force.silhouette(sample.vectors, labels))
    assert silhouette >= brute_force.median_silhouette(sample.vectors, 8) - 0.05
    assert_good_clustering(sample.vectors, labels, k)


def test_interrupted_search_checkpoints_every_converged_k(
    spark, odd_dir, tmp_path, monkeypatch
):
    corpus = Corpus(read(spark, odd_dir))
    ks = range(2, 21)
    unconverged_ks = []
    original_cluster_totals = lloyd.cluster_totals

    def interrupt_after_half_converge(points, center_sets):
        unconverged_ks[:] = [len(centers.clusters) for centers in center_sets]
        if len(unconverged_ks) < len(ks) / 2:
            raise InterruptedError
        return original_cluster_totals(points, center_sets)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lloyd, "cluster_totals", interrupt_after_half_converge)
        KSearch(corpus, str(tmp_path)).advance(ks)
    assert KSearch(corpus, str(tmp_path)).advance(ks) == unconverged_ks


def test_resumed_search_fits_only_missing_k_values(
    spark, odd_dir, tmp_path, monkeypatch
):
    posts = read(spark, odd_dir)
    corpus = Corpus(posts)
    assert KSearch(corpus, str(tmp_path)).advance([2]) == [2]
    assert KSearch(Corpus(posts), str(tmp_path)).advance([2, 3]) == [3]
    assert KSearch(Corpus(posts.filter("username <> 'ann'")), str(tmp_path)).advance(
        [2]
    ) == [2]

    best_fit = max(
        search.fit_each_k(corpus, [2, 3], seed=42), key=lambda fit: fit[2].silhouette
    )
    monkeypatch.delattr(search, "converge")
    k, centers, _ = KSearch(corpus, str(tmp_path)).best([2, 3])
    assert k == best_fit[0]
    assert np.array_equal(centers.weights, best_fit[1].weights)


def test_choose_k_raises_when_all_captions_are_identical(spark, store, tmp_path):
    with pytest.raises(ValueError, match="no k"):
        run_choose_k(
            store,
            str(tmp_path / "progress"),
            make_captions_df(spark, ["sky"] * 25),
            2,
            3,
        )


def test_saved_model_labels_existing_and_new_posts_consistently(spark, data_dir):
    sample = Sample(data_dir)
    rows = jobs.label_new_posts(spark, data_dir).collect()
    old_labels = sample.column([row for row in rows if row.origin == "old"], "cluster")
    assert_good_clustering(sample.vectors, old_labels)

    new_posts = brute_force.filter_captioned_posts(
        brute_force.rows(data_dir, "new_posts")
    )
    new_labels = {row.id: row.cluster for row in rows if row.origin == "new"}
    assert len(rows) == len(old_labels) + len(new_posts)
    centers = brute_force.means(sample.vectors, old_labels)
    sq_distances = brute_force.squared_distances(sample.vectorize(new_posts), centers)
    actual_wssse = sum(
        row[new_labels[post["id"]]] for row, post in zip(sq_distances, new_posts)
    )
    assert actual_wssse == pytest.approx(sq_distances.min(axis=1).sum(), rel=0.01)


def test_cli_saves_model_and_uses_it_to_label_posts(spark, odd_dir, store, tmp_path):
    common_args = [odd_dir, "--destination", str(tmp_path)]
    cli.main([*common_args, "--k", "3", "--save-model"])
    cli.main([*common_args, "--mode", "label"])
    training_assignments = set(
        store.read("sample_posts").select("id", "cluster").collect()
    )
    assert training_assignments < set(
        store.read("labeled_posts").select("id", "cluster").collect()
    )
    assert {cluster for _, cluster in training_assignments} == {0, 1, 2}


def test_cli_writes_untruncated_centers_and_word_rows(spark, store, tmp_path, caplog):
    letters = "abcdefghijklmno"
    store.overwrite(
        "posts", make_captions_df(spark, [" ".join(letters), "sky sky"] * 15)
    )
    cli.main([str(tmp_path), "--k", "2", "--verbose", "--report", "--word-rows"])
    weights = {row.term: row.weight for row in store.read("cluster_report").collect()}
    assert weights == {**dict.fromkeys(letters, 1.0), "sky": 2.0}
    assert all(f"'{letter}' 1" in caplog.text for letter in letters)
    counts = dict(store.read("cluster_words").select("word", "count").collect())
    assert counts == {**dict.fromkeys(letters, 15), "sky": 30}
