"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from postlens.functions.vectors import FEATURES
from postlens.operators import neighbors
from postlens.operators.estimates import (
    activity_quantiles,
    estimate_heavy_hitters,
    vocabulary_growth,
)
from postlens.operators.users import build_user_vectors
from postlens.operators.vocabulary import Vocabulary
from postlens.queries import estimates
from tests import brute_force
from tests.brute_force import Sample
from tests.tables import make_posts_df


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rare = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    common = F.expr(
        "CASE WHEN id % 90 = 0 THEN 'over' WHEN id % 210 = 1 THEN 'under' END"
    )
    word = F.coalesce(common, rare)
    heavy_hitters = dict(
        estimate_heavy_hitters(
            spark.range(90_000).select(word.alias("desc_image")), 100
        ).collect()
    )
    assert heavy_hitters == {"over": pytest.approx(1_000, abs=90_000 / 400)}


def test_top_words_within_error_bounds(spark, data_dir, as_if_large):
    posts = brute_force.filter_captioned_posts(brute_force.rows(data_dir))
    counts = Counter(
        word for post in posts for word in brute_force.words(post["desc_image"])
    )
    approx_counts = dict(estimates.approx_top_words(spark, data_dir).collect())
    total = counts.total()
    assert set(approx_counts) >= {
        word for word, count in counts.items() if count > total / 1000
    }
    for word, estimate in approx_counts.items():
        assert (
            counts[word] >= total / 2000
            and abs(estimate - counts[word]) <= total / 4000
        )


def test_vocabulary_growth_within_error_bounds(spark, data_dir, as_if_large):
    sample = Sample(data_dir)
    dated_posts = [
        (post["created_at"].date().replace(day=1), post["username"], words)
        for post, words in zip(sample.posts, sample.words)
        if post["created_at"]
    ]
    rows = estimates.approx_vocabulary_growth(spark, data_dir).collect()
    assert {row.month: row.posts for row in rows} == Counter(
        month for month, _, _ in dated_posts
    )
    for row in rows:
        exact_counts = (
            len(
                {
                    word
                    for month, _, words in dated_posts
                    if month == row.month
                    for word in words
                }
            ),
            len(
                {
                    word
                    for month, _, words in dated_posts
                    if month <= row.month
                    for word in words
                }
            ),
            len({user for month, user, _ in dated_posts if month <= row.month}),
        )
        assert row[2:] == pytest.approx(exact_counts, rel=0.03)


def test_activity_quantiles_within_rank_error_bounds(spark, data_dir):
    posts = brute_force.rows(data_dir)
    captioned_posts = [post for post in posts if post["desc_image"] is not None]
    captions_per_user = Counter(post["username"] for post in captioned_posts)
    values = {
        "captions_per_user": sorted(
            captions_per_user[u] for u in {p["username"] for p in posts} - {None}
        ),
        "words_per_caption": sorted(
            len(brute_force.words(p["desc_image"])) for p in captioned_posts
        ),
    }
    rows = estimates.approx_activity_quantiles(spark, data_dir).collect()
    assert len(rows) == 12
    for metric, pct, n, estimate in rows:
        ranks = [
            rank for rank, value in enumerate(values[metric], 1) if value == estimate
        ]
        assert n == len(values[metric])
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= 1 + n / 500


def test_estimates_handle_empty_input(spark):
    empty_df = make_posts_df(spark, [])
    assert (
        estimate_heavy_hitters(empty_df).isEmpty()
        and vocabulary_growth(empty_df).isEmpty()
    )
    assert {
        (row.n, row.estimate) for row in activity_quantiles(empty_df).collect()
    } == {(0, None)}
    assert neighbors.find_nearest_users(
        build_user_vectors(empty_df, Vocabulary.of_sample(empty_df))
    ).isEmpty()


@pytest.mark.parametrize(("folder", "tile"), [("medium_dir", 8), ("odd_dir", 1_024)])
def test_similar_users_have_exact_cosine_similarity_and_high_recall(
    spark, request, monkeypatch, folder, tile
):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(neighbors, "BLOCK_USERS", tile)
    monkeypatch.setattr(neighbors, "PANEL_USERS", 40)
    usernames, points = Sample(data_dir).users()
    cosines = points @ points.T
    np.fill_diagonal(cosines, 0)

    hits = 0
    rows = estimates.similar_users(spark, data_dir).collect()
    for row in rows:
        user_cosines = cosines[usernames.index(row.username)]
        assert (
            0 < row.cosine == pytest.approx(user_cosines[usernames.index(row.neighbor)])
        )
        hits += (user_cosines > row.cosine + 1e-9).sum() < 5
    assert len({(row.username, row.neighbor) for row in rows}) == len(rows)
    for username in {row.username for row in rows}:
        ranks, values = zip(
            *sorted((row.rank, row.cosine) for row in rows if row.username == username)
        )
        assert (
            ranks == (1, 2, 3, 4, 5)[: len(ranks)]
            and list(values) == sorted(values)[::-1]
        )
    assert hits >= 0.85 * np.minimum((cosines > 0).sum(axis=1), 5).sum()


def test_users_with_duplicate_vectors_all_get_neighbors(spark):
    captions = ["sky sea"] * 60 + ["sky cat", "lonely"]
    posts = make_posts_df(
        spark, [(n, f"user{n}", caption) for n, caption in enumerate(captions)]
    )
    users = build_user_vectors(posts, Vocabulary.of_sample(posts))
    rows = neighbors.find_nearest_users(users, recall=1.0).collect()
    neighbor_counts = Counter((row.username, round(row.cosine, 9)) for row in rows)
    assert neighbor_counts == {
        **{(f"user{n}", 1.0): 5 for n in range(60)},
        ("user60", 0.5): 5,
    }


@pytest.mark.parametrize(("tile", "recall"), [(1_024, 0.9), (16, 0.9), (16, 1.0)])
def test_neighbor_search_meets_recall_despite_sketch_collisions(
    spark, monkeypatch, tile, recall
):
    monkeypatch.setattr(neighbors, "BLOCK_USERS", tile)
    rng = np.random.default_rng(0)
    points = rng.random((200, 80)) * (rng.random((200, 80)) < 0.2)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    # All terms collide in the same sketch dimension.
    term_indices = np.arange(80) * neighbors.SKETCH_DIMENSIONS
    users = spark.createDataFrame(
        [
            (
                str(n),
                Vectors.sparse(
                    term_indices[-1] + 1, term_indices[point > 0], point[point > 0]
                ),
            )
            for n, point in enumerate(points)
        ],
        ["username", FEATURES],
    )
    cosines = points @ points.T
    np.fill_diagonal(cosines, 0)

    hits = 0
    for row in neighbors.find_nearest_users(users, recall=recall).collect():
        user_cosines = cosines[int(row.username)]
        assert row.cosine == pytest.approx(user_cosines[int(row.neighbor)])
        hits += (user_cosines > row.cosine + 1e-9).sum() < 5
    assert hits >= recall * 5 * len(points)


def test_comparisons_per_user_stay_constant_as_user_count_grows(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_USERS", 128)
    # Each group of 20 users shares its own set of about 12 terms.
    terms = "transform(sequence(1, 12), n -> pmod(hash(id DIV 20, n), 5000))"
    indices = f"array_sort(array_distinct({terms}))"
    values = (
        "transform(indices, term -> (1 + pmod(hash(id, term), 100) / 1000) / sqrt(13))"
    )
    comparison_counts = set()
    for num_users in (600, 6_000):
        users = spark.range(num_users).selectExpr(
            "string(id) AS username", f"{indices} AS indices", f"{values} AS values"
        )
        candidates, num_comparisons = neighbors.find_candidate_neighbors(
            users, limit=5, recall=0.9
        )
        assert (
            candidates.filter("int(username) DIV 20 = int(neighbor) DIV 20").count()
            > 0.9 * 19 * num_users
        )
        comparison_counts.add(num_comparisons)
    assert len(comparison_counts) == 1
