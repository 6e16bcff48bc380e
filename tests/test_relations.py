"""PCA maps, cluster hierarchies, word communities, and stable cluster IDs across rebuilds."""

from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from postlens import cli
from postlens.operators.communities import detect_word_communities
from postlens.operators.projection import with_map_position
from postlens.operators.relations import max_weight_matching
from postlens.operators.vocabulary import Vocabulary
from postlens.plans.rebuild import merge_post_sources
from postlens.queries import changes, clusters, words
from tests import brute_force
from tests.brute_force import Sample, squared_error
from tests.tables import make_captions_df, make_changes_df, make_posts_df


def keyword_labels(sample: Sample, data_dir: str) -> np.ndarray:
    cluster_ids, centers = sample.centers(
        brute_force.rows(data_dir, "start_centers"), "cluster_no"
    )
    return np.array(cluster_ids)[brute_force.nearest(sample.vectors, centers)]


def test_cluster_map_matches_exact_pca(spark, data_dir):
    sample = Sample(data_dir)
    rows = clusters.cluster_map(spark, data_dir).collect()
    assert np.array_equal(
        sample.column(rows, "cluster"), keyword_labels(sample, data_dir)
    )
    u, singular_values, _ = np.linalg.svd(
        sample.vectors - sample.vectors.mean(axis=0), False
    )
    for axis, exact in zip("xy", (u * singular_values).T):
        actual = sample.column(rows, axis)
        assert actual * np.sign(actual @ exact) == pytest.approx(
            exact, abs=0.05 * exact.std()
        )


@pytest.mark.parametrize(
    ("captions", "distances"),
    [(["a", "a a a"], [1, 1]), (["sky sea"] * 3, [0, 0, 0]), (["42"], [0]), ([], [])],
)
def test_zero_variance_component_projects_to_zero(spark, captions, distances):
    posts = make_captions_df(spark, captions)
    vocabulary = Vocabulary.of_sample(posts)
    rows = with_map_position(vocabulary.vectorize(posts), len(vocabulary)).collect()
    assert [abs(row.x) for row in rows] == pytest.approx(distances)
    assert all(row.y == 0 for row in rows)


def test_each_cluster_tree_merge_minimizes_wssse(spark, data_dir):
    sample = Sample(data_dir)
    labels = keyword_labels(sample, data_dir)
    for row in sorted(clusters.cluster_tree(spark, data_dir).collect()):
        errors = {
            (a, b): squared_error(sample.vectors, np.where(labels == b, a, labels))
            for a, b in combinations(np.unique(labels), 2)
        }
        assert (row.group_a, row.group_b) == min(errors, key=errors.get)
        assert row.wssse == pytest.approx(min(errors.values()))
        assert row.added == pytest.approx(
            row.wssse - squared_error(sample.vectors, labels)
        )
        labels = np.where(labels == row.group_b, row.group_a, labels)
        assert row.posts == (labels == row.group_a).sum()
    assert len(set(labels)) == 1


def test_two_triangles_with_weak_bridge_form_two_communities(spark):
    edges = [
        (*pair, 3) for triangle in ("abc", "xyz") for pair in combinations(triangle, 2)
    ]
    pairs = spark.createDataFrame(
        [*edges, ("c", "x", 2)], "word_a string, word_b string, posts long"
    )
    rows = sorted(detect_word_communities(pairs).collect())
    assert [row[1:3] for row in rows] == [
        (0, 6),
        (0, 6),
        (0, 8),
        (1, 8),
        (1, 6),
        (1, 6),
    ]
    assert rows[0].modularity == pytest.approx(2 * (9 / 20 - 1 / 4))
    assert detect_word_communities(pairs.limit(0)).collect() == []


def test_community_detection_handles_over_two_million_edges(spark):
    nodes = spark.range(2_001).selectExpr("concat('w', id) AS word")
    clique = (
        nodes.toDF("word_a").crossJoin(nodes.toDF("word_b")).filter("word_a < word_b")
    )
    triangle = spark.createDataFrame([*combinations("abc", 2)], clique.schema)
    rows = detect_word_communities(
        clique.union(triangle).selectExpr("*", "2L AS posts")
    ).collect()
    expected = dict.fromkeys("abc", 0) | {f"w{n}": 1 for n in range(2_001)}
    assert (
        len(rows) == len(expected)
        and {row.word: row.community for row in rows} == expected
    )
    edge_fraction = 3 / (2_001_000 + 3)
    assert rows[0].modularity == pytest.approx(2 * edge_fraction * (1 - edge_fraction))


def test_modularity_matches_returned_communities(spark, small_dir):
    edges = words.word_pairs(spark, small_dir).collect()
    rows = words.word_communities(spark, small_dir).collect()
    labels = {row.word: row.community for row in rows}
    total_weight = sum(edge.posts for edge in edges)
    intra_weight = sum(
        edge.posts for edge in edges if labels[edge.word_a] == labels[edge.word_b]
    )
    strengths = np.bincount(
        [row.community for row in rows], [row.strength for row in rows]
    )
    assert strengths.all() and strengths.sum() == 2 * total_weight
    expected = (
        intra_weight / total_weight - ((strengths / (2 * total_weight)) ** 2).sum()
    )
    assert 0.3 < rows[0].modularity == pytest.approx(expected)


@settings(deadline=None)
@given(arrays(np.int64, (5, 5), elements=st.integers(0, 9), fill=st.nothing()))
def test_max_weight_matching_is_optimal(weights):
    columns = max_weight_matching(weights)
    assert sorted(columns) == list(range(5))
    assert weights[range(5), columns].sum() == max(
        weights[range(5), p].sum() for p in permutations(columns)
    )


def test_merge_prioritizes_change_log_then_earlier_sources(spark):
    first = make_posts_df(
        spark, [(1, "ann", "first"), (2, "ann", "first"), (3, "ann", "first")]
    )
    second = make_posts_df(
        spark, [(1, "ann", "second"), (4, "ann", "second"), (4, "ann", "second")]
    )
    change_log = make_changes_df(
        spark, [(9, "insert", 2, "ann", "back"), (8, "delete", 2), (7, "delete", 3)]
    )
    merged = merge_post_sources([first, second], change_log).select("id", "desc_image")
    assert sorted(merged.collect()) == [(1, "first"), (2, "back"), (4, "second")]


def test_rebuild_maximizes_posts_with_unchanged_cluster_id(spark, small_dir):
    sample = Sample(small_dir)
    rows = changes.rebuild_clusters(spark, small_dir).collect()
    old_labels = sample.column(
        [row for row in rows if row.status != "entered"], "old_cluster"
    )
    assert np.array_equal(old_labels, keyword_labels(sample, small_dir))
    overlap = Counter((row.cluster, row.old_cluster) for row in rows)
    max_overlap = max(
        sum(overlap[pair] for pair in enumerate(p)) for p in permutations(range(8))
    )
    statuses = Counter(row.status for row in rows)
    assert statuses["kept"] == max_overlap and set(statuses) == {
        "kept",
        "moved",
        "entered",
        "left",
    }


def test_cli_rebuild_preserves_stored_cluster_ids(spark, store, tmp_path):
    posts = make_captions_df(spark, ["sky", "cat", "food"] * 10)
    store.overwrite("posts", posts)
    store.overwrite(
        "sample_posts", posts.selectExpr("id", "int((id + 1) % 3) AS cluster")
    )
    cli.main([str(tmp_path), "--mode", "rebuild", "--k", "3"])
    assert {row.status for row in store.read("moves").collect()} == {"kept"}
    profiles = sorted(store.read("cluster_words").collect())
    assert [row.words for row in profiles] == [["food"], ["sky"], ["cat"]]
