"""Jobs share scans of the posts table and produce the same results as separate scans."""

from collections import Counter

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.accounts import distinct_accounts
from postlens.operators.centers import Centers
from postlens.operators.sample import build_active_sample
from postlens.operators.vocabulary import Vocabulary
from postlens.plans.clustering import run_clustering
from postlens.plans.mirror import ResultsMirror
from postlens.plans.model import CaptionModel
from postlens.sources.batches import BatchTable
from tests.tables import make_changes_df, make_posts_df

# Synthetic rows with null and duplicate IDs, null usernames, and null, empty and blank captions.
EDGE_CASE_POSTS = [
    (1, "ann", "sky", "en"),
    (1, "ann", "sky", "en"),
    (2, "ann", " ", "de"),
    (3, "ann", None, None),
    (4, "bob", "cat", None),
    (5, "bob", "", None),
    (6, None, "sky", "en"),
    (7, None, "sky", "en"),
    (8, "", "sea", ""),
    (9, "cyd", None, "en"),
    (None, "dan", "dog", "en"),
]


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator each time a row is read."""

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    return df.filter(count_row.asNondeterministic()("id"))


@pytest.fixture
def many_posts(spark, store) -> DataFrame:
    """Write 2,000 posts from four users to the store and read them back."""
    rows = [(n, f"user{n % 4}", "sky sea" if n % 2 else "cat") for n in range(2_000)]
    store.overwrite("posts", make_posts_df(spark, rows))
    return store.read("posts")


@pytest.fixture
def mirror(spark, tmp_path) -> ResultsMirror:
    vocabulary = Vocabulary(spark.sql("SELECT 'sky' AS term"))
    model = CaptionModel(vocabulary, Centers.numbered([[0], [1]]))
    return ResultsMirror(spark, f"{tmp_path}/mirror", model, min_captions=2)


def assert_accounts_match_posts(store, posts: DataFrame, min_captions: int) -> None:
    sources = {
        "accounts": posts,
        "sample_accounts": build_active_sample(posts, min_captions),
    }
    for table, source in sources.items():
        stored = store.read(table)
        expected = distinct_accounts(source)
        assert stored.dtypes == expected.dtypes
        assert Counter(stored.collect()) == Counter(expected.collect())


def test_clustering_scans_posts_twice(spark, store, many_posts):
    rows_read = spark.sparkContext.accumulator(0)
    run_clustering(store, with_read_counter(many_posts, rows_read), k=2)
    assert rows_read.value == 2 * 2_000


def test_clustering_preserves_accounts_of_edge_case_posts(spark, store):
    posts = make_posts_df(spark, EDGE_CASE_POSTS, "id username desc_image lang")
    posts = posts.withColumn("home.town", F.nullif(F.col("id") % 2, F.lit(0)))
    run_clustering(store, posts, k=2, min_captions=2)
    assert_accounts_match_posts(store, posts, 2)


def test_merge_scans_stored_posts_twice_and_publish_does_not_rescan(
    spark, store, mirror, many_posts, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    read_batches = BatchTable.read_batches

    def read_batches_with_counter(table, batches):
        df = read_batches(table, batches)
        return with_read_counter(df, rows_read) if "change_id" in df.columns else df

    monkeypatch.setattr(BatchTable, "read_batches", read_batches_with_counter)
    mirror.load(many_posts)
    mirror.merge(
        make_changes_df(spark, [(n, "update", n, "ann", "sky") for n in (1, 2)])
    )
    rows_read_after_merge = rows_read.value
    mirror.publish(store)
    assert rows_read.value == rows_read_after_merge == 2 * 2_000


def test_mirror_preserves_accounts_of_edge_case_posts_on_change_log_replay(
    spark, store, mirror, tmp_path
):
    mirror.load(make_posts_df(spark, EDGE_CASE_POSTS, "id username desc_image lang"))
    # Remove the commit marker so the mirror has no stored account counts to start from.
    (tmp_path / "mirror/accounts/batch=0/_SUCCESS").unlink()
    changes = [
        (1, "update", 1, "cyd", "sky"),
        (2, "delete", 4),
        (3, "insert", None, "eve", "sea"),
    ]
    changes += [
        (4, "insert", 10, "cyd", "cat"),
        (5, "update", 6, None, None),
        (6, "delete", 99),
    ]
    for _ in range(2):
        mirror.merge(make_changes_df(spark, changes * 2))
    mirror.publish(store)
    assert_accounts_match_posts(store, mirror.posts(), 2)
    assert sorted(row.id for row in store.read("sample_posts").collect()) == [1, 10]
    assert dict(mirror.word_counts().collect()) == {"sky": 1, "cat": 1}
