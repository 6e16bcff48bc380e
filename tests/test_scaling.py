"""Query plans and operators that keep large, skewed tables from overloading a task."""

import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.sparse import sum_stripes, merge_stripes, encode_stripes
from postlens.operators import joins, partitioning, profiles, topics, vocabulary
from postlens.operators.centers import Centers
from postlens.operators.lloyd import refine_centers
from postlens.operators.ordering import (
    with_range_slices,
    top_per_group,
    value_positions,
)
from postlens.operators.pairs import frequent_word_pairs
from postlens.operators.points import aggregate_points
from postlens.operators.projection import principal_axes
from postlens.operators.sample import build_active_sample
from postlens.operators.scores import score
from postlens.operators.words import count_words, explode_words
from postlens.plans.index import build_index, search_index
from postlens.plans.mirror import run_refresh
from postlens.plans.model import CaptionModel
from postlens.plans.rebuild import run_rebuild
from postlens.queries import clusters, features
from postlens.queries.inputs import read
from postlens.session import configured
from postlens.streaming.feed import read_feed
from postlens.streaming.users import ActiveUsers
from postlens.workspace import ship_package
from tests.tables import make_captions_df, make_changes_df, make_posts_df


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 9,000 rows, a third of them with key 0; no other key has more than 20 rows."""
    return spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 450) AS key")


@pytest.mark.parametrize(
    ("setting", "size"), [("1024b", 1024), ("2GB", 2 << 30), ("-1", -1)]
)
def test_broadcast_limit_follows_session_config(spark, as_if_large, setting, size):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert joins.broadcast_limit(spark) == size


def test_fits_broadcast_accounts_for_row_size(spark):
    assert joins.fits_broadcast(spark.range(20).selectExpr("repeat('x', 1000) AS text"))
    assert not joins.fits_broadcast(
        spark.range(20).selectExpr("repeat('x', 1000000) AS text")
    )


def test_hot_key_is_not_shuffled_to_one_partition(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 100)
    lookup = spark.range(400).selectExpr("id AS key", "-id AS detail")
    joined = joins.join_lookup(skewed.repartition(8, "id"), lookup, "key")
    assert sorted(joined.collect()) == [
        (i, key, -key) for i, key in skewed.collect() if key < 400
    ]
    partition_sizes = joined.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 1_500


def test_range_slices_split_hot_key(skewed, as_if_large):
    sliced = with_range_slices(skewed, ["key", "id"])
    assert (
        max(row["count"] for row in sliced.groupBy("slice").count().collect()) < 2_000
    )
    slice_ids = [row.slice for row in sliced.orderBy("key", "id").collect()]
    assert slice_ids == sorted(slice_ids)


def test_value_positions_are_contiguous_across_slices(skewed, as_if_large):
    df = skewed.selectExpr("nullif(least(key, 1), 1) AS kind", "id DIV 6 AS value")
    for kind, value, first, last, size in value_positions(
        df, ["kind"], "value"
    ).collect():
        copies = 2 if kind == 0 else 4
        assert (first, last, size) == (
            value * copies + 1,
            (value + 1) * copies,
            1_500 * copies,
        )


def test_top_per_group_applies_limit_before_shuffle(skewed, plan):
    assert "row_number(), 5, Partial" in plan(top_per_group(skewed, ["key"], ["id"], 5))


def test_cluster_words_returns_one_sorted_row_per_cluster_across_partitions(
    spark, as_if_large
):
    rows = [(0, " ".join(ascii_lowercase)), (0, "z z"), (1, "b a b")]
    labeled = spark.createDataFrame(rows, ["cluster", "desc_image"])
    assert sorted(profiles.cluster_words(labeled).collect()) == [
        (0, ["z", *ascii_lowercase[:-1]], [3] + [1] * 25),
        (1, ["b", "a"], [2, 1]),
    ]


def test_non_broadcast_lookup_scans_fact_table_once(
    spark, small_dir, as_if_large, plan
):
    query_plan = plan(build_active_sample(read(spark, small_dir)))
    assert query_plan.count("posts.parquet") == 1 and "SortMergeJoin" in query_plan


def test_ties_at_vocabulary_cutoff_are_broken_by_term(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_SORTED_TERMS", 0)
    terms = spark.range(500).selectExpr(
        "format_string('%03d', id) term", "id DIV 495 frequency"
    )
    top_terms = [
        int(row.term) for row in vocabulary.get_top_terms(terms, 105).collect()
    ]
    assert top_terms == [*range(495, 500), *range(100)]


def test_oversized_vocabulary_is_rejected_before_full_collect(spark, monkeypatch):
    terms = spark.range(10_000).selectExpr("string(id) AS term")
    collected = []
    to_arrow = type(terms).toArrow
    monkeypatch.setattr(vocabulary, "MAX_VOCABULARY_BYTES", 500)
    monkeypatch.setattr(
        type(terms),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    with pytest.raises(ValueError, match="500 bytes"):
        vocabulary.Vocabulary(terms)
    assert len(collected[0]) < 100


def test_chunking_long_captions_preserves_all_word_pairs(spark):
    terms = [first + second for first in "abcd" for second in ascii_lowercase]
    documents = [terms, terms[:64], terms[:64], terms[31:], terms[::3], ["alone"], []]
    counts = Counter(pair for words in documents for pair in combinations(words, 2))
    pairs = frequent_word_pairs(
        make_captions_df(spark, [" ".join(words) for words in documents])
    ).collect()
    assert {row[:2]: row.posts for row in pairs} == {
        p: n for p, n in counts.items() if n >= 2
    }


def test_repartition_if_small_skips_tiny_and_large_tables(spark):
    df = spark.range(10)
    assert partitioning.repartition_if_small(df, 10) is df
    assert partitioning.repartition_if_small(df, 10**11) is df


def test_count_words_prunes_columns_and_pushes_down_filter(spark, small_dir, plan):
    query_plan = plan(count_words(build_active_sample(read(spark, small_dir))))
    assert "ReadSchema: struct<username:string,desc_image:string>" in query_plan
    assert "IsNotNull(desc_image)" in query_plan


@pytest.mark.parametrize("query", [features.term_vectors, clusters.nearest_center])
def test_vectors_and_keyword_labels_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan, query
):
    query_plan = plan(query(spark, small_dir))
    assert "hashpartitioning" not in query_plan and "Python" not in query_plan


@pytest.fixture
def collected(spark, monkeypatch) -> list:
    """Record the Arrow tables collected to the driver during a test."""
    ship_package(spark)
    tables, df_class = [], type(spark.range(0))
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: tables.append(to_arrow(df)) or tables[-1]
    )
    return tables


def test_aggregate_points_merges_large_partial_sums_before_collect(spark, collected):
    def accumulate(acc, model, batches):
        acc += model * sum(map(len, batches))

    weights = np.random.default_rng(1).random(8 * 262_144)
    total = aggregate_points(
        spark.range(4, numPartitions=4), weights.size, accumulate, weights
    )
    assert np.array_equal(total, weights + weights + weights + weights)
    assert collected[0].nbytes < 2 * weights.nbytes


def test_topic_fit_collects_each_weight_once_per_pass(spark, as_if_large, collected):
    posts = make_captions_df(spark, [f"sky {letter}" for letter in ascii_lowercase])
    topics.TopicMixtures.fit(posts, passes=1)
    assert set(Counter(collected[-1]["stripe"].to_pylist()).values()) == {1}


def test_stripe_encoding_is_lossless_and_compresses_counts():
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.3, 100_003).astype(float)
    assert encode_stripes(counts).nbytes < 2 * np.count_nonzero(counts)
    extremes = np.append(np.zeros(40_000), [5e-324, -1e300, np.inf])
    for values in (
        counts,
        counts * rng.normal(size=len(counts)),
        extremes,
        np.zeros(5),
    ):
        merged = merge_stripes([encode_stripes(values), encode_stripes(values)])
        assert np.array_equal(sum_stripes(merged, len(values)), 2 * values)


@pytest.fixture
def wide_points(spark) -> DataFrame:
    """Return 2,000 sparse points that together cover 20,000 dimensions."""
    indices = "sequence(int(id) * 10, int(id) * 10 + 9) AS indices"
    return spark.range(2_000).selectExpr(
        indices, "array_repeat(1D, 10) AS values", "1L AS copies"
    )


def test_scoring_collects_under_one_byte_per_weight(wide_points, collected):
    (result,) = score(wide_points, [Centers.numbered([np.zeros(20_000)])])
    assert result.wssse == 20_000 and collected[0].nbytes < 20_000


def test_refine_centers_collects_under_one_byte_per_weight(wide_points, collected):
    (fit,) = refine_centers(wide_points, [Centers.numbered([np.zeros(20_000)])])
    assert np.array_equal(fit.centers.weights, np.full((1, 20_000), 1 / 2_000))
    assert max(table.nbytes for table in collected) < 20_000


@pytest.fixture
def uneven_points(wide_points) -> DataFrame:
    """Return `wide_points` in one partition, with counts too varied to compress well."""
    counts_expr = "transform(indices, n -> double(1 + pmod(hash(n), 1000)))"
    return wide_points.withColumn("values", F.expr(counts_expr)).coalesce(1)


def test_scoring_converged_fit_does_not_collect_sums_again(uneven_points, collected):
    (fit,) = refine_centers(uneven_points, [Centers.numbered([np.zeros(20_000)])])
    collected.clear()
    result = score(uneven_points, [fit.centers])
    assert result == score(uneven_points, [Centers.numbered(fit.centers.weights)])
    assert collected[0].nbytes < 200 and collected[1].nbytes > 20_000


def test_refine_centers_collects_only_deltas_and_matches_full_recompute(
    uneven_points, collected, monkeypatch
):
    monkeypatch.setattr("postlens.operators.points.MAX_COLLECTED_CELLS", 0)
    points = uneven_points.repartition(3)
    centers = Centers.numbered([np.zeros(20_000), np.arange(20_000) < 10_000])
    (fit,) = refine_centers(points, [centers], max_iterations=2)
    first_pass_bytes, second_pass_bytes = (table.nbytes for table in collected)
    assert second_pass_bytes < first_pass_bytes / 10
    for _ in range(2):
        centers = Centers.numbered(
            refine_centers(points, [centers], max_iterations=1)[0].centers.weights
        )
    assert np.array_equal(fit.centers.weights, centers.weights)


def test_principal_axes_collects_each_direction_once_per_pass(spark, collected):
    columns = ["array(0) AS indices", "array(double(id)) AS values", "1L AS copies"]
    points = spark.range(8, numPartitions=4).selectExpr(*columns)
    mean, axes = principal_axes(points, 262_144, 1)
    assert (mean[0], abs(axes[0, 0])) == pytest.approx((3.5, 1))
    assert collected[1].num_rows == 8


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def small_tasks(spark, request, monkeypatch):
    """Limit grouping to 200 rows per task, with and without broadcast joins."""
    monkeypatch.setattr(partitioning, "MAX_GROUPED_ROWS", 200)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def make_two_topic_dataset(spark) -> tuple[DataFrame, DataFrame]:
    """Return 600 two-word posts and labels for the first 40, of which 20 are held out."""
    label_exprs = [
        "id AS post_id",
        "IF(id % 2 = 0, 'coast', 'pets') AS topic",
        "id >= 20 AS holdout",
    ]
    return make_captions_df(spark, ["sky sea", "cat dog"] * 300), spark.range(
        40
    ).selectExpr(*label_exprs)


def test_classifier_distributes_scoring_across_tasks(spark, small_tasks):
    predictions = topics.classify_topics(*make_two_topic_dataset(spark))
    rows = predictions.withColumn("task", F.spark_partition_id()).collect()
    assert [row.topic for row in sorted(rows)] == ["coast", "pets"] * 300
    assert max(Counter(row.task for row in rows).values()) < 150


def test_holdout_report_counts_predictions_from_all_tasks(spark, small_tasks):
    posts, labels = make_two_topic_dataset(spark)
    report = topics.evaluate_holdout(topics.classify_topics(posts, labels), labels)
    assert sorted(report.collect()) == [
        (topic, 10, 10, 10, 1, 1) for topic in ("coast", "pets")
    ]


def test_users_share_state_rows_and_batch_writes_only_updated_users(spark, tmp_path):
    job = ActiveUsers(spark, str(tmp_path), 2, groups=4)
    inbox = f"{tmp_path}/inbox"
    # A timestamp that a double cannot represent exactly, mixed with null timestamps.
    large_micros = 2**53 + 1
    created_at = f"IF(id % 2 = 0, timestamp_micros({large_micros}), NULL) AS created_at"
    posts = spark.range(402).selectExpr(
        "id", "string(id % 200) username", "'' desc_image", created_at
    )
    for batch_filter in ("id < 400", "id >= 400"):
        posts.filter(batch_filter).write.mode("append").parquet(inbox)
        query = job.start(read_feed(spark, inbox, posts.schema), availableNow=True)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4
    assert spark.read.parquet(f"{tmp_path}/users/updates/batch=1").count() == 2
    users = job.result().selectExpr(
        "int(username)", "image_count", "unix_micros(active_since)"
    )
    expected = [
        (n, 3 if n < 2 else 2, None if n % 2 else large_micros) for n in range(200)
    ]
    assert sorted(users.collect()) == expected


@pytest.mark.parametrize("limit", ["10m", "1k", "-1"])
def test_split_by_keys_is_exact_at_any_broadcast_threshold(spark, limit):
    df = spark.range(4_000).selectExpr("id", "nullif(id DIV 2, 0) AS key")
    keys = spark.range(0, 3_000, 10).selectExpr("nullif(id, 0) AS key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        splits = [
            sorted(row.id for row in p.collect()) for p in joins.split_by_keys(df, keys)
        ]
    matched_ids = {n for n in range(2, 4_000) if n % 20 < 2}
    assert splits == [sorted(matched_ids), sorted(set(range(4_000)) - matched_ids)]


def test_mirror_stores_and_updates_all_columns_of_sampled_posts(spark, store, tmp_path):
    usernames = ["ann", "ann", "bob", "cyd", "cyd"]
    rows = [(n, username, "sky", "en") for n, username in enumerate(usernames)]
    posts = make_posts_df(spark, rows, "id username desc_image lang")
    model = CaptionModel(
        vocabulary.Vocabulary.of_sample(posts), Centers.numbered([[0], [1]])
    )
    changes = [
        (1, "delete", 0),
        (2, "insert", 9, "bob", "new"),
        (3, "update", 3, "cyd", "sky"),
    ]
    change_log = make_changes_df(spark, changes).withColumn("lang", F.lit("de"))
    run_refresh(store, f"{tmp_path}/mirror", posts, change_log, 2, model)
    published = store.read("sample_posts").select("id", "lang", "cluster")
    assert sorted(published.collect()) == [
        (2, "en", 1),
        (3, "de", 1),
        (4, "en", 1),
        (9, "de", 0),
    ]
    stored = spark.read.parquet(f"{tmp_path}/mirror/sample/snapshots/batch=0")
    assert (
        stored.columns
        == store.read("sample_posts").columns
        == [*posts.columns, "cluster"]
    )


def test_hot_term_is_indexed_and_scored_across_tasks(spark, store, small_tasks, plan):
    build_index(store, make_captions_df(spark, ["sky"] * 1_200))
    rows_per_file = store.read("postings").groupBy("_metadata.file_name").count()
    assert max(row["count"] for row in rows_per_file.collect()) < 400
    searches = spark.sql("SELECT 1 AS search_no, 'sky' AS term, 1D AS weight")
    results = search_index(store, searches, limit=3)
    assert re.search(r"hashpartitioning\(search_no#\d+, id#\d+L, 6\)", plan(results))
    assert sorted(row[:3] for row in results.collect()) == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 2),
    ]


def test_rebuild_joins_old_and_new_labels_only_once(spark, store, plan):
    posts = make_captions_df(spark, ["sky", "cat"] * 2)
    old_labels = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 5), (9, 0)], "id long, cluster int"
    )
    moves = run_rebuild(store, posts, old_labels, k=2, min_captions=1)
    assert sorted(moves.collect()) == [
        (0, 1, 1, "kept"),
        (1, 0, 0, "kept"),
        (2, 5, 1, "moved"),
        (3, None, 0, "entered"),
        (9, 0, None, "left"),
    ]
    assert "Join" not in plan(moves)


def test_count_words_aggregates_raw_tokens_before_cleaning(spark, plan):
    captions = [
        "Sky, sky  #SKY 42",
        " \tsea\nside\t \n s-k-y",
        "é\u00a0a \x0b1b2\r",
        "",
        None,
    ]
    posts = make_captions_df(spark, captions * 2).repartition(2)
    counts = count_words(posts)
    assert dict(counts.collect()) == Counter(
        row.word for row in explode_words(posts).collect()
    )
    assert "regexp_replace(desc_image" not in plan(counts)
