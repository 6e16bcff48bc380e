"""State recovery after a crash at any write, replayed batches, and late change logs."""

from collections import Counter
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from postlens.operators.sample import materialize_sample_captions
from postlens.plans.mirror import PostsMirror, WordCountMirror
from postlens.queries import streams, words
from postlens.queries.inputs import build_keyword_model, read
from postlens.sources import batches
from postlens.sources.batches import BatchTable, KeyedTable
from postlens.streaming.clusters import ClusterActivity, UpdateCenters
from postlens.streaming.feed import DeduplicatePosts, read_feed
from postlens.streaming.posts import AppendPosts, LabelPosts
from postlens.streaming.users import (
    SALT_BUCKETS,
    ActiveUsers,
    UpsertAccounts,
    WordCounts,
)
from tests.comparison import assert_matches_sql
from tests.tables import make_changes_df, make_posts_df, make_timestamp


class Crash(Exception):
    pass


@pytest.fixture
def crash_after(monkeypatch):
    """Raise Crash right after each of the given writes (numbered from 1) completes."""

    def inject_crashes(*write_numbers: int) -> None:
        original_write = BatchTable.write
        written_batches = []

        def write_and_crash(table, batch_id, df):
            original_write(table, batch_id, df)
            written_batches.append(batch_id)
            if len(written_batches) in write_numbers:
                raise Crash

        monkeypatch.setattr(BatchTable, "write", write_and_crash)

    return inject_crashes


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return build_keyword_model(
        spark, odd_dir, materialize_sample_captions(read(spark, odd_dir))
    )


def make_counts_df(spark, **counts):
    return spark.createDataFrame(list(counts.items()), "name string, n long")


def process_posts(job, posts, base_dir):
    """Append posts to the job's inbox, process them, and return the last batch's progress."""
    posts.write.mode("append").parquet(f"{base_dir}/inbox")
    query = job.start(
        read_feed(posts.sparkSession, f"{base_dir}/inbox"), availableNow=True
    )
    query.awaitTermination()
    return query.lastProgress


def test_read_skips_uncommitted_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "name string, n long")
    assert table.read().isEmpty()
    table.write(0, make_counts_df(spark, a=1))
    no_marker_writer = make_counts_df(spark, b=2).write.option(
        batches.MARK_SUCCESS, False
    )
    no_marker_writer.parquet(f"{tmp_path}/batch=1")
    assert table.read().collect() == [("a", 1)]


def test_keyed_table_handles_adds_deletes_and_replays_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SNAPSHOT_INTERVAL", 2)
    table = KeyedTable(
        spark, str(tmp_path), "name string, n long", ["name"], alive="n > 0"
    )
    expected = Counter()
    deltas = [{"a": 1, "b": 2}, {"a": -1}, {"a": 4, "c": 1}, {"b": -2}, {"c": 1}]
    for batch_id, delta in enumerate(deltas):
        for _ in range(2):
            table.add(batch_id, make_counts_df(spark, **delta))
        expected += Counter(delta)
        assert dict(table.read().collect()) == expected
    assert {path.name for path in tmp_path.glob("snapshots/*")} == {
        "batch=1",
        "batch=3",
    }


@pytest.mark.parametrize(
    ("kind", "table", "expected"),
    [
        (WordCounts, "posts", words.WORD_COUNTS_SQL),
        (ClusterActivity, "new_posts", streams.CLUSTER_ACTIVITY_SQL),
    ],
    ids=["word counts", "cluster activity"],
)
def test_stream_recovers_from_crashes_between_table_write_and_state_commit(
    spark, odd_dir, tmp_path, model, crash_after, kind, table, expected
):
    inbox = str(tmp_path / "inbox")
    read(spark, odd_dir, table).repartition(2).write.parquet(inbox)
    feed = read_feed(spark, inbox, maxFilesPerTrigger="1")
    job_args = [
        spark,
        str(tmp_path / "job"),
        *([model] if kind is ClusterActivity else []),
    ]
    crash_after(1, 3, 4)
    for _ in range(3):
        with pytest.raises(StreamingQueryException, match="Crash"):
            kind(*job_args).catch_up(feed)
    kind(*job_args).catch_up(feed)
    assert_matches_sql(kind(*job_args).result(), odd_dir, expected)


@pytest.mark.parametrize(
    "kind", [AppendPosts, UpsertAccounts, ActiveUsers, LabelPosts, UpdateCenters]
)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, model, crash_after, kind):
    job = kind(
        spark, str(tmp_path), *([model] if kind in (LabelPosts, UpdateCenters) else [])
    )
    posts = read(spark, odd_dir)
    process_posts(job, posts.filter("id < 300"), tmp_path)
    crash_after(1)
    with pytest.raises(StreamingQueryException, match="Crash"):
        process_posts(job, posts.filter("id >= 300"), tmp_path)
    before_replay = Counter(job.result().collect())
    job.catch_up(read_feed(spark, f"{tmp_path}/inbox"))
    assert before_replay and Counter(job.result().collect()) == before_replay


def test_wrapped_job_receives_deduplicated_posts(spark, tmp_path):
    job = DeduplicatePosts(
        str(tmp_path), ActiveUsers(spark, str(tmp_path), min_captions=1)
    )
    for ids in [[1, 1, 2], [2, 3], [1]]:
        process_posts(
            job,
            make_posts_df(spark, [(post_id, "ann", "sky") for post_id in ids]),
            tmp_path,
        )
    assert job.result().collect() == [("ann", 3, None)]


def test_late_post_moves_active_since_earlier(spark, tmp_path):
    job = ActiveUsers(spark, str(tmp_path), min_captions=2)
    for days, expected_day in [([5, 9], 9), ([7], 7), ([1, 1], 1)]:
        rows = [("ann", "", make_timestamp(day)) for day in days]
        process_posts(
            job, make_posts_df(spark, rows, "username desc_image created_at"), tmp_path
        )
        assert job.result().toArrow()["active_since"].to_pylist() == [
            make_timestamp(expected_day)
        ]


def test_small_batch_updates_only_its_own_state_keys(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = AppendPosts(spark, str(tmp_path))
    job.load(read(spark, odd_dir))
    process_posts(job, read(spark, odd_dir, "new_posts"), tmp_path)
    monkeypatch.delattr(BatchTable, "read_batches")
    progress = process_posts(
        job, make_posts_df(spark, [(-1, "ann", "known"), (-2, "ann", "new")]), tmp_path
    )
    (state,) = progress.stateOperators
    assert (progress.numInputRows, state.numRowsUpdated) == (
        2,
        1,
    ) and state.numRowsTotal > 500


def test_word_counts_flushes_buffered_captions_and_compacts_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SNAPSHOT_INTERVAL", 4)
    rows = [(n, "bob" if n < 2 else "ann", "sky") for n in range(10)]
    make_posts_df(spark, rows).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/inbox"
    )
    job = WordCounts(spark, str(tmp_path), min_captions=3)
    job.catch_up(read_feed(spark, f"{tmp_path}/inbox", maxFilesPerTrigger="1"))
    assert job.result().collect() == [("sky", 8)]
    assert (tmp_path / "word_counts/snapshots/batch=7").exists()
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/checkpoint", operatorId=1
    )
    buffered_captions = state_df.select(
        "key.username", "value.groupState.waiting"
    ).collect()
    assert dict(buffered_captions) == {"ann": [], "bob": ["sky", "sky"]}


def test_late_change_does_not_overwrite_newer_change(spark, tmp_path):
    mirror = PostsMirror(spark, str(tmp_path))
    original = make_posts_df(
        spark, [(1, "ann", "one"), (2, "ann", "two"), (3, "ann", "three")]
    )
    mirror.load(original)
    mirror.merge(
        make_changes_df(spark, [(7, "update", 1, "ann", "new"), (8, "delete", 2)])
    )
    mirror.load(original)
    mirror.merge(
        make_changes_df(spark, [(n, "update", n, "ann", "late") for n in (1, 2, 3)])
    )
    assert dict(mirror.posts().select("id", "desc_image").collect()) == {
        1: "new",
        3: "late",
    }


def test_change_log_is_applied_exactly_once_after_crash_and_replay(
    spark, tmp_path, crash_after
):
    mirror = WordCountMirror(spark, str(tmp_path), min_captions=2)
    mirror.load(
        make_posts_df(
            spark, [(1, "ann", "sky sea"), (2, "ann", "sky"), (3, "bob", "cat sky")]
        )
    )
    change_log = make_changes_df(
        spark, [(1, "delete", 2), (2, "insert", 4, "bob", "dog")]
    )
    crash_after(1)
    with suppress(Crash):
        mirror.merge(change_log)
    assert dict(mirror.word_counts().collect()) == {"sky": 2, "sea": 1}
    for _ in range(2):
        mirror.merge(change_log)
        assert dict(mirror.word_counts().collect()) == {"sky": 1, "cat": 1, "dog": 1}


def test_edge_case_usernames_and_captions_count_only_for_active_users(spark, tmp_path):
    job = WordCounts(spark, str(tmp_path), min_captions=3)
    # Synthetic users, including one named like each salt bucket key.
    inactive = [(1, f"#{salt}", "never") for salt in range(SALT_BUCKETS)] + [
        (2, None, "never")
    ] * 3
    pending = [
        (None, name, caption) for name in ("", "#", "##0") for caption in ("sea", None)
    ]
    for rows in (
        inactive + pending + [(3, "ann", "sky")] * 3,
        inactive + pending,
        [(4, "##0", "")],
    ):
        process_posts(job, make_posts_df(spark, rows).coalesce(1), tmp_path)
    assert dict(job.result().collect()) == {"sky": 3, "sea": 2}


def test_caption_state_is_keyed_by_username_and_not_rewritten_for_active_users(
    spark, tmp_path
):
    job = WordCounts(spark, str(tmp_path), min_captions=2)
    process_posts(
        job, make_posts_df(spark, [(1, "ann", "sky"), (2, "ann", "sky")]), tmp_path
    )
    progress = process_posts(
        job, make_posts_df(spark, [(3, "ann", "sky"), (4, "bob", "cat")]), tmp_path
    )
    assert job.result().collect() == [("sky", 3)]
    assert progress.stateOperators[1].numRowsUpdated == 1
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/checkpoint", operatorId=1
    )
    assert state_df.select("key.*").columns == ["username"]
