"""Tests for the CLI entry points. The clustering commands are covered in test_jobs.py."""

import pytest

from postlens import cli
from postlens.operators.sample import materialize_sample_captions
from postlens.queries import accounts, changes, streams
from postlens.queries.inputs import build_keyword_model, read
from postlens.streaming.posts import AppendPosts
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("entry", "arguments", "message"),
    [
        (cli.main, ["tables", "--mode", "guess"], "invalid choice"),
        (cli.main, ["tables", "--mode", "choose-k"], "needs --state"),
        (cli.main, ["tables", "--mode", "load-exports"], "needs a --destination"),
        (
            cli.main,
            ["tables", "--mode", "load-exports", "--destination", "tables/"],
            "of its own",
        ),
        (cli.query_main, ["words.guess", "tables", "results"], "no analysis"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, entry, arguments, message):
    with pytest.raises(SystemExit):
        entry(arguments)
    assert message in capsys.readouterr().err


def test_query_writes_table_named_after_query(odd_dir, store, tmp_path):
    cli.query_main(["accounts.current_accounts", odd_dir, str(tmp_path)])
    assert_matches_sql(
        store.read("current_accounts"), odd_dir, accounts.CURRENT_ACCOUNTS_SQL
    )


def test_refresh_publishes_updated_word_counts(odd_dir, store, tmp_path):
    path_args = ["--destination", str(tmp_path), "--state", str(tmp_path / "state")]
    cli.main([odd_dir, "--mode", "refresh", *path_args])
    expected_sql = (
        f"SELECT value, count FROM ({changes.WORD_COUNT_CHANGES_SQL}) WHERE count > 0"
    )
    assert_matches_sql(store.read("word_counts").drop("id"), odd_dir, expected_sql)


def test_streaming_jobs_initialize_from_stored_posts_or_saved_model(
    spark, odd_dir, store, tmp_path
):
    build_keyword_model(
        spark, odd_dir, materialize_sample_captions(read(spark, odd_dir))
    ).save(store)
    inbox, append_state_dir, label_state_dir = (
        str(tmp_path / name) for name in ("inbox", "appended", "labeled")
    )
    read(spark, odd_dir, "new_posts").write.parquet(inbox)
    common_args = [odd_dir, "--destination", str(tmp_path), "--inbox", inbox]

    cli.stream_main(
        [*common_args, "--job", "append-posts", "--state", append_state_dir]
    )
    assert_matches_sql(
        AppendPosts(spark, append_state_dir).result(),
        odd_dir,
        streams.APPENDED_POSTS_SQL,
    )
    cli.stream_main(
        [
            *common_args,
            "--job",
            "label-posts",
            "--state",
            label_state_dir,
            "--publish",
            "labels",
        ]
    )
    assert_matches_sql(store.read("labels"), odd_dir, streams.LABELED_ARRIVALS_SQL)
