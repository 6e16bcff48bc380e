"""Parquet and JDBC stores, and the shared checkpoint directory."""

import json
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from postlens.plans.clustering import Corpus, run_clustering, run_word_counts
from postlens.queries import words
from postlens.queries.inputs import read
from postlens.sources.stores import JdbcStore, ParquetStore, open_store
from postlens.workspace import get_checkpoint_folder
from tests.comparison import assert_matches_sql
from tests.tables import make_captions_df


@pytest.fixture
def database(spark) -> JdbcStore:
    """Open an in-memory Derby store. Predicate pushdown is off: Derby cannot compare long text."""
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    return open_store(spark, url, {"pushDownPredicate": "false"})


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_open_store_returns_parquet_store_for_directory(spark, tmp_path):
    assert isinstance(open_store(spark, str(tmp_path)), ParquetStore)


@pytest.mark.parametrize("kind", ["store", "database"])
def test_overwrite_replaces_rows_and_schema(spark, request, kind):
    store = request.getfixturevalue(kind)
    store.overwrite("things", spark.range(0))
    assert store.read("things").isEmpty()
    store.overwrite("things", spark.range(5))
    store.overwrite("things", spark.sql("SELECT 'new' AS name"))
    assert [row.asDict() for row in store.read("things").collect()] == [{"name": "new"}]


def test_jdbc_store_round_trips_data_and_reads_in_parallel(spark, odd_dir, database):
    database.overwrite("posts", read(spark, odd_dir))
    assert database.read("posts").rdd.getNumPartitions() == 8
    assert_matches_sql(database.read("posts"), odd_dir, "SELECT * FROM posts")
    run_word_counts(database)
    counts = database.read("word_counts").toDF("value", "count")
    assert_matches_sql(counts, odd_dir, words.WORD_COUNTS_SQL)


def test_clustering_runs_on_database_without_array_support(spark, database):
    database.overwrite(
        "posts", make_captions_df(spark, ["sky " * 10_000, "cat cat dog"] * 15)
    )
    run_clustering(database, k=2)
    stored = database.read("cluster_words").collect()
    profiles = [(json.loads(row.words), json.loads(row.counts)) for row in stored]
    assert sorted(profiles) == [(["cat", "dog"], [30, 15]), (["sky"], [150_000])]


def test_overwrite_rewrites_table_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save

    def duplicate_first_save(writer, **options):
        monkeypatch.undo()
        original_save(writer, **options)
        original_save(writer.mode("append"), **options)

    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_save)
    database.overwrite("things", spark.range(5))
    assert database.read("things").count() == 5


def test_corpus_is_isolated_from_later_database_writes(spark, database):
    database.overwrite("posts", make_captions_df(spark, ["sky", "cat"] * 15))
    corpus = Corpus(database.read("posts"))
    database.overwrite("posts", make_captions_df(spark, []))
    assert corpus.summaries()["accounts"].count() == 1
    assert corpus.cluster(k=2).labeled().count() == 30


@pytest.mark.parametrize(
    ("dialect", "lists", "quoted"),
    [
        ("postgresql", "array<string>", '"a""b`"'),
        ("mysql", "string", '`a"b```'),
        ("derby", "string", '"a""b`"'),
    ],
)
def test_array_types_and_identifier_quoting_follow_dialect(
    spark, dialect, lists, quoted
):
    unconnected_store = JdbcStore(spark, f"jdbc:{dialect}://db.example/social")
    df = spark.sql("SELECT array('sky') AS words")
    assert unconnected_store._storable(df).dtypes == [("words", lists)]
    assert unconnected_store._quoted('a"b`') == quoted


def test_checkpoint_dir_comes_from_session_config():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert get_checkpoint_folder(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,512]"]
)
def test_cluster_master_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_stub_session(master, None))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = make_stub_session("local[2]", None)
    assert get_checkpoint_folder(session) == get_checkpoint_folder(session)
