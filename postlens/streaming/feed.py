"""The streaming source for posts and the base classes for jobs that consume it.

Posts are delivered at least once and may be months late, so no job uses a watermark. Per-post,
per-user and per-word state is kept in Spark's RocksDB state store, where a micro-batch accesses
only its own keys. Each batch appends its changed rows to an output table, which stays queryable
and is not read by later batches.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens.schema import POST_SCHEMA
from postlens.session import configured
from postlens.sources import files
from postlens.sources.batches import SnapshotTable
from postlens.workspace import ship_package

FIRST_BATCH = 0

# Batch ID of the initial snapshot, which is written before the first micro-batch.
INITIAL_BATCH = -1

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the state that each batch changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating megabytes of disk for each partition's store, even a nearly empty one.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Chained stateful operators can drop late rows only with a watermark, and no job uses one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = POST_SCHEMA,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files under ``input_dir``, passing ``options`` to the file source."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(input_dir)


class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    A job created with the same folder resumes from the existing checkpoint.
    """

    def __init__(self, folder: str):
        self._checkpoint = f"{folder}/checkpoint"

    def changes(self, feed: DataFrame) -> DataFrame:
        """Return the stream of new and updated rows for :meth:`process`. Defaults to the feed."""
        return feed

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output table."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on a stream of posts. Keyword arguments go to Spark's ``trigger``."""
        ship_package(feed.sparkSession)
        writer = (
            self.changes(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with configured(feed.sparkSession, STATE_SETTINGS):
            return writer.start(checkpointLocation=self._checkpoint)

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(feed, availableNow=True).awaitTermination()


class TableJob(FeedJob):
    """A job that appends each micro-batch's changes to a single table."""

    def __init__(self, folder: str, table: SnapshotTable):
        super().__init__(folder)
        self._table = table

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read()

    def _start_from(self, initial_df: DataFrame) -> None:
        if not self._table.batches():
            self._table.replace(INITIAL_BATCH, initial_df)

    def _initial_rows(self, spark: SparkSession) -> DataFrame:
        """Stream the initial snapshot, which may be empty. All rows arrive in the first batch."""
        self._start_from(spark.createDataFrame([], self._table.schema))
        return self._table.stream_snapshot(INITIAL_BATCH)


class DeduplicatePosts(FeedJob):
    """Deduplicate posts by ID across batches before passing them to the wrapped job.

    Jobs that count posts without storing their IDs need this if the feed can contain duplicates.
    """

    def __init__(self, folder: str, job: FeedJob):
        super().__init__(folder)
        self._job = job

    def changes(self, feed: DataFrame) -> DataFrame:
        return self._job.changes(feed.dropDuplicates(["id"]))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._job.process(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._job.result()


def replay(job: FeedJob, posts: DataFrame, batch_key: Column, folder: str) -> None:
    """Backfill a job from stored posts, with one micro-batch per value of ``batch_key``.

    Batches run in lexicographic key order, nulls last. The job stops after each batch and resumes
    from its checkpoint for the next. The feed files are written to ``folder``, which must be new.
    """
    spark = posts.sparkSession
    staging_dir = f"{folder}/waiting"
    input_dir = f"{folder}/inbox"
    posts.withColumn("delivery", batch_key).write.partitionBy("delivery").parquet(
        staging_dir
    )
    files.make_folder(spark, input_dir)
    for index, partition_dir in enumerate(
        files.glob(spark, f"{staging_dir}/delivery=*")
    ):
        files.move(spark, partition_dir, f"{input_dir}/{index}")
        job.catch_up(read_feed(spark, input_dir, posts.schema))
