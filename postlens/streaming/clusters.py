"""Streaming jobs that track cluster activity and incrementally update cluster centers."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import utc_date
from postlens.operators.centers import Centers
from postlens.operators.lloyd import cluster_totals
from postlens.operators.points import as_points
from postlens.operators.sample import filter_captioned_posts
from postlens.plans.model import CaptionModel
from postlens.sources.batches import BatchTable, KeyedTable
from postlens.streaming.feed import FeedJob, TableJob

WINDOW_KEYS = ["window_start", "cluster"]


class ClusterActivity(TableJob):
    """Count posts and distinct users per cluster in sliding windows starting at each UTC midnight.

    The counts are exact. Posts, and users within each window, are deduplicated in the state store,
    so a late post updates only its own windows and a duplicate has no effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: CaptionModel, days: int = 7
    ):
        schema = "window_start date, cluster int, posts long, users long"
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/windows", schema, WINDOW_KEYS)
        )
        self._model = model
        self._days = days

    def changes(self, feed: DataFrame) -> DataFrame:
        """Expand each post into one post event and one user event per window, then count them."""
        dated_df = (
            filter_captioned_posts(feed)
            .withColumn("day", utc_date("created_at"))
            .dropna(subset=["day"])
        )
        window_starts = F.sequence(F.date_sub("day", self._days - 1), "day")

        def build_event(starts: Column, post_id: Column, username: Column) -> Column:
            return F.struct(
                starts.alias("starts"), post_id.alias("post"), username.alias("visitor")
            )

        user_events = F.transform(
            window_starts,
            lambda day: build_event(F.array(day), F.lit(None), F.col("username")),
        )
        events = F.concat(
            F.array(build_event(window_starts, F.col("id"), F.lit(None))), user_events
        )
        return (
            self._model.label(dated_df)
            .select("cluster", F.inline(events))
            .dropDuplicates()
            .withColumn("window_start", F.explode("starts"))
            .groupBy(*WINDOW_KEYS)
            .agg(F.count("post").alias("posts"), F.count("visitor").alias("users"))
        )


class UpdateCenters(FeedJob):
    """Update each center to the running mean of its initial vector and all posts assigned to it.

    Posts are assigned to the nearest center as of the start of their batch and are never
    reassigned. Duplicates are dropped within a batch, which is sufficient when the feed is batched
    by a post column. Otherwise, wrap the job in ``DeduplicatePosts``.
    """

    def __init__(self, spark: SparkSession, folder: str, start: CaptionModel):
        super().__init__(folder)
        self._start = start
        schema = "cluster int, term string, weight double, posts long"
        self._centers = BatchTable(spark, f"{folder}/centers", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        vocabulary = self._start.vocabulary
        snapshot = self._stored(before=batch_id).toArrow()
        centers = Centers.from_rows(snapshot, vocabulary)
        _, first_indices = np.unique(snapshot["cluster"].to_numpy(), return_index=True)
        old_counts = snapshot["posts"].to_numpy()[first_indices]

        vectors_df = vocabulary.vectorize(
            filter_captioned_posts(batch_df).dropDuplicates(["id"])
        )
        (batch_totals,) = cluster_totals(as_points(vectors_df), [centers])
        new_counts = old_counts + batch_totals.counts
        weights = (centers.weights * (old_counts[:, None] + 1) + batch_totals.sums) / (
            new_counts[:, None] + 1
        )
        updated_df = Centers(centers.clusters, weights).to_table(
            vocabulary, posts=new_counts
        )
        self._centers.write(batch_id, updated_df)

    def result(self) -> DataFrame:
        return self._stored().dropna(subset=["term"])

    def _stored(self, before: int | None = None) -> DataFrame:
        latest_batch_ids = self._centers.batches(before)[-1:]
        if latest_batch_ids:
            return self._centers.read_batches(latest_batch_ids).drop("batch")
        initial_df = self._start.centers.to_table(self._start.vocabulary)
        return initial_df.withColumn("posts", F.lit(0).cast("long"))
