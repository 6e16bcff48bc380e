"""Streaming jobs that write each post in the feed exactly once."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.sample import filter_captioned_posts
from postlens.plans.model import CaptionModel
from postlens.schema import POST_SCHEMA
from postlens.sources.batches import SnapshotTable
from postlens.streaming.feed import FIRST_BATCH, TableJob


class AppendPosts(TableJob):
    """Append posts whose ID is not yet in the table, handling late and duplicate deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder, SnapshotTable(spark, f"{folder}/posts", POST_SCHEMA))

    def load(self, posts: DataFrame) -> None:
        """Write ``posts`` as the initial snapshot, unless the table is already initialized."""
        self._start_from(posts)

    def changes(self, feed: DataFrame) -> DataFrame:
        initial_ids_df = self._initial_rows(feed.sparkSession).select("id")
        return feed.unionByName(
            initial_ids_df, allowMissingColumns=True
        ).dropDuplicates(["id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Drop the initial snapshot's IDs, which are in the first batch only to seed the state store.
        if batch_id == FIRST_BATCH:
            batch_df = batch_df.join(
                self._table.read(before=FIRST_BATCH), "id", "left_anti"
            )
        super().process(batch_df, batch_id)


class LabelPosts(TableJob):
    """Assign each captioned post to the nearest center of a fixed model and append the result."""

    def __init__(self, spark: SparkSession, folder: str, model: CaptionModel):
        schema = "id long, username string, cluster int, sq_distance double"
        super().__init__(folder, SnapshotTable(spark, f"{folder}/labels", schema))
        self._model = model

    def changes(self, feed: DataFrame) -> DataFrame:
        labeled_df = self._model.label(filter_captioned_posts(feed))
        return labeled_df.select(*self._table.schema.names).dropDuplicates(["id"])
