"""Queries that backfill the streaming jobs from stored posts, restarting between batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import utc_week
from postlens.operators.sample import build_active_sample
from postlens.plans.model import CaptionModel
from postlens.queries import common_sql as sql
from postlens.queries.inputs import build_keyword_model, read, read_text
from postlens.streaming.clusters import ClusterActivity, UpdateCenters
from postlens.streaming.feed import FeedJob, replay
from postlens.streaming.posts import AppendPosts, LabelPosts
from postlens.streaming.users import ActiveUsers, UpsertAccounts, WordCounts
from postlens.workspace import new_folder

BATCHES = 3


def stream_append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed of new posts to the posts table exactly once and return the table."""
    job = AppendPosts(spark, new_folder(spark, "append-posts"))
    job.load(read(spark, data_dir))
    return _backfill(job, read(spark, data_dir, "new_posts"))


APPENDED_POSTS_SQL = """
SELECT * FROM posts
UNION ALL
SELECT DISTINCT * FROM new_posts WHERE id NOT IN (SELECT id FROM posts)
"""


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts from the feed of new posts, keeping the latest row per account."""
    job = UpsertAccounts(spark, new_folder(spark, "upsert-accounts"))
    job.load(read(spark, data_dir))
    return _backfill(job, read(spark, data_dir, "new_posts"))


UPSERTED_ACCOUNTS_SQL = """
WITH seen AS (
    SELECT *, row_number() OVER (ORDER BY updated_at NULLS FIRST, id, source) AS place
    FROM (SELECT *, 0 AS source FROM posts UNION ALL SELECT *, 1 FROM new_posts)
    WHERE username IS NOT NULL
)
SELECT username, arg_max(lang, place) AS lang, arg_max(full_name, place) AS full_name,
       arg_max(followers, place) AS followers, max(updated_at) AS last_seen
FROM seen
GROUP BY username
"""


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who reach 25 captions in a stream of posts, and when they became active."""
    return _backfill(
        ActiveUsers(spark, new_folder(spark, "active-users")), read(spark, data_dir)
    )


ACTIVE_SINCE_SQL = """
SELECT username, count(*) AS image_count,
       list(created_at ORDER BY created_at NULLS LAST)[25] AS active_since
FROM posts
WHERE username IS NOT NULL AND desc_image IS NOT NULL
GROUP BY username
HAVING count(*) >= 25
"""


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users' words incrementally; the final counts match ``word_counts``."""
    job = WordCounts(spark, new_folder(spark, "word-counts"))
    return _backfill(job, read_text(spark, data_dir))


def stream_label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each incoming post with its nearest predefined center."""
    job = LabelPosts(spark, new_folder(spark, "label-posts"), _model(spark, data_dir))
    return _backfill(job, read(spark, data_dir, "new_posts"))


LABELED_ARRIVALS_SQL = f"""
WITH {sql.LABELED_ARRIVALS} SELECT id, username, cluster, sq_distance FROM labeled_arrivals
"""


def stream_cluster_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming posts and their distinct users per cluster in seven-day sliding windows."""
    job = ClusterActivity(
        spark, new_folder(spark, "cluster-activity"), _model(spark, data_dir)
    )
    return _backfill(job, read(spark, data_dir, "new_posts"))


CLUSTER_ACTIVITY_SQL = f"""
WITH {sql.LABELED_ARRIVALS}
SELECT {sql.utc("day", "created_at")} - CAST(age AS INT) AS window_start, cluster,
       count(*) AS posts, count(DISTINCT username) AS users
FROM (SELECT *, unnest(range(7)) AS age FROM labeled_arrivals)
WHERE created_at IS NOT NULL
GROUP BY ALL
"""


def stream_update_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the predefined centers incrementally from weekly batches, without refitting."""
    job = UpdateCenters(
        spark, new_folder(spark, "update-centers"), _model(spark, data_dir)
    )
    return _backfill(job, read(spark, data_dir, "new_posts"), utc_week("updated_at"))


def _model(spark: SparkSession, data_dir: str) -> CaptionModel:
    return build_keyword_model(
        spark, data_dir, build_active_sample(read(spark, data_dir))
    )


def _backfill(
    job: FeedJob, posts: DataFrame, batch_key: Column | None = None
) -> DataFrame:
    """Replay all posts through a job, batched by ``batch_key`` (round-robin by default)."""
    if batch_key is None:
        batch_key = F.pmod(F.monotonically_increasing_id(), F.lit(BATCHES))
    replay(job, posts, batch_key, new_folder(posts.sparkSession, "feed"))
    return job.result()
