"""Queries for accounts, account activity and the sample of active users' posts."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import accounts as account_operators
from postlens.operators import sample
from postlens.queries import common_sql as sql
from postlens.queries.inputs import read, write_and_read_back


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``accounts`` table of distinct account attributes across all posts."""
    return write_and_read_back(
        "accounts", account_operators.distinct_accounts(read(spark, data_dir))
    )


ACCOUNTS_SQL = """
SELECT DISTINCT * EXCLUDE (id, desc_image, source_image, created_at, updated_at) FROM posts
"""


def user_caption_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captions per user and flag the active users."""
    return sample.count_captions_by_user(read(spark, data_dir)).withColumn(
        "active", sample.is_active()
    )


USER_CAPTION_COUNTS_SQL = """
SELECT username, count(desc_image) AS image_count,
       username IS NOT NULL AND count(desc_image) >= 25 AS active
FROM posts
GROUP BY username
"""


def active_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users' captioned posts, the input to all downstream steps."""
    posts = read(spark, data_dir)
    return sample.sample_posts(posts, sample.get_active_users(posts))


ACTIVE_SAMPLE_SQL = sql.sample_query("posts")


def sample_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``sample_accounts`` table of sampled accounts and their caption counts."""
    posts = read(spark, data_dir)
    return write_and_read_back(
        "sample_accounts", sample.sample_accounts(posts, sample.get_active_users(posts))
    )


SAMPLE_ACCOUNTS_SQL = f"""
WITH {sql.SAMPLED}
SELECT DISTINCT * EXCLUDE (id, desc_image, source_image, created_at, updated_at) FROM sampled
"""


def posts_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, captions and users by month and language using the ``posts`` temp view."""
    read(spark, data_dir).createOrReplaceTempView("posts")
    return spark.sql("""
        SELECT trunc(date_from_unix_date(int(floor(unix_seconds(created_at) / 86400))), 'month')
                   AS month,
               lang,
               count(*) AS posts,
               count(desc_image) AS captions,
               count(DISTINCT username) AS users
        FROM posts
        GROUP BY 1, 2
        """)


MONTHLY_ACTIVITY_SQL = f"""
SELECT {sql.utc("month", "created_at")} AS month, lang,
       count(*) AS posts, count(desc_image) AS captions, count(DISTINCT username) AS users
FROM posts
GROUP BY ALL
"""


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known attributes, one row per user so that joins do not fan out."""
    return account_operators.current_accounts(read(spark, data_dir))


CURRENT_ACCOUNTS_SQL = """
SELECT username,
       last(lang ORDER BY updated_at NULLS FIRST, id) FILTER (lang IS NOT NULL) AS lang,
       last(full_name ORDER BY updated_at NULLS FIRST, id) FILTER (full_name IS NOT NULL)
           AS full_name,
       last(followers ORDER BY updated_at NULLS FIRST, id) FILTER (followers IS NOT NULL)
           AS followers,
       max(updated_at) AS last_seen,
       count(DISTINCT row(lang, full_name, followers)) AS variants
FROM posts
WHERE username IS NOT NULL
GROUP BY username
"""


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's attribute history with validity intervals (SCD Type 2)."""
    return account_operators.account_history(read(spark, data_dir))


ACCOUNT_HISTORY_SQL = """
WITH marked AS (
    SELECT *, row(lang, full_name, followers) IS DISTINCT FROM lag(row(lang, full_name, followers))
                  OVER (PARTITION BY username ORDER BY updated_at, id) AS changed
    FROM posts
    WHERE username IS NOT NULL AND updated_at IS NOT NULL
),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY username ORDER BY updated_at, id) AS version
    FROM marked
)
SELECT username, CAST(version AS INT) AS version, lang, full_name, followers,
       min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY username ORDER BY version) AS valid_to,
       count(*) AS posts
FROM numbered
GROUP BY username, version, lang, full_name, followers
"""
