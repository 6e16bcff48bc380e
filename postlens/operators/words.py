"""Caption word statistics: overall, per user and over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.functions.dates import utc_month
from postlens.functions.shares import share_difference
from postlens.operators.joins import broadcast_if_small, join_lookup
from postlens.operators.ordering import top_per_group
from postlens.operators.partitioning import grouping_partition_count
from postlens.workspace import materialize


def explode_words(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``word`` in each caption, including duplicates, with the given columns."""
    return posts.select(*columns, F.explode(text.words("desc_image")).alias("word"))


def explode_distinct_words(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per distinct ``word`` in each caption, with the given columns."""
    distinct_words = F.array_distinct(text.words("desc_image"))
    return posts.select(*columns, F.explode(distinct_words).alias("word"))


def estimate_word_partitions(posts: DataFrame) -> int:
    """Estimate the partitions needed to sort or group words from the space-split token count."""
    token_count = F.size(F.split("desc_image", " "))
    return grouping_partition_count(
        posts, posts.agg(F.sum(token_count)).first()[0] or 0
    )


def count_words(posts: DataFrame) -> DataFrame:
    """Return each word (``value``) with its occurrence ``count``.

    Raw space-delimited tokens are pre-aggregated so that each distinct token is cleaned only once.
    Streaming input is aggregated directly instead, with one state entry per word.
    """
    if posts.isStreaming:
        return explode_words(posts).groupBy(F.col("word").alias("value")).count()
    raw_tokens = posts.select(F.explode(F.split("desc_image", " ")).alias("spelling"))
    token_counts = raw_tokens.groupBy("spelling").count()
    words = token_counts.select(
        F.explode(text.words("spelling")).alias("value"), "count"
    )
    return words.groupBy("value").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("count")
    )


def with_word_ids(counts: DataFrame) -> DataFrame:
    """Add a unique, non-negative ``id``. IDs are not consecutive, which avoids a global sort.

    Sorting within partitions first keeps the IDs deterministic across task retries.
    """
    return counts.sortWithinPartitions("value").withColumn(
        "id", F.monotonically_increasing_id()
    )


def user_top_words(sample: DataFrame, limit: int = 5) -> DataFrame:
    """Return each user's top words by TF-IDF: occurrences * ln(all users / users of the word)."""
    n_users = sample.select("username").distinct().count()
    user_words = explode_words(sample, "username").groupBy("username", "word")
    user_words = materialize(user_words.agg(F.count("*").alias("occurrences")))
    users_per_word = materialize(
        user_words.groupBy("word").agg(F.count("*").alias("users"))
    )
    scored = join_lookup(
        user_words, users_per_word, "word", key_counts=users_per_word
    ).withColumn("score", F.col("occurrences") * F.log(n_users / F.col("users")))
    ranked = top_per_group(
        scored, ["username"], [F.round("score", 6).desc(), "word"], limit
    )
    return ranked.select("username", "rank", "word", "occurrences", "score")


def trending_words(sample: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's words with the largest month-over-month increase in relative frequency.

    A month is skipped if the previous month has no words.
    """
    dated = sample.dropna(subset=["created_at"]).withColumn(
        "month", utc_month("created_at")
    )
    monthly_counts = explode_words(dated, "month").groupBy("month", "word")
    monthly_counts = materialize(monthly_counts.agg(F.count("*").alias("occurrences")))

    next_month = F.add_months("month", 1).alias("month")
    totals = monthly_counts.groupBy("month").agg(F.sum("occurrences").alias("total"))
    totals = totals.join(
        totals.select(next_month, F.col("total").alias("total_before")), "month"
    )
    prev_counts = monthly_counts.select(
        next_month, "word", F.col("occurrences").alias("previous")
    )
    trending = (
        monthly_counts.join(prev_counts, ["month", "word"], "left")
        .fillna({"previous": 0})
        .join(broadcast_if_small(materialize(totals)), "month")
        .withColumn(
            "rise", share_difference("occurrences", "total", "previous", "total_before")
        )
        .filter(F.col("rise") > 0)
    )
    ranked = top_per_group(trending, ["month"], [F.desc("rise"), "word"], limit)
    return ranked.select("month", "rank", "word", "occurrences", "previous", "rise")


def find_unknown_words(new_posts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return words in new posts that are missing from ``word_counts``, deduplicating posts by ID."""
    posts = new_posts.dropDuplicates(["id"])
    word_stats = (
        explode_words(posts, "username", "created_at")
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("username").alias("users"),
            F.min("created_at").alias("first_seen"),
        )
    )
    return word_stats.join(
        word_counts.select(F.col("value").alias("word")), "word", "left_anti"
    )
