"""Incremental updates to the sample and its word counts from a change data capture (CDC) log.

Each change has a ``change_id`` (higher is more recent), an ``op`` and the post's columns. A
``delete`` op removes the post; any other op upserts the full row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.defaults import MIN_CAPTIONS
from postlens.operators.joins import broadcast_if_small, join_lookup, split_by_keys
from postlens.operators.ordering import top_per_group
from postlens.operators.sample import count_captions_by_user, filter_captioned_posts
from postlens.operators.words import explode_words
from postlens.workspace import materialize


def is_delete() -> Column:
    """Return a predicate that matches delete operations."""
    return F.col("op") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each post."""
    return top_per_group(changes, ["id"], [F.desc("change_id")], 1).drop("rank")


def sample_delta(
    posts: DataFrame,
    changes: DataFrame,
    min_captions: int = MIN_CAPTIONS,
    extra_cols: Sequence[str] = (),
    *,
    replaced: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``(id, username, desc_image)`` sample rows to remove (``sign`` -1) or add (+1).

    The delta covers the old and new rows of changed posts, plus the unchanged posts of users who
    cross the ``min_captions`` threshold. Apart from scanning ``posts``, the cost is proportional to
    the changes. ``extra_cols`` lists additional columns to include.

    Two optional precomputed inputs each save a scan. ``replaced`` holds the posts superseded by the
    changes, and requires ``changes`` to be the materialized output of :func:`get_latest_changes`.
    ``counts`` holds the per-user caption counts of posts with a non-null id.
    """
    required_cols = ["id", "username", "desc_image"]
    columns = list(dict.fromkeys([*required_cols, *extra_cols]))
    latest_changes = changes.select("change_id", "op", *columns)
    valid_posts = posts.select(*columns).dropna(subset=required_cols)
    if replaced is None:
        latest_changes = materialize(get_latest_changes(latest_changes))
        replaced, _ = split_by_keys(valid_posts, latest_changes.select("id"))
    changed_ids = latest_changes.select("id")

    old_rows = replaced.select(*columns).dropna(subset=required_cols)
    new_rows = (
        latest_changes.filter(~is_delete())
        .select(*columns)
        .dropna(subset=required_cols)
    )
    post_delta = old_rows.withColumn("sign", F.lit(-1)).union(
        new_rows.withColumn("sign", F.lit(1))
    )
    post_delta = materialize(post_delta)

    counts = materialize(
        count_captions_by_user(valid_posts) if counts is None else counts
    )
    user_activity = _activity_before_and_after(counts, post_delta, min_captions)
    affects_sample = F.when(F.col("sign") < 0, F.col("was_active")).otherwise(
        F.col("is_active")
    )
    direct_delta = (
        join_lookup(post_delta, user_activity, "username")
        .filter(affects_sample)
        .select(*columns, "sign")
    )

    activity_changes = user_activity.filter(
        F.col("was_active") != F.col("is_active")
    ).select("username", F.when(F.col("is_active"), 1).otherwise(-1).alias("sign"))
    # Materialize to stop Spark from pushing down the anti join, which would shuffle all posts.
    activity_delta = materialize(
        join_lookup(valid_posts, activity_changes, "username", key_counts=counts)
    )
    activity_delta = activity_delta.join(
        broadcast_if_small(changed_ids), "id", "left_anti"
    )
    return filter_captioned_posts(direct_delta.unionByName(activity_delta))


def sample_actions(delta: DataFrame) -> DataFrame:
    """Return the ``action`` (add, remove or change) for each post whose sample row changed."""
    row = F.struct("username", "desc_image")
    before_after_df = delta.groupBy("id").agg(
        F.max(F.when(F.col("sign") < 0, row)).alias("before"),
        F.max(F.when(F.col("sign") > 0, row)).alias("after"),
    )
    action = (
        F.when(F.isnull("before"), "add")
        .when(F.isnull("after"), "remove")
        .otherwise("change")
    )
    return (
        before_after_df.filter(~F.equal_null("before", "after"))
        .select(
            "id", action.alias("action"), F.coalesce("after", "before").alias("row")
        )
        .select("id", "action", "row.*")
    )


def word_count_delta(delta: DataFrame) -> DataFrame:
    """Return the net change in each word's ``count``, omitting words with no net change."""
    return (
        explode_words(delta, "sign")
        .groupBy(F.col("word").alias("value"))
        .agg(F.sum("sign").alias("count"))
        .filter(F.col("count") != 0)
    )


def _activity_before_and_after(
    counts: DataFrame, post_delta: DataFrame, min_captions: int
) -> DataFrame:
    """Compute the ``was_active`` and ``is_active`` flags for each user in ``post_delta``."""
    prev_count = F.zeroifnull("image_count")
    return materialize(
        post_delta.groupBy("username")
        .agg(F.sum("sign").alias("gain"))
        .join(counts, "username", "left")
        .select(
            "username",
            (prev_count >= min_captions).alias("was_active"),
            (prev_count + F.col("gain") >= min_captions).alias("is_active"),
        )
    )
