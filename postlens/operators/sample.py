"""Build the *sample*: the captioned posts of active users, selected by a deterministic filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.defaults import MIN_CAPTIONS
from postlens.functions import text
from postlens.operators.accounts import distinct_accounts
from postlens.operators.joins import join_lookup
from postlens.operators.partitioning import repartition_if_small
from postlens.workspace import materialize

# Columns for an account's non-null and non-blank caption counts. The underscore prefix avoids
# collisions with the account's own columns.
CAPTION_COUNT_COL = "_captions"
TEXT_COUNT_COL = "_texts"


def aggregate_accounts(posts: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the distinct accounts with their non-null caption counts and any extra aggregates.

    A job that already needs the accounts can derive the active users from these rows without
    rescanning the posts. Pass them in place of the posts with ``tallied=True``.
    """
    return distinct_accounts(
        posts, F.count("desc_image").alias(CAPTION_COUNT_COL), *aggregates
    )


def count_captions_by_user(posts: DataFrame, *, tallied: bool = False) -> DataFrame:
    """Count each username's non-null captions, including blank ones, as ``image_count``."""
    caption_count = (
        F.zeroifnull(F.sum(CAPTION_COUNT_COL)) if tallied else F.count("desc_image")
    )
    return posts.groupBy("username").agg(caption_count.alias("image_count"))


def is_active(min_captions: int = MIN_CAPTIONS) -> Column:
    """Test that a :func:`count_captions_by_user` row has a non-null username and meets the threshold."""
    return F.col("username").isNotNull() & (F.col("image_count") >= min_captions)


def filter_captioned_posts(posts: DataFrame) -> DataFrame:
    """Drop posts whose caption is null, empty or only spaces."""
    return posts.filter(text.has_text("desc_image"))


def get_active_users(
    posts: DataFrame, min_captions: int = MIN_CAPTIONS, *, tallied: bool = False
) -> DataFrame:
    """Materialize the rows of :func:`count_captions_by_user` that meet the threshold."""
    return materialize(
        count_captions_by_user(posts, tallied=tallied).filter(is_active(min_captions))
    )


def sample_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the active users' captioned posts: ``image_count``, then every column of ``posts``.

    Blank captions count towards the threshold before they are dropped, so a user can have fewer
    posts in the result than the threshold requires.
    """
    return _with_image_count(filter_captioned_posts(posts), users)


def sample_accounts(
    posts: DataFrame, users: DataFrame, *, tallied: bool = False
) -> DataFrame:
    """Return the distinct accounts in the sample, deduplicating before the join.

    If ``tallied`` is set, the input must include the ``TEXT_COUNT_COL`` column.
    """
    if tallied:
        return _with_image_count(
            posts.filter(F.col(TEXT_COUNT_COL) > 0).drop(
                CAPTION_COUNT_COL, TEXT_COUNT_COL
            ),
            users,
        )
    return _with_image_count(distinct_accounts(filter_captioned_posts(posts)), users)


def get_partitioned_sample(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the result of :func:`sample_posts`, partitioned for text processing."""
    return repartition_if_small(
        sample_posts(posts, users), users.agg(F.sum("image_count")).first()[0] or 0
    )


def build_active_sample(
    posts: DataFrame,
    min_captions: int = MIN_CAPTIONS,
    account_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the sample for a caption threshold, for steps that read it once.

    Pass the output of :func:`aggregate_accounts`, if available, to avoid an extra scan of the posts.
    """
    source_df = posts if account_counts is None else account_counts
    return get_partitioned_sample(
        posts,
        get_active_users(source_df, min_captions, tallied=account_counts is not None),
    )


def materialize_sample_captions(
    posts: DataFrame, *columns: str, min_captions: int = MIN_CAPTIONS
) -> DataFrame:
    """Materialize the sample's captions and the given columns, for steps that read them twice."""
    return materialize(
        build_active_sample(posts, min_captions).select(*columns, "desc_image")
    )


def _with_image_count(df: DataFrame, users: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, users.toDF("username", "_count"), "username", key_counts=users
    )
    return joined.select(F.col("_count").alias("image_count"), "*").drop("_count")
