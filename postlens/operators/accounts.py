"""Account tables derived from the denormalized account attributes on each post."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ordering import with_range_slices
from postlens.schema import ACCOUNT_ATTRIBUTES, PER_POST_COLUMNS
from postlens.workspace import materialize


def distinct_accounts(posts: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Drop the post-level columns and deduplicate on the remaining ones.

    A user whose attributes vary has multiple rows. ``agg_exprs`` aggregate over each row's posts.
    """
    accounts = posts.drop(*PER_POST_COLUMNS)
    if not agg_exprs:
        return accounts.distinct()
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in accounts.columns]
    return posts.groupBy(*quoted_cols).agg(*agg_exprs)


def account_observations(posts: DataFrame, source: int = 0) -> DataFrame:
    """Extract each post's account attributes as structs that sort from oldest to newest.

    Observations are ordered by ``updated_at`` (nulls first), then ``id``, then the ``source``
    index. A null attribute does not count as an observation.
    """
    order_cols = ["updated_at", "id", F.lit(source).alias("source")]
    observation_cols = [
        F.when(
            F.col(name).isNotNull(), F.struct(*order_cols, F.col(name).alias("value"))
        ).alias(name)
        for name in ACCOUNT_ATTRIBUTES
    ]
    valid_posts = posts.filter(F.col("username").isNotNull())
    return valid_posts.select(
        "username", *observation_cols, F.col("updated_at").alias("last_seen")
    )


def latest_observations(observations: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per user with each attribute's latest observation, plus any ``agg_exprs``.

    The output has the same schema as the input, so results can be merged idempotently and in any
    order.
    """
    latest_exprs = [
        F.max(name).alias(name) for name in (*ACCOUNT_ATTRIBUTES, "last_seen")
    ]
    return observations.groupBy("username").agg(*latest_exprs, *agg_exprs)


def observed_values(observations: DataFrame) -> DataFrame:
    """Replace each observation struct with its value, dropping the ordering fields."""
    return observations.withColumns(
        {name: F.col(name)["value"] for name in ACCOUNT_ATTRIBUTES}
    )


def latest_attributes(posts: DataFrame) -> DataFrame:
    """Return one row per user with each attribute's latest non-null value and ``last_seen``."""
    return observed_values(latest_observations(account_observations(posts)))


def current_accounts(posts: DataFrame) -> DataFrame:
    """Return :func:`latest_attributes` plus ``variants``, the count of distinct attribute sets."""
    variants = (
        posts.groupBy("username", *ACCOUNT_ATTRIBUTES)
        .agg(F.max(F.struct("updated_at", "id")).alias("last_post"))
        .select("*", "last_post.*")
    )
    variant_count = F.count("*").alias("variants")
    return observed_values(
        latest_observations(account_observations(variants), variant_count)
    )


def account_history(posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per run of consecutive posts with equal attributes.

    A single user's posts may not fit in one task, so runs are detected within range slices. Runs
    that span slice boundaries are then merged using one summary row per slice.
    """
    valid_posts = posts.dropna(subset=["username", "updated_at"]).select(
        "username",
        "updated_at",
        "id",
        F.struct(*ACCOUNT_ATTRIBUTES).alias("attributes"),
    )
    runs = materialize(
        _runs_within_slices(
            with_range_slices(valid_posts, ["username", "updated_at", "id"])
        )
    )
    version = (F.col("versions_before") + F.col("run")).cast("int").alias("version")
    return (
        runs.join(_slice_boundaries(runs), ["username", "slice"])
        .groupBy(
            "username", version, *[f"attributes.{name}" for name in ACCOUNT_ATTRIBUTES]
        )
        .agg(
            F.min("start").alias("valid_from"),
            F.max_by(F.coalesce("next_start", "next_slice_start"), "slice").alias(
                "valid_to"
            ),
            F.sum("posts").alias("posts"),
        )
    )


def _runs_within_slices(posts: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("username", "slice")
    ordered_window = slice_window.orderBy("updated_at", "id")
    has_changed = ~F.col("attributes").eqNullSafe(
        F.lag("attributes").over(ordered_window)
    )
    return (
        posts.withColumn("changed", has_changed.cast("int"))
        .withColumn("run", F.sum("changed").over(ordered_window))
        .groupBy("username", "slice", "run", "attributes")
        .agg(F.min("updated_at").alias("start"), F.count("*").alias("posts"))
        .withColumn("next_start", F.lead("start").over(slice_window.orderBy("run")))
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the version offset and the next slice's start time for each user and slice."""
    slice_stats = runs.groupBy("username", "slice").agg(
        F.max("run").alias("runs"),
        F.min("start").alias("start"),
        F.min_by("attributes", "run").alias("opening"),
        F.max_by("attributes", "run").alias("closing"),
    )
    user_window = Window.partitionBy("username").orderBy("slice")
    spans_boundary = F.col("closing").eqNullSafe(F.lead("opening").over(user_window))
    return slice_stats.withColumn(
        "ended", F.col("runs") - spans_boundary.cast("int")
    ).select(
        "username",
        "slice",
        (F.sum("ended").over(user_window) - F.col("ended")).alias("versions_before"),
        F.lead("start").over(user_window).alias("next_slice_start"),
    )
