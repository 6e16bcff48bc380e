"""Cluster audience, trend and drift metrics, computed from labeled posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import utc_month
from postlens.operators.centers import Centers
from postlens.operators.ordering import value_positions
from postlens.workspace import materialize


def user_cluster_mix(labeled_posts: DataFrame) -> DataFrame:
    """Compute ``posts`` and ``share`` per user and cluster; ``is_main`` flags the top cluster."""
    user_window = Window.partitionBy("username")
    return (
        labeled_posts.groupBy("username", "cluster")
        .agg(F.count("*").alias("posts"))
        .withColumn("share", F.col("posts") / F.sum("posts").over(user_window))
        .withColumn(
            "is_main",
            F.row_number().over(user_window.orderBy(F.desc("posts"), "cluster")) == 1,
        )
    )


def cluster_audience(labeled_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate user counts and follower statistics by each user's main cluster and language.

    ``accounts`` must have one row per username. The median is exact.
    """
    members = materialize(
        user_cluster_mix(labeled_posts)
        .filter("is_main")
        .join(accounts, "username")
        .select(F.struct("cluster", "lang").alias("audience"), "followers")
    )
    totals = members.groupBy("audience").agg(
        F.count("*").alias("users"), F.sum("followers").alias("total_followers")
    )
    midpoint = F.col("size") / 2
    medians = (
        value_positions(members, ["audience"], "followers")
        .filter((F.col("first") <= midpoint + 1) & (F.col("last") >= midpoint))
        .groupBy("audience")
        .agg(F.avg("followers").alias("median_followers"))
    )
    return totals.join(medians, "audience", "left").select(
        "audience.*", "users", "total_followers", "median_followers"
    )


def cluster_trend(labeled_posts: DataFrame, centers: Centers) -> DataFrame:
    """Compute posts, users, share and growth per cluster and month, filling gaps with zeros."""
    monthly_counts = materialize(
        labeled_posts.dropna(subset=["created_at"])
        .groupBy(utc_month("created_at").alias("month"), "cluster")
        .agg(F.count("*").alias("posts"), F.count_distinct("username").alias("users"))
    )
    months = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    date_spine = (
        monthly_counts.agg(months.alias("months"))
        .select(F.explode("months").alias("month"))
        .withColumn("cluster", F.explode(F.lit(list(centers.clusters))))
    )
    month_total = F.sum("posts").over(Window.partitionBy("month"))
    prev_month_posts = F.lag("posts").over(
        Window.partitionBy("cluster").orderBy("month")
    )
    return (
        date_spine.join(monthly_counts, ["month", "cluster"], "left")
        .fillna(0)
        .withColumn("share", F.try_divide("posts", month_total))
        .withColumn("growth", F.col("posts") - prev_month_posts)
    )


def cluster_drift(
    old_posts: DataFrame, new_posts: DataFrame, centers: Centers
) -> DataFrame:
    """Compare count, share and mean squared distance per cluster for old and new labeled posts."""
    report = centers.numbers(old_posts.sparkSession)
    for prefix, labeled_posts in (("old", old_posts), ("new", new_posts)):
        count_col = f"{prefix}_count"
        summary = labeled_posts.groupBy("cluster").agg(
            F.count("*").alias(count_col),
            F.avg("sq_distance").alias(f"{prefix}_distance"),
        )
        share = F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy()))
        report = report.join(summary, "cluster", "left").fillna({count_col: 0})
        report = report.withColumn(f"{prefix}_share", share)
    return report.select(
        "cluster",
        "old_count",
        "new_count",
        "old_share",
        "new_share",
        "old_distance",
        "new_distance",
    )
