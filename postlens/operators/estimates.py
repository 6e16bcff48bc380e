"""Summary statistics from sketches and histograms, whose size does not grow with the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.functions.dates import utc_month
from postlens.operators.sample import count_captions_by_user
from postlens.operators.words import explode_words
from postlens.workspace import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Distinct counts use 2**15 HyperLogLog registers, for a standard error of about 0.6%.
DISTINCT_PRECISION = 15

# Per-task word sketches are merged in this many groups, so no single task receives them all.
SKETCH_GROUPS = 256


def estimate_heavy_hitters(posts: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return words with a relative frequency above ``1 / one_in``, each with a count ``estimate``.

    Each group of tasks builds a frequent-items sketch, and their top word counts are summed. A
    sketch with m counters has an error of at most 3.5 / m of its input, and a word outside its top
    n accounts for at most 1 / n. The combined error is below 25% of the threshold, so a cutoff at
    75% of the threshold includes every word above the threshold and none below half of it.
    """
    top_words = F.expr(f"approx_top_k(word, {8 * one_in}, {32 * one_in})")
    groups = materialize(
        explode_words(posts)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)))
        .agg(top_words.alias("top"), F.count("*").alias("words"))
    )
    total = groups.agg(F.sum("words")).scalar()
    return (
        groups.select(F.inline("top").alias("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").alias("estimate"))
        .filter(F.col("estimate") >= 0.75 * total / one_in)
    )


def vocabulary_growth(sample: DataFrame) -> DataFrame:
    """Count posts per month, and estimate monthly distinct words and cumulative words and users."""
    occurrences = sample.dropna(subset=["created_at"]).select(
        utc_month("created_at").alias("month"),
        "username",
        F.posexplode_outer(text.words("desc_image")).alias("position", "word"),
    )
    is_first_in_post = F.zeroifnull("position") == 0

    # Hash usernames because the sketch would skip the empty string, which is a valid username.
    user_hash = F.when(is_first_in_post, F.xxhash64("username"))
    monthly_sketches = occurrences.groupBy("month").agg(
        F.count_if(is_first_in_post).alias("posts"),
        F.hll_sketch_agg("word", DISTINCT_PRECISION).alias("words"),
        F.hll_sketch_agg(user_hash, DISTINCT_PRECISION).alias("users"),
    )
    cumulative = Window.orderBy("month")
    return monthly_sketches.select(
        "month",
        "posts",
        F.hll_sketch_estimate("words").alias("month_words"),
        F.hll_sketch_estimate(F.hll_union_agg("words").over(cumulative)).alias(
            "words_so_far"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(cumulative)).alias(
            "users_so_far"
        ),
    )


def activity_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of ``captions_per_user`` and ``words_per_caption``, including zeros."""
    per_user = count_captions_by_user(posts.dropna(subset=["username"])).select(
        "image_count"
    )
    per_caption = posts.dropna(subset=["desc_image"]).select(
        F.size(text.words("desc_image"))
    )
    return _quantiles("captions_per_user", per_user, percentiles).union(
        _quantiles("words_per_caption", per_caption, percentiles)
    )


def _quantiles(metric: str, values: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute percentiles from a histogram, which is exact and smaller than a sketch would be.

    Counts that sum to n have at most about sqrt(2n) distinct values.
    """
    histogram = (
        values.toDF("value").groupBy(F.col("value").cast("long").alias("value")).count()
    )
    scaled_cumsum = 100 * F.sum("count").over(Window.orderBy("value"))
    histogram = histogram.withColumn(
        "reached", scaled_cumsum / F.sum("count").over(Window.partitionBy())
    )
    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(percentile).alias("pct"),
            F.zeroifnull(F.sum("count")).alias("n"),
            F.min(F.when(F.col("reached") >= percentile, F.col("value"))).alias(
                "estimate"
            ),
        )
        for percentile in percentiles
    ]
    return histogram.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
