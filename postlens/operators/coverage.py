"""Reports on data excluded from clustering: inactive users, blank captions, unmatched tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.defaults import MIN_CAPTIONS
from postlens.functions import text, vectors
from postlens.operators.sample import is_active, materialize_sample_captions
from postlens.operators.vocabulary import Vocabulary
from postlens.operators.words import explode_words

THRESHOLDS = (1, 5, 10, 25, 50, 100)

# A post's exclusion reason or its status in the sample. The first matching outcome applies.
OUTCOMES = (
    "no_username",
    "inactive_user",
    "null_caption",
    "blank_caption",
    "zero_vector",
    "usable",
)


def threshold_sweep(
    posts: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the sample's ``users``, ``posts`` and distinct ``words`` at each threshold.

    Only the largest sample is built. A word is in every sample that includes its most active user.
    """
    sample = materialize_sample_captions(
        posts, "username", "image_count", min_captions=min(thresholds)
    )
    activity = F.max("image_count").alias("activity")
    users = sample.groupBy("username").agg(activity, F.count("*").alias("posts"))
    words = explode_words(sample, "image_count").groupBy("word").agg(activity)
    counts = users.selectExpr("activity", "1 AS users", "posts", "0 AS words").union(
        words.selectExpr("activity", "0 AS users", "0 AS posts", "1 AS words")
    )
    cases = {threshold: F.col("activity") >= threshold for threshold in thresholds}
    return _sum_per_case(counts, "min_captions", cases, ["users", "posts", "words"])


def sample_funnel(posts: DataFrame, min_captions: int = MIN_CAPTIONS) -> DataFrame:
    """Count the ``posts`` and distinct ``users`` for each of the ``OUTCOMES``."""
    per_user = posts.groupBy("username").agg(
        F.count("*").alias("rows"),
        F.count("desc_image").alias("image_count"),
        F.count_if(text.has_text("desc_image")).alias("texts"),
    )
    reasons = (
        F.when(F.col("username").isNull(), F.expr("map('no_username', rows)"))
        .when(~is_active(min_captions), F.expr("map('inactive_user', rows)"))
        .otherwise(
            F.expr(
                "map('null_caption', rows - image_count, 'blank_caption', image_count - texts)"
            )
        )
    )
    excluded = per_user.select("username", F.explode(reasons).alias("outcome", "posts"))

    sample = materialize_sample_captions(posts, "username", min_captions=min_captions)
    status = (
        F.when(vectors.is_nonzero(), "usable").otherwise("zero_vector").alias("outcome")
    )
    sampled = (
        Vocabulary.of_sample(sample)
        .vectorize(sample)
        .groupBy("username", status)
        .count()
    )

    is_user = F.col("username").isNotNull() & (F.col("posts") > 0)
    counts = excluded.union(sampled).withColumn("users", is_user.cast("int"))
    cases = {outcome: F.col("outcome") == outcome for outcome in OUTCOMES}
    return _sum_per_case(counts, "outcome", cases, ["posts", "users"])


def ignored_tokens(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count out-of-vocabulary tokens and flag those that would match a term after cleaning."""
    tokenized = sample.select(text.tokens("desc_image").alias("tokens"))

    # Explode a post's tokens followed by its distinct tokens to count both occurrences and posts
    # without shuffling post ids.
    exploded = tokenized.select(
        F.size("tokens").alias("length"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "position", "token"
        ),
    )
    counts = (
        exploded.filter(F.col("token") != "")
        .groupBy("token")
        .agg(
            F.count_if(F.col("position") < F.col("length")).alias("occurrences"),
            F.count_if(F.col("position") >= F.col("length")).alias("posts"),
        )
    )
    terms = F.broadcast(vocabulary.table.select("term"))
    return (
        counts.join(terms, F.col("token") == F.col("term"), "left_anti")
        .withColumn("cleaned", text.clean("token"))
        .join(terms, F.col("cleaned") == F.col("term"), "left")
        .withColumn("recoverable", F.col("term").isNotNull() & (F.col("cleaned") != ""))
        .drop("term")
    )


def _sum_per_case(
    df: DataFrame, label_col: str, cases: dict[object, Column], measures: Sequence[str]
) -> DataFrame:
    """Return one row per case with each measure summed over matching rows, or 0 if none match."""

    def summarize_case(case: object, condition: Column) -> Column:
        sums = [
            F.zeroifnull(F.sum(F.when(condition, F.col(name)))).alias(name)
            for name in measures
        ]
        return F.struct(F.lit(case).alias(label_col), *sums)

    summaries = F.array(
        *[summarize_case(case, condition) for case, condition in cases.items()]
    )
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
