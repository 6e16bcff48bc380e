"""Cluster content profiles. The input is *labeled* posts: posts with a ``cluster`` column.

A table with one row per cluster is smaller than the centers, whose size is already validated, so
such tables are broadcast or aggregated in a single task without a size check.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text, vectors
from postlens.functions.shares import share_difference
from postlens.operators.ordering import top_per_group, value_positions
from postlens.operators.vocabulary import Vocabulary
from postlens.operators.words import explode_distinct_words


def cluster_sizes(labeled: DataFrame) -> DataFrame:
    """Count the ``posts`` in each cluster."""
    return labeled.groupBy("cluster").agg(F.count("*").alias("posts"))


def explode_cluster_words(labeled: DataFrame, *columns: str) -> DataFrame:
    """Explode captions into one row per ``word``, including empty tokens (see ``text.pieces``)."""
    return labeled.select(
        "cluster", *columns, F.explode(text.pieces("desc_image")).alias("word")
    )


def cluster_word_counts(labeled: DataFrame) -> DataFrame:
    """Return the ``count`` of :func:`explode_cluster_words` rows per cluster and word."""
    return explode_cluster_words(labeled).groupBy("cluster", "word").count()


def cluster_words(labeled: DataFrame) -> DataFrame:
    """Return each cluster's ``words``, most frequent first, and their ``counts`` in the same order.

    Spark limits a row to 2 GB, or about 60 million distinct words. Use
    :func:`cluster_word_counts` for clusters that may have more.
    """
    return word_lists(cluster_word_counts(labeled))


def word_lists(word_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`cluster_word_counts` rows into the array format of :func:`cluster_words`."""
    entry = F.struct((-F.col("count")).alias("place"), "word", "count")
    return (
        word_counts.groupBy("cluster")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr("cluster", "entries.word AS words", "entries.count AS counts")
    )


def cluster_means(labeled: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each non-zero term ``weight`` in each cluster's mean vector, with its size in ``posts``."""
    return (
        labeled.select("cluster", F.inline(vectors.vector_entries()))
        .groupBy("cluster", "dimension")
        .agg(F.sum("value").alias("total"))
        .join(F.broadcast(cluster_sizes(labeled)), "cluster")
        .join(F.broadcast(vocabulary.table), "dimension")
        .select(
            "cluster",
            "term",
            (F.col("total") / F.col("posts")).alias("weight"),
            "posts",
        )
    )


def cluster_keywords(labeled: DataFrame, limit: int = 10) -> DataFrame:
    """Return each cluster's top words by relative document frequency inside it minus outside it."""
    sizes = cluster_sizes(labeled).select(
        "cluster",
        F.col("posts").alias("inside"),
        (F.sum("posts").over(Window.partitionBy()) - F.col("posts")).alias("outside"),
    )
    scored = (
        explode_distinct_words(labeled, "cluster")
        .groupBy("cluster", "word")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "elsewhere",
            F.sum("posts").over(Window.partitionBy("word")) - F.col("posts"),
        )
        .join(F.broadcast(sizes), "cluster")
        .withColumn(
            "score", share_difference("posts", "inside", "elsewhere", "outside")
        )
    )
    top_words = top_per_group(scored, ["cluster"], [F.desc("score"), "word"], limit)
    return top_words.select("cluster", "rank", "word", "posts", "score")


def cluster_exemplars(labeled: DataFrame, limit: int = 5) -> DataFrame:
    """Return the distinct captions nearest each cluster's center, most frequent first on ties."""
    captions = labeled.groupBy("cluster", "desc_image").agg(
        F.min("id").alias("id"),
        F.count("*").alias("posts"),
        F.min("sq_distance").alias("sq_distance"),
    )
    exemplars = top_per_group(
        captions, ["cluster"], ["sq_distance", F.desc("posts"), "id"], limit
    )
    return exemplars.select(
        "cluster", "rank", "id", "desc_image", "posts", "sq_distance"
    )


def cluster_outliers(labeled: DataFrame, percentile: int = 95) -> DataFrame:
    """Return the posts whose squared distance exceeds their cluster's exact percentile, ``cutoff``."""
    scaled_rank = F.col("size") * percentile
    cutoffs = (
        value_positions(labeled, ["cluster"], "sq_distance")
        .filter(
            ((F.col("first") - 1) * 100 < scaled_rank)
            & (F.col("last") * 100 >= scaled_rank)
        )
        .select("cluster", F.col("sq_distance").alias("cutoff"))
    )
    return labeled.join(F.broadcast(cutoffs), "cluster").filter("sq_distance > cutoff")
