"""Frequently co-occurring word pairs in captions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text, vectors
from postlens.operators.vocabulary import Vocabulary
from postlens.operators.words import explode_distinct_words
from postlens.workspace import materialize

# Number of leading words in each strip (caption suffix) that are paired with all subsequent words.
WORDS_PER_STRIP = 32


def frequent_word_pairs(
    sample: DataFrame, inverse_min_support: int = 1000, min_posts: int = 2
) -> DataFrame:
    """Return the frequent word pairs with their post counts and lift.

    A pair must occur in at least ``min_posts`` posts, with support >= ``1 / inverse_min_support``.

    By the Apriori property (Agrawal and Srikant, 1994), a pair can only be frequent if both its
    words are, so infrequent words are pruned first. The number of frequent words is at most
    ``inverse_min_support`` times the average words per caption, regardless of table size. This
    eliminates nearly all pairs from hashtag-heavy captions while keeping the counts exact.
    """
    num_posts = sample.count()
    is_frequent = (F.col("posts") >= min_posts) & (
        F.col("posts") * inverse_min_support >= num_posts
    )
    doc_frequencies = (
        explode_distinct_words(sample).groupBy("word").count().toDF("term", "posts")
    )
    frequent_terms = materialize(doc_frequencies.filter(is_frequent))
    vocabulary = Vocabulary(frequent_terms)
    baskets = vocabulary.vectorize(sample, text.words("desc_image")).select(
        vectors.indices()
    )
    pairs = _count_pairs(baskets).filter(is_frequent)

    term_lookup = vocabulary.table.join(frequent_terms, "term")
    term_lookup = F.broadcast(term_lookup.select("dimension", "term", "posts"))
    for side in ("one", "other"):
        pairs = pairs.join(
            term_lookup.toDF(side, f"{side}_word", f"{side}_posts"), side
        )
    frequency_product = F.col("one_posts").cast("double") * F.col("other_posts")
    return pairs.select(
        F.least("one_word", "other_word").alias("word_a"),
        F.greatest("one_word", "other_word").alias("word_b"),
        "posts",
        (F.col("posts") * float(num_posts) / frequency_product).alias("lift"),
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the ``posts`` whose ascending ``indices`` contain both ``one`` and ``other``.

    Each basket is exploded into strips: suffixes starting at every ``WORDS_PER_STRIP``-th word. A
    strip pairs only its leading words with the rest, so the work for a long caption is linear per
    row and distributed across tasks. Identical strips are aggregated first, so duplicate captions
    are expanded only once.
    """
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("indices"), F.lit(1)), F.lit(WORDS_PER_STRIP)
    )
    strips = (
        baskets.withColumn("start", F.explode(starts))
        .groupBy(F.slice("indices", F.col("start"), F.size("indices")).alias("strip"))
        .count()
    )
    leading_words = F.posexplode(F.slice("strip", 1, WORDS_PER_STRIP)).alias(
        "position", "one"
    )
    subsequent_words = F.explode(
        F.slice("strip", F.col("position") + 2, F.size("strip"))
    ).alias("other")
    return (
        strips.select("*", leading_words)
        .select("one", subsequent_words, "count")
        .groupBy("one", "other")
        .agg(F.sum("count").alias("posts"))
    )
