"""A stored inverted index of caption words, with BM25 keyword search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators.joins import join_lookup
from postlens.operators.ordering import top_per_group
from postlens.operators.partitioning import grouping_partition_count
from postlens.operators.words import estimate_word_partitions
from postlens.sources.stores import Store
from postlens.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Maximum number of query words to push down as a filter for data skipping on the index.
MAX_PUSHDOWN_WORDS = 1_000


def build_index(store: Store, posts: DataFrame) -> None:
    """Overwrite ``postings`` (one row per post and word) and ``index_totals``.

    Postings are sorted by word and ID, so a query reads only the ranges for its words, while a
    very common word is still written by many tasks. The partition count scales with the number of
    words, and each task counts the words in its own posts without another shuffle.
    """
    partitions = estimate_word_partitions(posts)
    docs = posts.repartition(partitions, "id").select(
        "id", text.words("desc_image").alias("words")
    )
    postings = materialize(
        docs.select("id", F.size("words").alias("length"), F.posexplode("words"))
        .groupBy(F.col("col").alias("word"), "id", "length")
        .agg(F.count("*").alias("occurrences"), (F.min("pos") == 0).alias("opens"))
    )
    stats = postings.filter("opens").agg(
        F.count("*").alias("posts"), F.avg("length").alias("mean")
    )
    partitioned = postings.drop("opens").repartitionByRange(partitions, "word", "id")
    store.overwrite("postings", partitioned.sortWithinPartitions("word", "id"))
    store.overwrite("index_totals", stats)


def search_index(store: Store, queries: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top posts per query from ``(search_no, term, weight)`` rows, breaking ties by ID."""
    n_docs, avg_doc_length = store.read("index_totals").first()
    words = queries.select(
        "search_no", "weight", F.explode(text.words("term")).alias("word")
    )
    query_words = words.groupBy("word").agg(
        F.collect_list(F.struct("search_no", "weight")).alias("by")
    )
    query_words = materialize(query_words)

    postings = store.read("postings")
    pushdown_words = [
        row.word
        for row in query_words.select("word").limit(MAX_PUSHDOWN_WORDS + 1).collect()
    ]
    if len(pushdown_words) <= MAX_PUSHDOWN_WORDS:
        postings = postings.filter(F.col("word").isin(pushdown_words))
    matched_words = materialize(
        query_words.join(postings.groupBy("word").count(), "word")
    )
    n_matches = matched_words.agg(F.sum(F.col("count") * F.size("by"))).first()[0] or 0
    partitions = grouping_partition_count(postings, n_matches)

    doc_freq = F.col("count")
    tf = F.col("occurrences")
    idf = F.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - BM25_B + BM25_B * F.col("length") / F.lit(avg_doc_length)
    term_score = (
        F.col("weight") * idf * (BM25_K1 + 1) * tf / (tf + BM25_K1 * length_norm)
    )
    scored = (
        join_lookup(
            postings,
            matched_words,
            "word",
            key_counts=matched_words.select("word", "count"),
            tasks=partitions,
        )
        .select("*", F.inline("by"))
        .select("search_no", "id", term_score.alias("gain"))
        .repartition(partitions, "search_no", "id")
        .groupBy("search_no", "id")
        .agg(F.sum("gain").alias("score"))
    )
    ranked = top_per_group(
        scored, ["search_no"], [F.round("score", 6).desc(), "id"], limit
    )
    return ranked.select("search_no", "rank", "id", "score")
