"""Caption topic models: supervised classification and unsupervised topic mixtures."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.defaults import CLUSTERS, SEED
from postlens.functions import text, vectors
from postlens.functions.sparse import SparseRows
from postlens.functions.vectors import FEATURES
from postlens.operators.centers import check_model_size
from postlens.operators.joins import fits_broadcast, join_lookup
from postlens.operators.kmeans import RunConfig, fit_kmeans
from postlens.operators.ordering import top_per_group
from postlens.operators.points import aggregate_points, as_points, cached
from postlens.operators.sample import filter_captioned_posts
from postlens.operators.words import (
    count_words,
    explode_words,
    estimate_word_partitions,
)
from postlens.workspace import materialize

# The classifier uses one column per topic, so the number of topics is capped.
MAX_TOPICS = 1_024

# Log probabilities are summed as fixed-point integers so identical captions get identical scores.
_LOG_SCALE = 2**32

# Hash buckets for the mixture model. Hashing keeps the model size fixed without dropping words.
MIXTURE_BUCKETS = 262_144

# Full passes over the posts for the k-means initialization, and again for the EM fit.
MIXTURE_PASSES = 10

# Iterations used to infer a post's topic proportions with the topics held fixed.
_MIXTURE_INFERENCE_STEPS = 15

# Pseudocounts for each topic in a post and each bucket in a topic, to avoid zero probabilities.
_TOPIC_SMOOTHING, _WORD_SMOOTHING = 0.05, 1e-6


def classify_topics(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each captioned post's ``topic`` using Laplace-smoothed naive Bayes on all its words.

    ``labels`` has columns ``(post_id, topic, holdout)``. Holdout labels are ignored. If there are
    no training labels, every topic is null. The model is a table with one row per training word.
    """
    posts = filter_captioned_posts(posts).select("id", "desc_image")
    train_labels = labels.filter(~F.col("holdout") & F.col("topic").isNotNull())
    train = materialize(
        posts.join(train_labels.select(F.col("post_id").alias("id"), "topic"), "id")
    )
    words = text.words("desc_image")
    topic_stats = train.groupBy("topic").agg(F.count("*"), F.sum(F.size(words)))
    topic_stats = sorted(topic_stats.limit(MAX_TOPICS + 1).collect())
    if len(topic_stats) > MAX_TOPICS:
        raise ValueError(f"the labels name more than {MAX_TOPICS} topics")
    if not topic_stats:
        return posts.select("id", F.lit(None).cast("string").alias("topic"))
    topics, posts_per_topic, words_per_topic = map(list, zip(*topic_stats))

    counts = F.array(*(F.count_if(F.col("topic") == topic) for topic in topics)).alias(
        "counts"
    )
    word_counts = materialize(explode_words(train, "topic").groupBy("word").agg(counts))
    n_words = word_counts.count()
    log_likelihoods = F.zip_with(
        "counts",
        F.lit(words_per_topic),
        lambda n, total: _scaled_log((n + 1) / (total + n_words)),
    )
    # Priors are keyed by the empty string, a sentinel that no caption has and each post gets once.
    log_priors = posts.sparkSession.range(1).select(
        F.lit(""), F.transform(F.lit(posts_per_topic), _scaled_log)
    )
    model = materialize(
        word_counts.select("word", log_likelihoods.alias("logs")).union(log_priors)
    )

    log_scores = F.array(*(F.sum(F.col("logs")[i]) for i in range(len(topics))))
    scored = (
        _join_word_likelihoods(posts, model).groupBy("id").agg(log_scores.alias("sums"))
    )
    return scored.select("id", F.get(F.lit(topics), _argmax("sums")).alias("topic"))


def evaluate_holdout(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return per-topic precision and recall on the holdout labels, with the underlying counts."""
    holdout = labels.filter(F.col("holdout") & F.col("topic").isNotNull())
    joined = predictions.join(
        holdout.selectExpr("post_id AS id", "topic AS truth"), "id"
    )
    indicators = F.expr("stack(2, truth, 1, 0, int(topic <=> truth), topic, 0, 1, 0)")
    count_columns = ["given", "predicted", "correct"]
    return (
        joined.select(indicators.alias("topic", *count_columns))
        .dropna()
        .groupBy("topic")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumn("precision", F.try_divide("correct", "predicted"))
        .withColumn("recall", F.try_divide("correct", "given"))
    )


@dataclass(frozen=True, eq=False)
class TopicMixtures:
    """Smoothed probabilistic latent semantic analysis of cleaned words (Hofmann, 1999).

    Fitting is deterministic: each pass reads every post and word and is independent of
    partitioning, so the same posts and seed produce the same topics with the same indices.
    """

    word_counts: DataFrame
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: DataFrame,
        topics: int = CLUSTERS,
        seed: int = SEED,
        buckets: int = MIXTURE_BUCKETS,
        passes: int = MIXTURE_PASSES,
    ) -> "TopicMixtures":
        """Fit topics to a materialized sample using expectation maximization (EM)."""
        check_model_size(topics, buckets)
        hashed = _hash_features(sample, text.words("desc_image"), buckets)
        hashed = materialize(hashed.select(FEATURES)).filter(vectors.is_nonzero())
        probabilities = _start(hashed, RunConfig(topics, seed), buckets, passes)
        with cached(as_points(hashed)) as points:
            for _ in range(passes):
                expected_counts = aggregate_points(
                    points,
                    probabilities.size,
                    _accumulate_expected_counts,
                    probabilities,
                )
                probabilities = _normalize_topic_weights(
                    expected_counts.reshape(topics, buckets)
                )
        return cls(count_words(sample), probabilities)

    def describe(self, posts: DataFrame) -> DataFrame:
        """Return each post's topic proportions (``mixture``) and dominant topic (``main_topic``).

        Also returns that topic's proportion (``main_share``) and three most probable words
        (``main_words``). Posts without words get a uniform mixture and a null main topic.
        """
        topics, buckets = self.probabilities.shape
        top_rows = sorted(self.top_words(3).collect())
        words = [
            [row.word for row in top_rows if row.topic == topic]
            for topic in range(topics)
        ]
        probs_bc = posts.sparkSession.sparkContext.broadcast(self.probabilities)

        @F.arrow_udf("array<double>")
        def infer_mixture(indices: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array(
                list(
                    _infer_topic_mixtures(SparseRows(indices, values), probs_bc.value)[
                        0
                    ].T
                )
            )

        main_topic = F.when(vectors.is_nonzero(), _argmax("mixture"))
        return (
            _hash_features(posts, text.words("desc_image"), buckets)
            .withColumn("mixture", infer_mixture(vectors.indices(), vectors.values()))
            .select("id", "mixture", main_topic.alias("main_topic"))
            .withColumn("main_share", F.get("mixture", "main_topic"))
            .withColumn(
                "main_words",
                F.get(F.lit(words).cast("array<array<string>>"), "main_topic"),
            )
        )

    def top_words(self, limit: int = 10) -> DataFrame:
        """Return each topic's most probable words as ``(topic, rank, word, probability)``.

        On a hash collision, words split the bucket's probability in proportion to their counts.
        """
        probs_bc = self.word_counts.sparkSession.sparkContext.broadcast(
            self.probabilities
        )

        @F.arrow_udf("array<double>")
        def get_topic_probs(buckets: pa.Array) -> pa.Array:
            return pa.array(list(probs_bc.value[:, buckets.to_numpy()].T))

        hashed = _hash_features(
            self.word_counts, F.array("value"), self.probabilities.shape[1]
        )
        words = hashed.select("value", "count", vectors.indices()[0].alias("bucket"))
        bucket_share = F.col("count") / F.sum("count").over(
            Window.partitionBy("bucket")
        )
        scored = (
            words.select(
                F.col("value").alias("word"), "bucket", bucket_share.alias("share")
            )
            .select(
                "word",
                "share",
                F.posexplode(get_topic_probs("bucket")).alias("topic", "whole"),
            )
            .withColumn("probability", F.round(F.col("share") * F.col("whole"), 12))
        )
        ranked = top_per_group(
            scored, ["topic"], [F.desc("probability"), "word"], limit
        )
        return ranked.select("topic", "rank", "word", "probability")


def _join_word_likelihoods(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Join each post's words to the model, partitioned by ``id`` into size-bounded partitions."""
    partitions = estimate_word_partitions(posts)
    word = F.explode(F.array_append(text.words("desc_image"), "")).alias("word")
    if fits_broadcast(model):
        return (
            posts.repartition(partitions, "id")
            .select("id", word)
            .join(F.broadcast(model), "word")
        )
    joined = join_lookup(posts.select("id", word), model, "word", tasks=partitions)
    return joined.repartition(partitions, "id")


def _scaled_log(value: Column) -> Column:
    return F.rint(F.log(value) * _LOG_SCALE).cast("long")


def _argmax(array_col: str) -> Column:
    return F.array_position(array_col, F.array_max(array_col)).cast("int") - 1


def _hash_features(df: DataFrame, words: Column, buckets: int) -> DataFrame:
    hasher = HashingTF(numFeatures=buckets, inputCol="_words", outputCol=FEATURES)
    return hasher.transform(df.withColumn("_words", F.coalesce(words, F.array()))).drop(
        "_words"
    )


def _start(
    hashed: DataFrame, config: RunConfig, buckets: int, passes: int
) -> np.ndarray:
    """Initialize topics from the k-means centers of the posts' L2-normalized TF-IDF vectors."""
    weights = np.zeros((config.k, buckets))
    if not hashed.isEmpty():
        counts = hashed.toDF("counts")
        tfidf = (
            IDF(inputCol="counts", outputCol="weights").fit(counts).transform(counts)
        )
        normalized = Normalizer(inputCol="weights", outputCol=FEATURES).transform(tfidf)
        (centers,) = fit_kmeans(as_points(normalized), buckets, [config], passes)
        weights[: len(centers.clusters)] = centers.weights
    return _normalize_topic_weights(weights)


def _normalize_topic_weights(weights: np.ndarray) -> np.ndarray:
    smoothed = weights + _WORD_SMOOTHING
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _infer_topic_mixtures(
    rows: SparseRows, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return topic proportions per post and expected counts per entry, with topics on axis 0."""
    likelihoods = probabilities[:, rows.dimensions]
    mixtures = np.full((len(probabilities), rows.count), 1 / len(probabilities))
    sum_by_post = partial(np.bincount, rows.rows, minlength=rows.count)
    for _ in range(_MIXTURE_INFERENCE_STEPS):
        expected_counts = likelihoods * mixtures[:, rows.rows]
        expected_counts *= rows.values / expected_counts.sum(axis=0)
        mixtures = (
            np.array([sum_by_post(counts) for counts in expected_counts])
            / _TOPIC_SMOOTHING
            + 1
        )
        mixtures /= mixtures.sum(axis=0)
    return mixtures, expected_counts


def _accumulate_expected_counts(
    total: np.ndarray, probabilities: np.ndarray, batches
) -> None:
    for batch in batches:
        rows = SparseRows.of(batch)
        expected_counts = (
            _infer_topic_mixtures(rows, probabilities)[1]
            * batch["copies"].to_numpy()[rows.rows]
        )
        for topic_totals, counts in zip(
            total.reshape(probabilities.shape), expected_counts
        ):
            np.add.at(topic_totals, rows.dimensions, counts)
