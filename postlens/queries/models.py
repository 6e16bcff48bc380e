"""Alternative clustering, classification and topic models for posts and users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import clusterings
from postlens.operators.lloyd import refine_centers
from postlens.operators.points import as_points, cached
from postlens.operators.sample import materialize_sample_captions
from postlens.operators.topics import TopicMixtures, classify_topics, evaluate_holdout
from postlens.queries.inputs import build_labeled_sample, read, read_text


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the predefined centers, preserving cluster ids and their meaning."""
    labeled, model = build_labeled_sample(spark, data_dir)
    with cached(as_points(labeled)) as points:
        (fit,) = refine_centers(points, [model.centers], min_gain=0)
    weights = fit.centers.to_table(model.vocabulary, posts=fit.counts).dropna(
        subset=["term"]
    )
    return weights.withColumn("rounds", F.lit(fit.iterations))


def cluster_posts_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a very large sample cheaply: fit on a random 10%, then label every post."""
    return clusterings.cluster_on_fraction(
        materialize_sample_captions(read(spark, data_dir), "id")
    )


def cluster_posts_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on TF-IDF features to avoid bias from punctuation, stop words and caption length."""
    return clusterings.cluster_by_tfidf(
        materialize_sample_captions(read(spark, data_dir), "id")
    )


def cluster_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each predefined center's cluster into up to four subclusters."""
    labeled, model = build_labeled_sample(spark, data_dir, "id")
    return clusterings.split_clusters(labeled, len(model.vocabulary))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently posts cluster together across five random initializations."""
    return clusterings.cluster_stability(
        materialize_sample_captions(read(spark, data_dir), "id")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users, rather than individual posts, by word usage."""
    return clusterings.segment_users(
        materialize_sample_captions(read(spark, data_dir), "username")
    )


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hand-labeled posts and predict a topic for every captioned post."""
    return classify_topics(
        read_text(spark, data_dir), read(spark, data_dir, "post_labels")
    )


def topic_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the classifier's precision and recall per topic on held-out labels."""
    return evaluate_holdout(
        topic_classifier(spark, data_dir), read(spark, data_dir, "post_labels")
    )


def caption_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each sampled caption as a mixture of eight topics, for posts that span clusters."""
    sample = materialize_sample_captions(read(spark, data_dir), "id")
    return TopicMixtures.fit(sample).describe(sample)


def caption_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each topic from :func:`caption_topics` by its ten most probable words."""
    return TopicMixtures.fit(
        materialize_sample_captions(read(spark, data_dir), "id")
    ).top_words()
