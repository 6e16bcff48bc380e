"""Approximate queries for exploring the data before running an exact job."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import estimates
from postlens.operators.neighbors import find_nearest_users
from postlens.operators.sample import build_active_sample, materialize_sample_captions
from postlens.operators.users import build_user_vectors
from postlens.operators.vocabulary import Vocabulary
from postlens.queries.inputs import read, read_text


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the words that account for over 0.1% of all words in captions."""
    return estimates.estimate_heavy_hitters(read_text(spark, data_dir))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct words and users, to predict when the vocabulary will fill up."""
    return estimates.vocabulary_growth(build_active_sample(read(spark, data_dir)))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of captions per user and words per caption.

    Useful for choosing the activity threshold.
    """
    return estimates.activity_quantiles(read_text(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per user among active users, based on captions."""
    sample = materialize_sample_captions(read(spark, data_dir), "username")
    return find_nearest_users(build_user_vectors(sample, Vocabulary.of_sample(sample)))
