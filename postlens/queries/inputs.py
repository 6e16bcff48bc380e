"""Shared I/O and model helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.centers import Centers
from postlens.operators.partitioning import repartition_if_small
from postlens.operators.sample import materialize_sample_captions
from postlens.operators.vocabulary import Vocabulary
from postlens.plans.model import CaptionModel
from postlens.sources.stores import ParquetStore
from postlens.workspace import new_folder, ship_package


def read(spark: SparkSession, data_dir: str, table: str = "posts") -> DataFrame:
    """Ship this package to the executors and read a Parquet table from ``data_dir``."""
    ship_package(spark)
    return ParquetStore(spark, data_dir).read(table)


def read_text(spark: SparkSession, data_dir: str, table: str = "posts") -> DataFrame:
    """Read a table and repartition it if needed to parallelize text processing."""
    df = read(spark, data_dir, table)
    return repartition_if_small(df, df.count())


def new_store(spark: SparkSession, label: str) -> ParquetStore:
    """Create an empty Parquet store for a job's output tables."""
    return ParquetStore(spark, new_folder(spark, label))


def write_and_read_back(table: str, df: DataFrame) -> DataFrame:
    """Write a result table to a new store and read it back."""
    store = new_store(df.sparkSession, table)
    store.overwrite(table, df)
    return store.read(table)


def build_keyword_model(
    spark: SparkSession, data_dir: str, sample: DataFrame
) -> CaptionModel:
    """Build a model from the sample's vocabulary and the predefined ``start_centers`` table."""
    vocabulary = Vocabulary.of_sample(sample)
    centers_df = read(spark, data_dir, "start_centers").withColumnRenamed(
        "cluster_no", "cluster"
    )
    return CaptionModel(vocabulary, Centers.from_table(centers_df, vocabulary))


def build_labeled_sample(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, CaptionModel]:
    """Label the sampled captions with the model from :func:`build_keyword_model`.

    Return the labeled sample, including ``columns``, and the model.
    """
    sample = materialize_sample_captions(read(spark, data_dir), *columns)
    model = build_keyword_model(spark, data_dir, sample)
    return model.label(sample), model
