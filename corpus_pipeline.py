"""Pipeline that turns a table of raw documents into shards of training text.

    spark-submit corpus_pipeline.py /data/corpus /data/shards

The input directory contains the ``documents`` and ``benchmark`` tables. Each stage takes the
session, the previous stage's output and that directory. Stages process the full text, pass through
extra columns regardless of their names, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.decontamination import drop_contaminated
from postlens.llm.language import UNDETERMINED, LanguageModel
from postlens.llm.queries import SHARDS, read, build_standard_mix
from postlens.llm.sharding import assign_shards, write_shards
from postlens.llm.simhash import drop_near_duplicates
from postlens.llm.tables import materialize_table
from postlens.session import session_builder

# Low enough to keep a text that is split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4

# Texts are scored in passages up to this length, weighting each language by its share of the text.
PASSAGE_CHARS = 2_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language.

    The model is trained on ``lang``. If no text is labeled, only the first two filters apply.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = model.identify(
        docs.select(F.struct("*").alias("document"), "text"), PASSAGE_CHARS
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return scored_df.filter(is_known).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the mix weights, using each document at most twice and none without words."""
    return build_standard_mix(docs).rows(shard_column=None)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicate and all-null rows."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output."""
    docs = read(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training a language model."
    )
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="a new folder for the shards")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    write_shards(run(spark, args.source), args.destination)


if __name__ == "__main__":
    main()
