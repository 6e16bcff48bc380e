"""Vocabulary selection and bag-of-words vectorization."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.defaults import VOCABULARY_SIZE
from postlens.functions import text, vectors
from postlens.functions.vectors import FEATURES
from postlens.operators.ordering import value_positions
from postlens.operators.words import count_words, explode_distinct_words
from postlens.workspace import materialize

# The vocabulary is broadcast to every executor, so its size is capped. A full one is about 4 MB.
MAX_VOCABULARY_BYTES = 256 * 1024**2

# Maximum number of candidates a single task sorts to select the most frequent terms.
MAX_SORTED_TERMS = 4_194_304

# Per-term overhead of Arrow's string offset buffer.
_OFFSET_BYTES = 4


def get_top_terms(frequencies: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent ``(term, frequency)`` rows, breaking ties by term.

    Each partition sends its top rows to a single task. If that could exceed ``MAX_SORTED_TERMS``,
    the cutoff frequency is first found from a histogram, and terms tied at the cutoff are ranked
    across tasks. The histogram is small: n occurrences yield at most sqrt(2n) distinct frequencies.
    """
    partitions = int(frequencies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if partitions * size > MAX_SORTED_TERMS:
        frequencies = _filter_by_frequency_cutoff(materialize(frequencies), size)
    return frequencies.orderBy(F.desc("frequency"), "term").limit(size)


def rank_terms(word_counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent terms in ``word_counts`` as ``(term_index, term, frequency)``."""
    terms = word_counts.select(F.explode(text.terms("value")).alias("term"), "count")
    top_terms = get_top_terms(
        terms.groupBy("term").agg(F.sum("count").alias("frequency")), size
    )

    # This window is unpartitioned, but it only runs over the top terms.
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), "term"))
    return top_terms.select((rank - 1).alias("term_index"), "term", "frequency")


class Vocabulary:
    """A fixed set of terms, each mapped to one vector dimension.

    Dimensions follow the input order of the terms. Stored outputs reference terms, not indices.
    """

    def __init__(self, terms: DataFrame):
        """Collect a ``term`` column of distinct terms, rejecting oversized input before a full collect."""
        self.spark = terms.sparkSession
        preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
        offset = F.zeroifnull(
            F.sum(F.octet_length("term") + _OFFSET_BYTES).over(preceding_rows)
        )
        capped = terms.select("term", offset.alias("used")).filter(
            f"used <= {MAX_VOCABULARY_BYTES}"
        )
        self.terms = (
            capped.select("term").toArrow()["term"].combine_chunks().cast(pa.string())
        )
        if self.terms.nbytes > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a vocabulary cannot take more than {MAX_VOCABULARY_BYTES} bytes"
            )
        if pc.any(pc.match_substring(self.terms, " ")).as_py():
            raise ValueError("a term cannot contain a space")
        self._counter = _build_count_vectorizer(self.spark, self.terms.to_pylist())

    @classmethod
    def of_sample(cls, sample: DataFrame, size: int = VOCABULARY_SIZE) -> "Vocabulary":
        """Build the clustering vocabulary from the sample's most frequent terms."""
        return cls(rank_terms(count_words(sample), size))

    @classmethod
    def of_common_words(
        cls, posts: DataFrame, size: int = VOCABULARY_SIZE
    ) -> "Vocabulary":
        """Build a vocabulary by document frequency, for models that count words, not tokens."""
        doc_frequencies = explode_distinct_words(posts).groupBy("word").count()
        return cls(get_top_terms(doc_frequencies.toDF("term", "frequency"), size))

    def __len__(self) -> int:
        return len(self.terms)

    def required(self) -> "Vocabulary":
        """Return this vocabulary for fitting, or raise ``ValueError`` if it is empty."""
        if not self:
            raise ValueError("nothing to cluster: the sample is empty or has no words")
        return self

    @cached_property
    def table(self) -> DataFrame:
        """The ``(dimension, term)`` lookup table. Its size is validated, so it can be broadcast."""
        dimensions = np.arange(len(self), dtype=np.int32)
        arrow_table = pa.table({"dimension": dimensions, "term": self.terms})
        return self.spark.createDataFrame(arrow_table)

    def vectorize(self, posts: DataFrame, tokens: Column | None = None) -> DataFrame:
        """Add a sparse term-count vector to each post, without a shuffle.

        ``tokens`` is the array to count and defaults to the raw caption's tokens. Out-of-vocabulary
        tokens are ignored, so ``sky,`` is not counted as ``sky`` unless captions are cleaned first.
        """
        tokens = text.tokens("desc_image") if tokens is None else tokens
        result = self._counter.transform(
            posts.withColumn("_items", F.coalesce(tokens, F.array()))
        )
        return result.drop("_items")

    def term_counts(self, vectorized: DataFrame, *columns: str) -> DataFrame:
        """Explode vectors into ``(*columns, term, tf)``. A zero vector yields one null-term row."""
        return (
            vectorized.select(*columns, F.inline_outer(vectors.vector_entries()))
            .join(F.broadcast(self.table), "dimension", "left")
            .select(
                *columns, "term", F.coalesce("value", F.lit(0)).cast("int").alias("tf")
            )
        )


def _filter_by_frequency_cutoff(frequencies: DataFrame, size: int) -> DataFrame:
    if frequencies.count() <= size:
        return frequencies
    frequency = F.col("frequency")
    histogram = frequencies.groupBy("frequency").count()
    preceding_count = F.sum("count").over(Window.orderBy(frequency.desc())) - F.col(
        "count"
    )
    top_bins = histogram.withColumn("ahead", preceding_count).filter(
        F.col("ahead") < size
    )
    cutoff, n_above_cutoff = top_bins.agg(F.min(frequency), F.max("ahead")).first()
    ties = value_positions(
        frequencies.filter(frequency == cutoff), ["frequency"], "term"
    )
    selected_ties = ties.filter(F.col("first") <= size - n_above_cutoff).select(
        "term", "frequency"
    )
    return frequencies.filter(frequency > cutoff).unionByName(selected_ties)


def _build_count_vectorizer(
    spark: SparkSession, terms: list[str]
) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel``, passing all terms to the JVM in a single call.

    ``from_vocabulary`` makes one call per term, which takes over a minute for a full vocabulary.
    """
    jvm = spark._jvm
    if terms:
        java_terms = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(terms), -1)
    else:
        java_terms = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0)
    java_model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(
        "vocabulary", java_terms
    )
    return CountVectorizerModel(java_model).setInputCol("_items").setOutputCol(FEATURES)
