"""User feature vectors: the L2-normalized sum of each user's post vectors."""

from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import vectors
from postlens.functions.vectors import FEATURES
from postlens.operators.vocabulary import Vocabulary


def build_user_vectors(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one unit vector per username, omitting users whose vector is all zeros.

    Counts are summed per term first, so row size is bounded by vocabulary size, not post count.
    """
    user_term_counts = (
        vocabulary.vectorize(sample)
        .select("username", F.inline(vectors.vector_entries()))
        .groupBy("username", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("username")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias(
                "entries"
            )
        )
    )
    entries = F.col("entries")
    count_vector = vectors.sparse_vector(
        len(vocabulary), entries["dimension"], entries["value"]
    )
    user_vectors = user_term_counts.select("username", count_vector.alias("counts"))
    return (
        Normalizer(inputCol="counts", outputCol=FEATURES)
        .transform(user_vectors)
        .drop("counts")
    )
