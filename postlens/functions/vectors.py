"""Spark SQL expressions for working with MLlib sparse vectors without densifying them."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Sparse feature vector column. The underscore prefix avoids collisions with source columns.
FEATURES = "_features"

_SPARSE_VECTOR_TYPE = 0


def indices() -> Column:
    """Return the feature vector's active indices in ascending order."""
    return F.unwrap_udt(FEATURES)["indices"].alias("indices")


def values() -> Column:
    """Return the feature vector's values, aligned with :func:`indices`."""
    return F.unwrap_udt(FEATURES)["values"].alias("values")


def vector_entries() -> Column:
    """Return the feature vector as an array of ``(dimension, value)`` structs."""
    return F.arrays_zip(indices(), values()).cast(
        "array<struct<dimension:int, value:double>>"
    )


def is_nonzero() -> Column:
    """Return whether the feature vector has any non-zero value."""
    return F.size(F.array_remove(values(), 0.0)) > 0


def sparse_vector(size: int, dimensions: Column, weights: Column) -> Column:
    """Build an MLlib sparse vector from ascending dimension indices and their weights.

    Spark SQL has no sparse vector constructor, so this round-trips through JSON.
    """
    vector_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
        F.lit(size).alias("size"),
        dimensions.alias("indices"),
        weights.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]
