"""Post schema and column validation. A post's *caption* is the ``desc_image`` column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POST_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("username", StringType()),
        StructField("desc_image", StringType()),
        StructField("source_image", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("lang", StringType()),
        StructField("full_name", StringType()),
        StructField("followers", LongType()),
    ]
)
POST_COLUMNS = tuple(POST_SCHEMA.fieldNames())

# Post-level columns. All other columns describe the author's account.
PER_POST_COLUMNS = ("id", "desc_image", "source_image", "created_at", "updated_at")
ACCOUNT_ATTRIBUTES = ("lang", "full_name", "followers")


def check_columns(
    posts: DataFrame, required: Iterable[str], reserved: Iterable[str] = ()
) -> None:
    """Fail fast if a required column is missing or a column name is reserved for job output."""
    missing = [name for name in required if name not in posts.columns]
    if missing:
        raise ValueError(f"posts lack required columns: {', '.join(missing)}")
    conflicting = [name for name in reserved if name in posts.columns]
    if conflicting:
        raise ValueError(
            f"posts already have columns that the job adds: {', '.join(conflicting)}"
        )
