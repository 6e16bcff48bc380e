"""Strict parsing of JSON-lines exports of posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, TimestampType

from postlens.schema import POST_COLUMNS, POST_SCHEMA

# Rejection reasons, in order of precedence.
MALFORMED = "malformed"
BAD_ID = "bad_id"
BAD_FIELD = "bad_field"

# Exported timestamps are UTC, formatted as YYYY-MM-DD HH:MM:SS.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``payload`` into a ``post`` struct and a ``fault`` reason (null if valid).

    Fields are read as variants to preserve their JSON type: a typed read would silently coerce
    ``false`` to the string "false". Unknown fields are ignored and missing fields are null.
    """
    decoded = [_decode(field).alias(field.name) for field in POST_SCHEMA]
    error_flags = [_has_value(name) & F.isnull(f"post.{name}") for name in POST_COLUMNS]
    error_flags.append(F.isnotnull("_parsed.unreadable"))
    rejection_reason = (
        F.when(F.isnull("_fields"), MALFORMED)
        .when(F.isnull("post.id"), BAD_ID)
        .when(F.array_contains(F.array(*error_flags), True), BAD_FIELD)
    )
    return (
        _with_fields(lines)
        .withColumn("post", F.struct(*decoded))
        .withColumn("fault", rejection_reason)
        .drop("_parsed", "_fields")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_parsed`` and ``_fields``, which is null unless the payload is exactly one JSON object.

    Spark's parser ignores whatever follows the first value, so the payload is parsed inside braces
    and inside brackets: trailing text can close one of the two early, but never both.
    """
    fields = ", ".join(f"{name} variant" for name in POST_COLUMNS)
    in_braces = F.concat(F.lit('{"fields":'), "payload", F.lit("}"))
    in_brackets = F.concat(F.lit("["), "payload", F.lit("]"))
    parsed = F.from_json(
        in_braces, f"fields struct<{fields}>, unreadable string", _STRICT_JSON
    )
    is_single_object = (
        F.size(F.from_json(in_brackets, "array<struct<>>", _STRICT_JSON)) == 1
    )
    lines = lines.withColumn("_parsed", parsed)
    return lines.withColumn(
        "_fields", F.when(is_single_object, F.col("_parsed.fields"))
    )


def _has_value(name: str) -> Column:
    return F.isnotnull(f"_fields.{name}") & ~F.is_variant_null(f"_fields.{name}")


def _decode(field: StructField) -> Column:
    """Cast a variant field to its schema type, returning null on a type mismatch."""
    value = F.col(f"_fields.{field.name}")
    if isinstance(field.dataType, LongType):
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))
    text = F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
    if isinstance(field.dataType, TimestampType):
        return F.when(
            text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
        )
    return text
