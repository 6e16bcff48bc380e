"""Caption tokenization using built-in Spark expressions.

* *words* are normalized and are counted in the word tables;
* *terms* are words split on embedded tabs and newlines, and form the vocabulary;
* *tokens* are raw and are counted in feature vectors, so ``sky,`` does not match the term ``sky``;
* *pieces* are normalized but not trimmed or filtered, and are counted in cluster profiles.

Whitespace means the six ASCII whitespace characters, which is also what ``\\s`` matches in Spark.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"

# Normalization removes everything except ASCII letters and whitespace. Equivalent to [^a-zA-Z\s],
# which on Java 17 was 2x slower with four threads and over 10x slower with eight.
NON_LETTERS = r"[^\p{Alpha}\s]"

# In normalized text, a word spans the first to the last letter between two spaces.
WORD = r"\S(?:[^ ]*\S)?"


def has_text(caption: Column | str) -> Column:
    """Return whether the caption is non-null and contains a character other than a space."""
    return F.isnotnull(caption) & (F.trim(caption) != "")


def clean(caption: Column | str) -> Column:
    """Lowercase and trim the caption, keeping only ASCII letters and inner whitespace."""
    return F.btrim(_normalize_caption(caption), F.lit(WHITESPACE))


def words(caption: Column | str) -> Column:
    """Extract normalized, non-empty words. Only spaces are delimiters, not tabs or newlines."""
    return F.regexp_extract_all(_normalize_caption(caption), F.lit(WORD), 0)


def pieces(caption: Column | str) -> Column:
    """Split the cleaned caption on every space, keeping empty strings."""
    return F.split(clean(caption), " ")


def terms(word: Column | str) -> Column:
    """Split a word on each whitespace character. Consecutive delimiters yield an empty term."""
    return F.split(word, r"\s")


def tokens(caption: Column | str) -> Column:
    """Lowercase the raw caption and split it on each whitespace character.

    Only trailing empty tokens are dropped. For a non-empty caption this matches MLlib's
    ``Tokenizer``, but it accepts nulls, ignores the JVM locale and stays within Spark codegen.
    """
    trimmed = F.rtrim(caption, F.lit(WHITESPACE))
    return F.when(trimmed == "", F.array()).otherwise(F.split(F.lower(trimmed), r"\s"))


def _normalize_caption(caption: Column | str) -> Column:
    return F.lower(F.regexp_replace(caption, NON_LETTERS, ""))
