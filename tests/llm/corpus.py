"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"],
    "bb": ["sch", "ung", "ei", "ch", "ü", "tz", "ber", "ge"],
    "cc": ["да", "не", "по", "ст", "ов", "ка", "ли", "ру"],
}

# Column names that the operators use for intermediate results.
CONFLICTING_COLUMNS = (
    "doc version key tile root record part parts base draw starts removed content size order "
    "place offset label leaks all keys values node line document fingerprint"
).split()


def random_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    word_lengths = (rng.randint(2, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=n)) for n in word_lengths)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, lang="aa", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def numbered(texts: Iterable[str | None]) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_doc = make_document(9_001, random_text("twice", 60))
    return [
        (None,) * 5,
        make_document(9_002, None),
        make_document(9_003, "", source=None),
        make_document(9_004, " \t\n\x0b\f\r", lang=None),
        make_document(9_005, "12 34 ..."),
        make_document(None, random_text("no id", 50)),
        make_document(None, random_text("no id either", 50, "bb"), "bb", ""),
        duplicate_doc,
        duplicate_doc,
        make_document(9_001, random_text("same id", 45)),
        make_document(-7, "É İ \x00 😀 漢字 ß"),
        make_document(2**62, random_text("long", 70_000)),
    ]


def table(rows: Sequence[tuple], schema: pa.Schema = SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each set to its own name, and a map column with a dotted name."""
    extended_df = docs_df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
    return extended_df.withColumn("meta.data", F.create_map(F.lit("a"), F.lit(1)))


def conflicting_columns_preserved(rows: Sequence, *excluded: str) -> bool:
    return all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in excluded
    )


def write(folder, documents: Sequence[tuple], **extra_tables: pa.Table) -> str:
    for name, arrow_table in {"documents": table(documents), **extra_tables}.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def edit_distances(
    pattern: Sequence, text: Sequence, anywhere: bool = False
) -> list[int]:
    """Return the last row of the Levenshtein matrix. ``anywhere`` lets a match start at any offset."""
    row = [0 if anywhere else column for column in range(len(text) + 1)]
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (symbol != text_symbol),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def find_connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to its connected component by comparing all pairs."""
    components = []
    for node in set(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ]
        components.append(frozenset({node}).union(*adjacent))
    return {node: component for component in components for node in component}
