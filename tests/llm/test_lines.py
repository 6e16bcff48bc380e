"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm import lines, queries
from postlens.llm.lines import drop_repeated_lines
from postlens.llm.segments import (
    probe_keys,
    probes,
    get_remainders,
    split_oversized_buckets,
)
from tests.llm import corpus


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", "x", "é", "😀"])
            + line[position + rng.randrange(2) :]
        )
    return line


def reference_dedup(rows, max_edits: int, min_length: int) -> list[tuple]:
    def is_near_duplicate(a: str, b: str) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return comparable and corpus.edit_distances(a, b)[-1] <= max_edits

    groups = corpus.find_connected_components(
        (line for row in rows for line in row[1].split("\n")), is_near_duplicate
    )
    first_seen, results = {}, []
    for doc_id, text, *_ in sorted(rows):
        retained, removed = [], []
        for position, line in enumerate(text.split("\n")):
            if line.strip() and groups[line] in first_seen:
                removed.append((position, *first_seen[groups[line]]))
            else:
                first_seen[groups[line]] = doc_id, position
                retained.append(line)
        results.append((doc_id, "\n".join(retained), removed))
    return results


@settings(max_examples=500, deadline=None)
@given(st.text("abc", min_size=10, max_size=30), st.integers(0, 4), st.randoms())
def test_longer_near_duplicate_probes_segment_of_shorter(line, edits, rng):
    shorter, longer = sorted([line, apply_random_edits(rng, line, edits)], key=len)
    segments = {
        (shorter[a:b], n) for a, b, n in probes(len(shorter), edits, 5)[: edits + 1]
    }
    assert segments & {(longer[a:b], n) for a, b, n in probes(len(longer), edits, 5)}


@settings(max_examples=500, deadline=None)
@given(st.text("abc", min_size=3, max_size=30), st.integers(0, 4), st.randoms())
def test_some_shared_segment_leaves_remainders_within_edit_distance(line, edits, rng):
    shorter, longer = sorted([line, apply_random_edits(rng, line, edits)], key=len)
    assert any(
        corpus.edit_distances(a, b)[-1] <= edits
        for key in probe_keys(shorter, edits, parent=-7)[: edits + 1]
        for a in get_remainders(shorter, key, -7, 0, 0, edits)
        for b in get_remainders(longer, key, -7, 0, 0, edits)
    )


def test_bucket_splitting_limits_size_and_colocates_near_duplicates(spark):
    rng = random.Random(5)
    templates = [
        "This message was sent from the mailing list under the reference {0}",
        "{0} wrote the following message to the list, in reply to {1}",
    ]
    originals = [
        template.format(rng.randbytes(6).hex(), rng.randbytes(6).hex())
        for template in templates * 300
    ]
    variants = [line[:-3] + "é" + line[-3:] for line in originals]
    rows = [
        (key - (key >> 63 << 64), tag, line, key_index <= 2)
        for tag, line in enumerate(originals + variants)
        for key_index, key in enumerate(probe_keys(line, 2))
    ]
    entries_df = spark.createDataFrame(
        rows, "key long, tag long, line string, indexed boolean"
    )
    split_rows = split_oversized_buckets(entries_df, F.lit(1 / 50), 2).collect()
    assert max(Counter(row.key for row in split_rows).values()) <= 50
    keys = defaultdict(set)
    for row in split_rows:
        if row.indexed or "é" in row.line:
            keys[row.line].add(row.key)
    assert all(keys[line] & keys[variant] for line, variant in zip(originals, variants))


@pytest.mark.parametrize(
    ("max_edits", "min_length", "tile"), [(2, 20, 1_024), (3, 4, 3), (0, 1, 9)]
)
def test_line_dedup_matches_brute_force(
    spark, monkeypatch, max_edits, min_length, tile
):
    monkeypatch.setattr(lines, "SLICE_LINES", tile)
    rng = random.Random(max_edits)
    pool = [corpus.random_text(n, 2 + n % 5) for n in range(15)]
    for _ in range(150):
        pool.append(apply_random_edits(rng, rng.choice(pool), rng.randrange(5)))
    rows = corpus.numbered(
        "\n".join(rng.choices([*pool, "", " "], k=6)) for _ in range(50)
    )
    result = drop_repeated_lines(
        corpus.make_documents_df(spark, rows), max_edits, min_length
    ).collect()
    assert {row.n_lines for row in result} == {6}
    actual = sorted((row.doc_id, row.text, row.removed_lines) for row in result)
    assert actual == reference_dedup(rows, max_edits, min_length)


def test_skewed_template_with_typos_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lines, "SLICE_LINES", 16)
    monkeypatch.setattr("postlens.llm.segments.DETOUR_LINES", 0)
    rng = random.Random(8)
    pool = ["Order id " + "".join(rng.choices("0123456789", k=6)) for _ in range(110)]
    pool += [apply_random_edits(rng, line, rng.randint(1, 3)) for line in pool[:40]]
    rows = corpus.numbered(pool)
    result = drop_repeated_lines(
        corpus.make_documents_df(spark, rows), min_fuzzy_length=10
    ).collect()
    actual = sorted((row.doc_id, row.text, row.removed_lines) for row in result)
    assert actual == reference_dedup(rows, 2, 10)


def test_preserves_edge_case_text_and_removes_later_duplicates(spark, as_if_large):
    edge_cases = corpus.make_edge_case_documents()
    long_line = edge_cases[-1][1]
    duplicates = [
        corpus.make_document(2**62 + 1, f"own\n!{long_line[:-1]}"),
        *[corpus.make_document(None, "12 34 ...\n\n12 34 ...")] * 2,
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, edge_cases + duplicates)
    )
    result = drop_repeated_lines(docs_df).collect()
    expected = [(*row[:2], 0) for row in edge_cases] + [
        (2**62 + 1, "own", 1),
        (None, "", 2),
        (None, "", 2),
    ]
    assert Counter((*row[:2], len(row.removed_lines)) for row in result) == Counter(
        expected
    )
    assert {row.n_lines for row in result if row.text is None} == {0}
    assert corpus.conflicting_columns_preserved(result)


def test_report_has_no_duplicate_lines(spark, small_dir):
    result = queries.repeated_lines(spark, small_dir).collect()
    retained = [line for row in result for line in row.text.split("\n") if line.strip()]
    assert (
        len(retained) == len(set(retained)) and sum(row.n_removed for row in result) > 0
    )


def test_empty_input(spark):
    assert drop_repeated_lines(corpus.make_documents_df(spark, [])).collect() == []
