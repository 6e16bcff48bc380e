"""Tests for substring deduplication against brute-force sliding window counts."""

import random
from collections import Counter

import pytest

from postlens.llm import queries
from postlens.llm.substrings import difference_cover, drop_repeated_passages
from tests.comparison import assert_matches_sql
from tests.llm import corpus


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    tokenized = [corpus.words(row[1]) for row in rows]
    windows = [
        [" ".join(w[n : n + window]) for n in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(passage for passages in windows for passage in passages)
    results = []
    for row, words, passages in zip(rows, tokenized, windows):
        starts = [n for n, passage in enumerate(passages) if counts[passage] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        retained_words = tuple(word for n, word in enumerate(words) if n not in removed)
        results.append(
            (row[0], len(words), len(removed), frozenset(removed), retained_words)
        )
    return results


def summary(row) -> tuple:
    removed = frozenset(n for span in row.removed_spans for n in range(*span))
    return (
        row.doc_id,
        row.n_words,
        row.n_removed,
        removed,
        tuple(corpus.words(row.text)),
    )


@pytest.mark.parametrize("period", range(1, 32))
def test_difference_cover_aligns_any_two_positions(period):
    cover = difference_cover(period)
    assert all(
        any((start + gap) % period in cover for start in cover) for gap in range(period)
    )
    assert len(cover) <= (1.5 * period) ** 0.5 + 1


def test_dedup_handles_all_alignments_and_window_size_boundary(spark, as_if_large):
    texts = ["again " * 36, "once " * 35]
    for shift in range(45):
        shared = corpus.random_text(("shared", shift), 34 + shift % 3)
        texts.append(f"{corpus.random_text(shift, shift)} {shared}")
        texts.append(
            f"{corpus.random_text(-shift, shift // 4, 'bb')}\n{shared.replace(' ', ' \t')} end"
        )
    rows = corpus.numbered(texts) + corpus.make_edge_case_documents()
    result = drop_repeated_passages(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    ).collect()
    assert Counter(map(summary, result)) == Counter(reference_substring_dedup(rows, 35))
    assert corpus.conflicting_columns_preserved(result)


@pytest.mark.parametrize(("window", "period"), [(9, 7), (8, 8), (10, 1)])
def test_two_word_vocabulary_matches_brute_force(spark, window, period):
    rng = random.Random(window)
    rows = corpus.numbered(
        " ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(30)
    )
    result = drop_repeated_passages(
        corpus.make_documents_df(spark, rows), window, period
    ).collect()
    assert Counter(map(summary, result)) == Counter(
        reference_substring_dedup(rows, window)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = corpus.numbered([" Title\n\nx y  z\nThe end.\n", "x y z", None])
    result = (
        drop_repeated_passages(corpus.make_documents_df(spark, rows), 3, 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" Title\n\nThe end.\n", "", None]


def test_report_matches_sql(spark, small_dir):
    report_df = queries.repeated_passages(spark, small_dir)
    assert_matches_sql(report_df, small_dir, queries.REPEATED_PASSAGES_SQL)


@pytest.mark.parametrize("texts", [[], [None, "", " \x0b", "a\x0bb   c\n"]])
def test_report_matches_sql_on_empty_or_minimal_input(spark, tmp_path, texts):
    data_dir = corpus.write(tmp_path, corpus.numbered(texts))
    report_df = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(report_df, data_dir, queries.REPEATED_PASSAGES_SQL)
