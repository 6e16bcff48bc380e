"""Test benchmark decontamination against brute-force edit distances for every item and document."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from postlens.llm import queries
from postlens.llm.decontamination import drop_contaminated, find_leaks, normalize
from tests import brute_force
from tests.llm import corpus

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def make_benchmark_df(spark, items):
    return spark.createDataFrame(corpus.table(items, ITEM_SCHEMA))


def test_normalize_ignores_case_punctuation_and_whitespace():
    assert normalize("What's  2+2,\nÉlève?") == " what s 2 2 élève "
    assert normalize("东京is大") == " 东 京 is 大 "
    assert normalize(None) == normalize("?!") == " "


@pytest.mark.parametrize("block_characters", [1 << 20, 200])
def test_find_leaks_matches_reference(spark, block_characters):
    rng, texts = random.Random(5), []
    items = [rng.choices("abcdef", k=rng.randint(4, 30)) for _ in range(15)]
    for _ in range(80):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randrange(8)):
            position = rng.randrange(len(mutated_item) + 1)
            mutated_item[position : position + rng.randrange(2)] = rng.choices(
                "ax", k=rng.randrange(2)
            )
        padding = [rng.choices("abcdef", k=rng.choice([0, 20])) for _ in range(2)]
        texts.append(padding[0] + mutated_item + padding[1])

    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.numbered(map(", ".join, texts)))
    )
    benchmark_df = make_benchmark_df(
        spark, [(n, " ".join(item).upper()) for n, item in enumerate(items)] * 2
    )
    result = (
        find_leaks(docs_df, benchmark_df, block_characters=block_characters)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(result, texts, strict=True):
        distances = [
            min(corpus.edit_distances(item, text, anywhere=True)) for item in items
        ]
        assert row.leaks == [
            (n, dist) for n, dist in enumerate(distances) if dist <= len(items[n]) // 5
        ]
    assert corpus.conflicting_columns_preserved(result, "leaks")
    assert 20 < sum(bool(row.leaks) for row in result) < 80


def test_drops_only_contaminated_edge_case_rows(spark):
    rows = corpus.make_edge_case_documents()
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, corpus.random_text("twice", 30)),
        (4, rows[-1][1][-300:]),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    clean_rows = drop_contaminated(docs_df, make_benchmark_df(spark, items)).collect()
    assert Counter(row[:5] for row in clean_rows) == Counter(rows[:7] + rows[9:-1])
    assert corpus.conflicting_columns_preserved(clean_rows)


def test_empty_tables(spark):
    docs_df = corpus.make_documents_df(spark, corpus.numbered("ab"))
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 2
    assert (
        find_leaks(
            corpus.make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_report_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        normalize(row["text"]) for row in brute_force.rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in brute_force.rows(medium_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.benchmark_leaks(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
