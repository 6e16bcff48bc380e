"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from postlens.llm.tables import materialize_table
from tests.llm import corpus

BENCHMARK_TEXT = corpus.random_text("item", 30)
BENCHMARK = pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]})


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [
        corpus.make_document(
            n, corpus.random_text(n, 4_000, lang), lang, f"source {n % 4}"
        )
        for n, lang in enumerate([*corpus.SYLLABLES] * 10)
    ]
    duplicates = [
        corpus.make_document(100, clean[0][1].upper()),
        corpus.make_document(101, clean[3][1] + " end"),
    ]
    contaminated = corpus.make_document(
        102,
        f"{corpus.random_text('a', 200)} {BENCHMARK_TEXT.title()}. {corpus.random_text('b', 9)}",
    )
    edge_cases = corpus.make_edge_case_documents()
    data_dir = corpus.write(tmp_path, [], benchmark=BENCHMARK)

    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(
            spark, [*clean, *duplicates, contaminated, *edge_cases]
        )
    )
    columns = docs_df.columns
    snapshots = [Counter(row[:5] for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_table(stage(spark, docs_df, data_dir), name)
        snapshots.append(Counter(row[:5] for row in docs_df.collect()))
    raw, lang_filtered, deduplicated, decontaminated, mixed, sharded = snapshots

    assert (
        set(edge_cases[:5])
        <= set(raw - lang_filtered)
        <= {*edge_cases[:5], edge_cases[-2]}
    )
    assert lang_filtered - deduplicated == Counter([*duplicates, edge_cases[7]])
    assert deduplicated - decontaminated == Counter([contaminated])
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed and docs_df.columns == [*columns, "shard", "slot"]
    assert corpus.conflicting_columns_preserved(docs_df.collect())


def test_long_documents_are_filtered_by_language_share(spark):
    tagged = [
        corpus.make_document(n, corpus.random_text(n, 300, lang), lang)
        for n, lang in enumerate([*corpus.SYLLABLES] * 10)
    ]

    def make_multilingual_doc(doc_id: int, parts: list[tuple[str, int]]) -> tuple:
        passages = (
            corpus.random_text(n, length, lang)
            for n, (lang, length) in enumerate(parts)
        )
        return corpus.make_document(doc_id, " ".join(passages), None)

    with_quotes = make_multilingual_doc(
        100, [("bb", 120), ("aa", 15_000), ("cc", 120), ("aa", 15_000)] * 5
    )
    bilingual = make_multilingual_doc(101, [("aa", 30_000), ("bb", 25_000)])
    trilingual = make_multilingual_doc(
        102, [("aa", 30_000), ("bb", 25_000), ("cc", 16_000)]
    )
    docs_df = corpus.make_documents_df(
        spark, [*tagged, with_quotes, bilingual, trilingual]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "").select(
        "doc_id"
    )
    assert {row.doc_id for row in filtered_df.collect()} == {*range(30), 100, 101}


def test_untagged_documents_pass_language_filter(spark):
    docs_df = corpus.make_documents_df(
        spark,
        [corpus.make_document(1, "word", None), corpus.make_document(2, "42", None)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_run_populates_all_shards(spark, medium_dir):
    result = corpus_pipeline.run(spark, medium_dir).collect()
    assert {row.shard for row in result} == set(range(40))
    assert len({(row.shard, row.slot) for row in result}) == len(result)


def test_run_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, corpus.write(tmp_path, [], benchmark=BENCHMARK)
    )
    assert (
        result_df.columns == [*corpus.SCHEMA.names, "shard", "slot"]
        and result_df.isEmpty()
    )
