"""Tests for source mixing: target sizes, quota splitting and the sampled documents."""

import re
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.mixing import mix_sources, split_quotas
from tests.llm import corpus


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = ["hot"] * 6 + ["B", "a", "a", "é", "z", None]
    return [
        corpus.make_document(
            n, corpus.random_text(n, n * 7 % 40), source=sources[n % len(sources)]
        )
        for n in range(360)
    ]


def reference_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if scale * weight > 2 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= {name: 2 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def test_each_source_is_within_half_a_document_of_target(spark, rows, tmp_path):
    result = sorted(queries.source_mix(spark, corpus.write(tmp_path, rows)).collect())
    sizes, sampled_words = Counter(), Counter()
    for row, (_, text, _, source, _) in zip(result, rows, strict=True):
        assert row.size == len(corpus.words(text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[source] += row.size
        sampled_words[source] += row.taken
    targets = reference_targets(sizes)
    for row, (*_, source, _) in zip(result, rows):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert sampled_words == pytest.approx(targets, abs=20)
    reordered_usage_df = queries.build_standard_mix(
        corpus.make_documents_df(spark, rows[::-1], 7)
    ).usage()
    assert sorted(reordered_usage_df.collect()) == result


def test_split_quotas_is_exact_and_follows_hypergeometric_distribution(spark):
    quotas = {1: 1_800, 2: 4_190, 3: 10, 4: 0}
    num_shards = 600
    shard_quotas_df = split_quotas(
        spark.createDataFrame(quotas.items(), "stream int, quota long"), num_shards
    )
    draws = defaultdict(list)
    shard_totals = Counter()
    first_stream_counts = Counter()
    for shard, stream, offset, quota in shard_quotas_df.collect():
        draws[stream] += range(offset, offset + quota)
        shard_totals[shard] += quota
        first_stream_counts[shard] += quota * (stream == 1)
    assert all(
        sorted(draws[stream]) == list(range(quota)) for stream, quota in quotas.items()
    )
    assert shard_totals == dict.fromkeys(range(num_shards), 10)
    for count, observed in Counter(first_stream_counts.values()).items():
        expected = (
            num_shards * comb(1_800, count) * comb(4_200, 10 - count) / comb(6_000, 10)
        )
        assert abs(observed - expected) <= 4 * expected**0.5 + 1


def test_mixed_rows_match_usage_in_balanced_shuffled_shards(
    spark, rows, as_if_large, capsys
):
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    weight = F.when(F.col("source") != "z", F.sqrt("source_size"))
    mixture = mix_sources(
        docs_df, weight, 1.5, max_epochs=3, shard_words=2_000, block_words=50
    )
    mixed = mixture.rows().collect()
    epochs = {
        row.doc_id: row.taken // row.size
        for row in mixture.usage().collect()
        if row.taken
    }
    assert Counter(row.doc_id for row in mixed) == epochs and max(epochs.values()) == 3
    assert {row.source for row in mixed} == {
        "hot",
        "B",
        "a",
        "é",
    } and corpus.conflicting_columns_preserved(mixed)
    for shard in range(mixture.shards):
        shard_rows = [row for row in mixed if row.shard == shard]
        assert 1_400 < sum(len(corpus.words(row.text)) for row in shard_rows) < 2_200
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 2
        )

    mixture.rows().explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_edge_case_rows_with_words_are_sampled_in_every_epoch(spark):
    edge_cases = corpus.make_edge_case_documents()
    edge_cases.append((*edge_cases[7][:2], "another tag", *edge_cases[7][3:]))
    mixture = mix_sources(
        corpus.make_documents_df(spark, edge_cases), F.lit(1), budget=5
    )
    usage = mixture.usage().collect()
    assert len(usage) == len(edge_cases) and all(
        row.taken == 2 * row.size for row in usage
    )
    nonempty_rows = [row for row in edge_cases if corpus.words(row[1])]
    assert Counter(map(tuple, mixture.rows(shard_column=None).collect())) == Counter(
        nonempty_rows * 2
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input(spark, texts):
    mixture = queries.build_standard_mix(
        corpus.make_documents_df(spark, corpus.numbered(texts))
    )
    assert [row[1:] for row in mixture.usage().collect()] == [(0, 0, 0.0, 0)] * len(
        texts
    )
    assert mixture.rows().collect() == []
