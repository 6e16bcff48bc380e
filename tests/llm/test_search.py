"""Tests for multi-index hashing against a brute-force Hamming distance search."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm import queries, search
from postlens.llm.search import MultiIndex, find_nearest_codes, sign_code
from tests import brute_force


def reference_search(codes, query_codes, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_codes:
        candidates = {
            (n, int.from_bytes(code)) for n, code in codes if len(code) == len(query)
        }
        scored = sorted(
            ((code ^ int.from_bytes(query)).bit_count(), n) for n, code in candidates
        )
        results += [
            (query_id, rank, n, dist) for rank, (dist, n) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 300),
    st.integers(1, 9),
    st.integers(1, 12),
    st.sampled_from([2, 16, 256]),
)
def test_index_finds_nearest_neighbors_and_breaks_ties_by_row(
    count, width, k, cardinality
):
    codes = np.random.default_rng(count).integers(
        cardinality, size=(count + 3, width), dtype=np.uint8
    )
    radii = np.array([8 * width, 8 * width, 2 * width, 0])
    rows, match_distances = MultiIndex(codes[3:]).nearest(codes[:4], k, radii)
    for query, code in enumerate(codes[:4]):
        distances = np.bitwise_count(codes[3:] ^ code).sum(axis=1)
        nearest = np.argsort(distances, kind="stable")[:k]
        expected = [
            (row, distances[row]) for row in nearest if distances[row] <= radii[query]
        ]
        in_radius = match_distances[query] <= radii[query]
        assert (
            list(zip(rows[query, in_radius], match_distances[query, in_radius]))
            == expected
        )


def test_matches_are_independent_of_step_size(monkeypatch):
    codes = np.random.default_rng(1).integers(4, size=(500, 5), dtype=np.uint8)
    search_args = codes[:40], 9, np.full(40, 40)
    expected = MultiIndex(codes).nearest(*search_args)
    monkeypatch.setattr(search, "STEP", 7)
    assert np.array_equal(MultiIndex(codes).nearest(*search_args), expected)


def test_search_is_exact_when_first_round_has_fewer_than_k_codes(spark):
    rng = random.Random(4)
    codes = [(n - 50, rng.randbytes(2)) for n in range(200)]
    codes_df = spark.createDataFrame(codes, "id long, code binary")
    neighbors_df = find_nearest_codes(
        codes_df, codes_df.filter("id < -35"), k=25, block_codes=8
    )
    assert sorted(neighbors_df.collect()) == reference_search(codes, codes[:15], 25)


def test_blocked_search_handles_skew_and_edge_cases(spark, as_if_large):
    rng = random.Random(2)
    codes = [(n, b"hot!" if n % 3 == 0 else rng.randbytes(4)) for n in range(600)]
    codes += [codes[1], (700, b"\x01"), (701, b"\xff")]
    query_codes = [
        *codes[:20],
        (700, b"\x01"),
        (900, b"four"),
        (901, b"no such length"),
    ]
    invalid_rows = [(None, b"hot!"), (800, None), (801, b"")]
    dfs = [
        spark.createDataFrame(rows + invalid_rows, "id long, code binary").withColumn(
            "width", F.lit(0)
        )
        for rows in (codes, query_codes)
    ]
    neighbors_df = find_nearest_codes(*dfs, k=7, block_codes=100, block_queries=8)
    assert sorted(neighbors_df.collect()) == reference_search(codes, query_codes, 7)
    assert find_nearest_codes(dfs[0].limit(0), dfs[1]).collect() == []
    assert find_nearest_codes(dfs[0], dfs[1].limit(0)).collect() == []


def test_duplicate_codes_are_ranked_by_id(spark):
    codes = [(n, bytes([n % 3, 0 if n > 4 else n])) for n in reversed(range(900))]
    codes_df = spark.createDataFrame(codes, "id long, code binary")
    neighbors_df = find_nearest_codes(codes_df, codes_df.filter("id < 12"), k=4)
    assert sorted(neighbors_df.collect()) == reference_search(codes, codes[-12:], 4)


def test_only_positive_components_set_a_bit(spark):
    rows = [([1.0, 0.0, None, float("nan"), -2.0, 3.0, 0.0, 0.0, 5.0],), ([],), (None,)]
    codes_df = spark.createDataFrame(rows, "vector array<float>").select(
        sign_code(F.col("vector"))
    )
    assert [code for (code,) in codes_df.collect()] == [b"\x84\x80", b"", None]


def test_report_matches_brute_force(spark, small_dir):
    codes = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in brute_force.rows(small_dir, "embeddings")
    ]
    expected = reference_search(codes, [row for row in codes if row[0] % 100 == 0], 10)
    assert sorted(queries.nearest_embeddings(spark, small_dir).collect()) == expected
