"""Test connected components, tiles, offsets and edit distances against reference results."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm.batches import slice_by_text_bytes, rebatch_by_group
from postlens.llm.components import connected_components
from postlens.llm.edit_distance import match_distances, within_edit_distance
from postlens.llm.tables import with_offset
from postlens.llm.tiles import iter_candidate_pairs, build_tiles
from tests.llm.corpus import edit_distances

short_texts = st.text("abé", max_size=14)


@settings(max_examples=1_500, deadline=None)
@given(short_texts, short_texts, st.integers(0, 5))
def test_banded_edit_distance_matches_reference(first, second, limit):
    assert within_edit_distance(first, second, limit) == (
        edit_distances(first, second)[-1] <= limit
    )


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_approximate_search_matches_reference(pattern, text):
    assert (
        list(match_distances(pattern, text)) == edit_distances(pattern, text, True)[1:]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 7), st.integers(1, 100))
def test_rebatch_splits_only_at_group_boundaries(keys, batch_size, min_bytes):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ["key"], min_bytes)
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(keys_per_batch)
    )


def test_text_slices_are_bounded_and_preserve_all_rows():
    texts = ["x" * 4, None, "x" * 4, "x" * 50, "", "x"]
    assert [
        texts[row_slice] for row_slice in slice_by_text_bytes(pa.array(texts), 8)
    ] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, as_if_large
):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((leaf, 5_000) for leaf in range(1_000, 1_200)),
        (701, 700),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [(node, 0) for node in range(1, 300)] + [(701, 700)]
    expected += [(node, 1_000) for node in [*range(1_001, 1_200), 5_000]]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_tiling_splits_hot_bucket_and_yields_each_pair_once(spark):
    entries_df = spark.range(300).selectExpr("id", "IF(id < 200, -1, id DIV 2) AS key")
    tiles = pa.concat_batches(
        build_tiles(entries_df, "id", F.lit(1 / 20)).toArrow().to_batches()
    )
    tile_sizes = Counter(zip(tiles["key"].to_pylist(), tiles["tile"].to_pylist()))
    assert max(tile_sizes.values()) < 70

    ids = tiles["id"].to_numpy()
    actual = [
        sorted(pair)
        for left, right in iter_candidate_pairs(tiles)
        for pair in zip(ids[left], ids[right])
    ]
    expected = [
        *map(list, combinations(range(200), 2)),
        *([n, n + 1] for n in range(200, 300, 2)),
    ]
    assert sorted(actual) == expected


def test_offsets_accumulate_across_slices_including_null_group(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 0) AS kind", "id % 7 AS n", "xxhash64(id) h"
    )
    result = (
        with_offset(df, "offset", "kind", F.col("h"), F.col("n")).orderBy("h").collect()
    )
    for kind in (None, 1, 2):
        group = [row for row in result if row.kind == kind]
        assert [row.offset for row in group] == [
            0,
            *accumulate(row.n for row in group[:-1]),
        ]
