"""Tests for k-d tree sharding: size balance, bounding boxes and output files."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.sharding import assign_shards, write_shards
from tests.llm import corpus


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard in slot order, asserting that no slot is missing or duplicated."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_on_skewed_input(spark, tmp_path):
    rows = [
        (
            corpus.make_document(n, "é" * (n % 97), "abc"[n % 3], f"s{n % 11}")
            if n % 2
            else corpus.make_document(n, "the same text", source="hot")
        )
        for n in range(8_000)
    ]
    result = sorted(queries.shard_layout(spark, corpus.write(tmp_path, rows)).collect())
    for row, (doc_id, text, *_) in zip(result, rows, strict=True):
        content = text.encode()
        assert row[:4] == (doc_id, len(content) + 16, zlib.crc32(content), "bytes")
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(result).items()
    }
    expected_sizes = dict.fromkeys(range(40), sum(sizes.values()) / 40)
    assert sizes == pytest.approx(expected_sizes, abs=max(row.size for row in result))


def test_grid_splits_into_square_shards_regardless_of_partitioning(spark, as_if_large):
    grid_df = spark.range(1_024).selectExpr(
        "id doc_id", "'' text", "id % 32 x", "id DIV 32 * 1e6 y"
    )
    baseline, repartitioned = (
        assign_shards(docs_df, target_bytes=1_024, dimensions=["x", "y"]).collect()
        for docs_df in (grid_df, grid_df.repartition(5))
    )
    assert sorted(baseline) == sorted(repartitioned)
    shards = group_by_shard(baseline)
    assert sorted(shards) == list(range(16))
    for shard_rows in shards.values():
        assert (
            len(shard_rows) == 64
            and len({row.x for row in shard_rows})
            == len({row.y for row in shard_rows})
            == 8
        )


def test_edge_case_rows_round_trip_through_parquet_in_slot_order(spark, tmp_path):
    rows = corpus.make_edge_case_documents() + corpus.numbered(
        corpus.random_text(n, 9_000) for n in range(12)
    )
    extreme_floats = F.get(
        F.lit([float("nan"), float("-inf"), 1e308, -1e308]),
        F.pmod("doc_id", F.lit(5)).cast("int"),
    )
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    docs_df = docs_df.withColumns(
        {"shard": F.lit("old"), "slot": F.lit("old"), "strange": extreme_floats}
    )
    sharded_df = assign_shards(docs_df, 3, dimensions=["strange", "source", "n_chars"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:5] for row in written) == Counter(
        rows
    ) and corpus.conflicting_columns_preserved(written)
    for shard, shard_rows in group_by_shard(written).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(shard_rows)))


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    result = assign_shards(
        corpus.make_documents_df(spark, corpus.numbered("ab"[:count])), 5
    ).collect()
    assert len(group_by_shard(result)) == count and all(
        0 <= row.shard < 5 for row in result
    )
