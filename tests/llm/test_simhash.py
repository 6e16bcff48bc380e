"""Tests for SimHash grouping against a brute-force pairwise fingerprint comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from postlens.llm import queries, simhash
from postlens.llm.simhash import (
    Ring,
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicate_groups,
)
from tests.llm import corpus


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = corpus.words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows, shingle_size: int = 3, max_distance: int = 3) -> list[tuple]:
    fingerprints = [
        (row[0], reference_fingerprint(row[1], shingle_size)) for row in rows
    ]
    groups = corpus.find_connected_components(
        (fp for _, fp in fingerprints), lambda a, b: (a ^ b).bit_count() <= max_distance
    )

    def get_component_id(value: int) -> int | None:
        return min(
            (n for n, fp in fingerprints if fp in groups[value] and n is not None),
            default=None,
        )

    return [(doc_id, value, get_component_id(value)) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build documents by cumulative one-word edits, so groups are chains rather than cliques."""
    rng = random.Random(3)
    texts = ["One", "one", "one two", "ONE\ttwo", "Ä b c", "ä b c"]
    for seed in range(4):
        words = corpus.random_text(seed, 300).split()
        for step in range(40):
            words[rng.randrange(len(words))] = f"w{step}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return corpus.numbered(texts) + corpus.make_edge_case_documents()


@pytest.mark.parametrize("distance", range(7))
def test_pairs_within_distance_share_key_and_pass_chain_checks(distance):
    rng = random.Random(distance)
    ring = Ring(distance)
    bit_flips = [*combinations(range(64), min(distance, 3))]
    bit_flips += [rng.sample(range(64), distance) for _ in range(5_000)]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    matched = np.zeros(len(differences), dtype=bool)
    for start, mask in ring.key_masks():
        passes = differences & np.uint64(mask % 2**64) == 0
        for masks, max_bits in ring.chain_checks():
            passes &= (
                np.bitwise_count(differences & masks.view(np.uint64)[start]) <= max_bits
            )
        matched |= passes
    assert matched.all()


def test_report_matches_brute_force(spark, rows, tmp_path):
    result = queries.near_duplicates(spark, corpus.write(tmp_path, rows)).collect()
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(rows)
    ]
    assert Counter(map(tuple, result)) == Counter(expected)
    assert (
        len({row.component_id for row in result})
        < len({row.fingerprint for row in result}) - 20
    )


def test_tiled_buckets_and_custom_settings_match_brute_force(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "PORTION_FINGERPRINTS", 2)
    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", 3)
    result = find_near_duplicate_groups(
        corpus.make_documents_df(spark, rows), 2, 5
    ).collect()
    unsigned = [
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in result
    ]
    assert Counter(unsigned) == Counter(reference_groups(rows, 2, 5))


def test_finds_cross_chunk_edges_in_oversized_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(simhash, "PORTION_FINGERPRINTS", 2)
    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", 40)
    rng = random.Random(8)
    # Only 20 bits vary, giving a dense cluster with outliers plus scattered pairs and singletons.
    cluster = {
        sum(1 << bit for bit in range(20) if rng.random() < 0.2) for _ in range(300)
    }
    values = [
        (value << 8) - 2**63 for value in cluster | set(rng.sample(range(1 << 20), 400))
    ]
    groups = corpus.find_connected_components(
        values, lambda a, b: (a ^ b).bit_count() <= 3
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    expected = [
        (value, min(groups[value])) for value in values if value != min(groups[value])
    ]
    assert sorted(find_fingerprint_roots(fingerprints_df, Ring(3)).collect()) == sorted(
        expected
    )
    assert len({root for _, root in expected}) > 20


def test_dedup_keeps_one_unmodified_row_per_group(spark, rows):
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    # Two groups have a null id, and two share the id 9,001.
    expected_ids = [
        *{component_id for _, _, component_id in reference_groups(rows)},
        None,
        9_001,
    ]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected_ids)
    assert corpus.conflicting_columns_preserved(deduplicated) and {
        row[:5] for row in deduplicated
    } <= set(rows)


def test_empty_input(spark):
    assert (
        find_near_duplicate_groups(corpus.make_documents_df(spark, [])).collect() == []
    )
