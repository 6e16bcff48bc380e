"""Approximate nearest-neighbor search over users, using sorted random projections (Charikar, 2002).

An *ordering* sorts the users by their random-hyperplane signatures, which tends to put similar
users close together. Each user is compared with the others in their block of an ordering, so the
comparisons per user and ordering do not grow with the table, and many identical vectors just fill
more blocks. Low-dimensional sketches only determine the sort order; users are compared by the exact
cosine similarity of their full vectors. Recall is estimated against an exact search for a sample of
users (the *panel*), and orderings are added until it reaches the target. Once they have cost as
much as comparing all pairs, the search falls back to brute force.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import SEED
from postlens.functions import vectors
from postlens.functions.sparse import TIE_TOLERANCE, SparseRows
from postlens.operators.ordering import top_per_group
from postlens.workspace import materialize

log = logging.getLogger(__name__)

SKETCH_DIMENSIONS = 512
BLOCK_USERS = 1_024
ORDERINGS_PER_ROUND = 8
PANEL_USERS = 256

# Candidates kept per requested neighbor. They rank by exact cosine, so none evicts a nearer user.
CANDIDATES_PER_NEIGHBOR = 4

_NUM_HYPERPLANES = 64
_MATCH_SCHEMA = "username string, neighbor string, cosine double"


def find_nearest_users(
    users: DataFrame, limit: int = 5, recall: float = 0.9, seed: int = SEED
) -> DataFrame:
    """Return up to ``limit`` rows of ``(username, rank, neighbor, cosine)`` per user.

    ``users`` must have one unit vector per username. Only positive cosines are returned, and
    ``recall`` is the approximate fraction of true neighbors found.
    """
    users = materialize(users.select("username", vectors.indices(), vectors.values()))
    candidates, _ = find_candidate_neighbors(users, limit, recall, seed)
    top_matches = top_per_group(
        candidates, ["username"], [F.desc("cosine"), "neighbor"], limit
    )
    cosine = F.least("cosine", F.lit(1.0)).alias("cosine")
    return top_matches.select("username", "rank", "neighbor", cosine)


def find_candidate_neighbors(
    users: DataFrame, limit: int, recall: float, seed: int = SEED
) -> tuple[DataFrame, int]:
    """Return each user's top matches by cosine and an upper bound on the comparisons per user."""
    num_users = users.count()
    max_candidates = CANDIDATES_PER_NEIGHBOR * limit
    candidates = users.selectExpr(
        "username", "username AS neighbor", "0D AS cosine"
    ).limit(0)
    if not num_users:
        return candidates, 0
    rng = np.random.default_rng(seed)
    num_comparisons = 0
    ground_truth = materialize(
        _top_k_matches(_panel_matches(users, _sample_users(users, rng), limit), limit)
    )
    while num_comparisons < num_users:
        candidates = materialize(
            _top_k_matches(
                candidates.union(_run_search_round(users, max_candidates, rng)),
                max_candidates,
            )
        )
        num_comparisons += ORDERINGS_PER_ROUND * BLOCK_USERS
        estimated_recall = _recall(candidates, ground_truth)
        log.info(
            "recall %.3f after up to %d comparisons per user",
            estimated_recall,
            num_comparisons,
        )
        if estimated_recall >= recall:
            return candidates, num_comparisons
    return (
        materialize(
            _top_k_matches(
                _brute_force_matches(users, num_users, max_candidates), max_candidates
            )
        ),
        num_comparisons + num_users,
    )


def _sample_users(users: DataFrame, rng: np.random.Generator) -> pa.Table:
    sort_key = F.xxhash64("username", F.lit(int(rng.integers(1 << 62))))
    return users.orderBy(sort_key).limit(PANEL_USERS).toArrow()


def _run_search_round(
    users: DataFrame, max_candidates: int, rng: np.random.Generator
) -> DataFrame:
    """Generate new orderings and return the top matches within each of their blocks.

    The hyperplanes pass through a sample's mean, with normals drawn from its directions of variance.
    They are fitted to that sample, so it is drawn independently of the panel that measures recall.
    """
    sample = _compute_sketches(_sample_users(users, rng))
    block_size = BLOCK_USERS
    coefficients = rng.normal(
        size=(ORDERINGS_PER_ROUND * _NUM_HYPERPLANES, len(sample))
    ).astype(np.float32)
    hyperplanes = coefficients @ (sample - sample.mean(axis=0))
    offsets = hyperplanes @ sample.mean(axis=0)

    def add_signatures(batches):
        for batch in batches:
            signatures = np.packbits(
                _compute_sketches(batch) @ hyperplanes.T > offsets, axis=1
            )
            for ordering, bits in enumerate(
                np.hsplit(signatures, len(hyperplanes) // _NUM_HYPERPLANES)
            ):
                sort_keys = [bytes([ordering]) + row.tobytes() for row in bits]
                yield batch.append_column("place", pa.array(sort_keys, pa.binary()))

    def match_blocks(batches):
        for block in _rebatch(batches, block_size):
            # Deduplicate by username: a block that spans two orderings can contain a user twice.
            block = block.take(
                pc.index_in(block["username"].unique(), block["username"])
            )
            yield _top_cosine_matches(block, block, max_candidates)

    sort_cols = ["place", F.xxhash64("username", "place")]
    hashed_users = users.mapInArrow(
        add_signatures, f"{users.schema.toDDL()}, place binary"
    )
    sorted_users = hashed_users.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_users.mapInArrow(match_blocks, _MATCH_SCHEMA)


def _panel_matches(users: DataFrame, panel: pa.Table, limit: int) -> DataFrame:
    return users.mapInArrow(
        lambda batches: (
            _top_cosine_matches(panel, b, limit) for b in _rebatch(batches, BLOCK_USERS)
        ),
        _MATCH_SCHEMA,
    )


def _brute_force_matches(
    users: DataFrame, num_users: int, max_candidates: int
) -> DataFrame:
    """Find the exact top matches by hashing users into buckets and comparing each bucket pair once."""

    def match_block(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_top_cosine_matches(block, block, max_candidates)]
        )

    num_buckets = -(-num_users // BLOCK_USERS)
    bucket = F.pmod(F.xxhash64("username"), F.lit(num_buckets))
    replicated = users.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    keyed_users = replicated.withColumn(
        "meeting", F.least(bucket, "other") * num_buckets + F.greatest(bucket, "other")
    )
    return keyed_users.groupBy("meeting").applyInArrow(match_block, _MATCH_SCHEMA)


def _top_k_matches(matches: DataFrame, limit: int) -> DataFrame:
    deduplicated = matches.groupBy("username", "neighbor").agg(
        F.max("cosine").alias("cosine")
    )
    return top_per_group(
        deduplicated, ["username"], [F.desc("cosine"), "neighbor"], limit
    ).drop("rank")


def _recall(candidates: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall on the panel, counting candidates tied within rounding error as hits."""
    thresholds = ground_truth.groupBy("username").agg(
        F.min("cosine").alias("bar"), F.count("*").alias("due")
    )
    hit_count = F.count_if(F.col("cosine") >= F.col("bar") - TIE_TOLERANCE)
    hits = (
        thresholds.join(candidates, "username", "left")
        .groupBy("username", "due")
        .agg(hit_count.alias("good"))
    )
    (recall,) = hits.agg(F.sum(F.least("good", "due")) / F.sum("due")).first()
    return 1.0 if recall is None else recall


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        aligned_length = len(batch) - len(batch) % size
        yield from (
            batch[start : start + size] for start in range(0, aligned_length, size)
        )
        remainder = [batch[aligned_length:]]
    yield from filter(len, remainder)


def _top_cosine_matches(
    queries: pa.Table | pa.RecordBatch,
    candidates: pa.Table | pa.RecordBatch,
    limit: int,
) -> pa.RecordBatch:
    """Return at least each query's top ``limit`` matches with positive cosine, excluding itself."""
    cosines = SparseRows.of(queries).sparse_products(SparseRows.of(candidates))
    k = min(limit + 1, len(candidates))
    candidate_idx = np.argpartition(-cosines, k - 1, axis=1)[:, :k].ravel()
    query_idx = np.repeat(np.arange(len(queries)), k)
    usernames = [
        pa.array(table["username"].to_pylist(), pa.string())
        for table in (queries, candidates)
    ]
    columns = [
        usernames[0].take(query_idx),
        usernames[1].take(candidate_idx),
        cosines[query_idx, candidate_idx],
    ]
    matches = pa.record_batch(columns, ["username", "neighbor", "cosine"])
    return matches.filter(pc.and_(pc.not_equal(*columns[:2]), columns[2] > 0))


def _compute_sketches(users: pa.Table | pa.RecordBatch) -> np.ndarray:
    return SparseRows.of(users).folded(SKETCH_DIMENSIONS).astype(np.float32)
