"""Weighted source mixing and sharding, using only built-in Spark functions.

1. A word budget is allocated across sources by weight, capped at a maximum number of epochs each.
2. Each source's documents are concatenated in random order and repeated per epoch up to its target.
   This stream is split into equal-length *blocks*, and the block count is the source's quota.
3. Quotas are split over a binary tree of shards. Each node samples blocks for its left child
   without replacement, so the per-source counts are multivariate hypergeometric, as they would be
   after a global shuffle, and sum exactly to the quotas.
4. Each shard receives a disjoint range of each source's draws. A permutation maps draws to blocks,
   and documents are shuffled within their shard.

All randomness comes from hashing the seed with a stable key, so reruns and task retries are
deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.defaults import SEED
from postlens.functions.text import WHITESPACE
from postlens.llm.tables import (
    ROW_KEY,
    row_key,
    unique_column_name,
    materialize_table,
    exclusive_running_sum,
    with_offset,
)

BLOCK_WORDS = 2_048
SHARD_WORDS = 1 << 23

# Hypergeometric sampling searches this many standard deviations, plus this many extra values, on
# each side of the mean. The remaining tail probability is below double precision.
_MAX_STD_DEVIATIONS = 10

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 6

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_PRIME = 1_000_000_000_000_000_003


@dataclass(frozen=True)
class Mixture:
    """A source mixing plan. It excludes the text, which moves only once, in :meth:`rows`."""

    docs: DataFrame
    members: DataFrame
    placements: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        join_keys = [*ROW_KEY, "offset"]
        copy_counts = self.placements.groupBy(*join_keys).count()
        sampled_words = (F.zeroifnull("count") * F.col("size")).alias("taken")
        joined = self.members.join(copy_counts, join_keys, "left")
        return joined.select("doc_id", "size", "source_size", "target", sampled_words)

    def rows(self, shard_column: str | None = "shard") -> DataFrame:
        """Return one row per sampled document copy, grouped by shard and shuffled within each."""
        temp_cols = [
            unique_column_name(self.docs, name) for name in (*ROW_KEY, "place", "order")
        ]
        *join_keys, partition_col, order_col = temp_cols
        unique_docs = self.docs.withColumns(
            dict(zip(join_keys, _full_row_key(self.docs)))
        ).dropDuplicates(join_keys)
        assigned_docs = unique_docs.join(
            self.placements.select(*ROW_KEY, "shard", "order").toDF(*temp_cols),
            join_keys,
        )
        num_partitions = min(self.shards, _get_shuffle_partitions(assigned_docs))
        shuffled = assigned_docs.repartitionById(
            num_partitions, partition_col
        ).sortWithinPartitions(partition_col, order_col)
        if shard_column:
            shuffled = shuffled.withColumn(shard_column, F.col(partition_col))
        return shuffled.drop(*(name for name in temp_cols if name != shard_column))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    # Reduce each word to one byte. Spark's regexp_count would allocate an object per word.
    word_markers = F.regexp_replace(F.ltrim(text, F.lit(WHITESPACE)), r"\S+\s*", "x")
    return F.zeroifnull(F.octet_length(word_markers)).cast("long")


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    shard_words: int = SHARD_WORDS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> Mixture:
    """Plan a mix of ``budget`` times the corpus word count, in shards of about ``shard_words``.

    ``weight`` is evaluated on one row per ``source``, which also has ``source_size`` in words. It
    can be a map lookup, ``source_size ** 0.5`` or :func:`round_robin_weights`, for example. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Documents are never split, so a source can miss its target by up to half a document.

    Null is treated as a regular source, and sources without a positive weight are excluded. Texts
    with no words are never sampled. Ids may be null, and duplicate rows count as separate documents.
    """
    if budget < 0 or min(max_epochs, shard_words, block_words) < 1:
        raise ValueError(
            "the budget cannot be negative, and the other sizes must be positive"
        )
    size = word_count(F.col("text")).alias("size")
    doc_sizes = materialize_table(
        docs.select(*_full_row_key(docs), "doc_id", "source", size), "sizes"
    )
    sources = materialize_table(
        _compute_source_targets(doc_sizes, weight, budget, max_epochs, block_words),
        "sources",
    )
    total_words = sources.agg(F.sum("target")).first()[0] or 0
    num_shards = max(ceil(total_words / shard_words), 1)

    sort_key = F.xxhash64(F.lit(seed), *ROW_KEY)
    doc_offsets = with_offset(doc_sizes, "offset", "source", sort_key, F.col("size"))
    source_lookup = sources.withColumnRenamed("source", "name")
    members = doc_offsets.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    members = materialize_table(members, "members")

    draw_ranges = split_quotas(sources.select("stream", "quota"), num_shards, seed)
    draws = F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1))
    shard_draws = draw_ranges.select("shard", "stream", draws.alias("draw"))
    placements = _sample_document_copies(members, max_epochs, block_words, seed).join(
        shard_draws, ["stream", "draw"]
    )
    order = F.xxhash64(F.lit(seed), "stream", "position").alias("order")
    return Mixture(
        docs, members, placements.select(*ROW_KEY, "offset", "shard", order), num_shards
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = SEED) -> DataFrame:
    """Split ``(stream, quota)`` into ``(shard, stream, first, quota)``, omitting zero quotas.

    Each stream's draw ranges are disjoint and cover its quota, and shard totals differ by at most
    one. Each tree node is one row, with an entry for every stream that has blocks in that node.
    """
    share = F.struct("stream", F.lit(0).cast("long").alias("first"), "quota")
    nodes = (
        quotas.filter("quota > 0")
        .agg(
            F.sort_array(F.collect_list(share)).alias("shares"),
            F.sum("quota").alias("blocks"),
        )
        .withColumns({"shard": F.lit(0), "shards": F.lit(num_shards)})
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = _repartition_nodes(nodes)
        nodes = _split_nodes(nodes, seed)
    return _repartition_nodes(nodes).select("shard", F.inline("shares"))


def _full_row_key(docs: DataFrame) -> list[Column]:
    """Build a row key from all columns, so rows with the same key are interchangeable."""
    other_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return row_key(
        *(
            part
            for column in other_cols
            for part in (column.isNull(), column.cast("string"))
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``stream`` id, size, ``target`` word count and block ``quota``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each prefix of
    capped sources, the remaining budget implies a words-per-weight level for the others. The actual
    level is the maximum of these.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    fill_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = budget * F.sum("source_size").over(
        full_window
    ) - exclusive_running_sum(cap, fill_window)
    remaining_weight = F.sum(weight).over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.zeroifnull(F.max("level").over(full_window))
    return (
        sources.withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn("stream", F.row_number().over(fill_window))
        .withColumn("target", F.least(cap, level * weight))
        .withColumn("quota", F.ceil(F.col("target") / block_words))
        .drop("level", "weight")
    )


def _sample_document_copies(
    members: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return one row per sampled copy, with its stream ``position`` and its block's ``draw``."""
    size, position = F.col("size"), F.col("position")
    block = F.floor(position / block_words).cast("decimal(19, 0)")
    draw = F.pmod(block * _PRIME + F.xxhash64(F.lit(seed), "stream"), F.col("quota"))
    return (
        members.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("position", F.col("epoch") * F.col("source_size") + F.col("offset"))
        .filter((size > 0) & (position + size / 2 < F.col("target")))
        .withColumn("draw", draw.cast("long"))
    )


def _repartition_nodes(nodes: DataFrame) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce the small but compute-heavy nodes."""
    return nodes.repartition(_get_shuffle_partitions(nodes), "shard")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Build the next tree level. Single-shard nodes have no left child and pass through unchanged."""
    node_key = F.xxhash64(F.lit(seed), "shard", "shards")

    def sample_share(state: Column, share: Column) -> Column:
        key = F.xxhash64(node_key, share.stream)
        sampled = F.array(
            _sample_hypergeometric(state.blocks, share.quota, state.wanted, key)
        )
        next_state = F.transform(
            sampled,
            lambda n: _sampling_state(
                state.blocks - share.quota,
                state.wanted - n,
                F.array_append(state.taken, n),
            ),
        )
        return next_state[0]

    def get_remaining_share(share: Column, n: Column) -> Column:
        return share.withField("first", share.first + n).withField(
            "quota", share.quota - n
        )

    def build_child(shard: Column, shards: Column, blocks: Column, share_fn) -> Column:
        shares = F.filter(
            F.zip_with("shares", "taken", share_fn), lambda entry: entry.quota > 0
        )
        fields = {"shares": shares, "blocks": blocks, "shard": shard, "shards": shards}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    shard = F.col("shard")
    shards = F.col("shards")
    blocks = F.col("blocks")
    left_shards = F.shiftright(shards, 1)
    left_blocks = F.col("wanted")
    left = build_child(
        shard, left_shards, left_blocks, lambda share, n: share.withField("quota", n)
    )
    right = build_child(
        shard + left_shards,
        shards - left_shards,
        blocks - left_blocks,
        get_remaining_share,
    )
    initial_state = _sampling_state(blocks, left_blocks, F.array().cast("array<long>"))
    return (
        nodes.withColumn("wanted", F.call_function("div", blocks * left_shards, shards))
        .withColumn(
            "taken",
            F.aggregate(
                "shares", initial_state, sample_share, lambda state: state.taken
            ),
        )
        .select(F.inline(F.array(left, right)))
        .filter(shards > 0)
    )


def _sampling_state(
    blocks: Column, remaining_draws: Column, sampled_counts: Column
) -> Column:
    return F.struct(
        blocks.alias("blocks"),
        remaining_draws.alias("wanted"),
        sampled_counts.alias("taken"),
    )


def _sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes when drawing without replacement.

    Uses the Gumbel-max trick: one pass over the possible values accumulates log probabilities from
    the ratio of consecutive terms and keeps the value that maximises log probability plus noise.
    """
    mean = draws * (successes / population)
    radius = _MAX_STD_DEVIATIONS * (
        F.sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 1
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - radius)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + radius))

    def build_state(log_weight: Column, score: Column, value: Column) -> Column:
        best = F.struct(score.alias("score"), value.alias("value"))
        return F.struct(log_weight.alias("log_weight"), best.alias("leader"))

    def update_state(acc: Column, value: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, value), 12) + 0.5) / 2**52
        undrawn_failures = (population - successes - draws + value + 1).cast("double")
        ratio = (successes - value) / (value + 1) * (draws - value) / undrawn_failures
        score = acc.log_weight - F.log(-F.log(uniform))
        next_state = build_state(acc.log_weight + F.log(ratio), score, value)
        return next_state.withField("leader", F.greatest(next_state.leader, acc.leader))

    initial_state = build_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc.leader.value,
    )
