"""Joins that handle skewed keys and lookup tables too large to broadcast."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from postlens.workspace import materialize

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot
# keys. They are broadcast as hashes, which takes a few megabytes at most.
MAX_HOT_KEYS = 100_000

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8

# Bytes Spark stores per field, and per row for the null bitmap, excluding variable-length data.
FIELD_BYTES = 8

# Target keys per 64-bit Bloom filter slot. Exceeded if the filter would be too large to broadcast.
KEYS_PER_SLOT = 8


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured (not estimated) size of ``df`` is within the broadcast limit."""
    size = df.agg(F.sum(_size_in_bytes(F.struct("*"), df.schema))).first()[0] or 0
    return size <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit. It should be cheap to read twice."""
    return F.broadcast(df) if fits_broadcast(df) else df


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, joining on all columns of ``keys``.

    The keys are broadcast if they fit. Otherwise a Bloom filter is broadcast, and only rows that
    pass it are shuffled for an exact comparison. ``keys`` should be cheap to read several times.
    """
    key_cols = keys.columns
    candidates = df
    non_candidates = df.limit(0)
    max_slots = broadcast_limit(df.sparkSession) // (3 * FIELD_BYTES)
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    elif max_slots > 0 and df.select(*key_cols).dtypes == keys.dtypes:
        digest = F.xxhash64(*key_cols)
        slot = F.pmod(digest, F.lit(min(max_slots, keys.count() // KEYS_PER_SLOT + 1)))
        bits = (
            _bit_mask(digest, 46)
            .bitwiseOR(_bit_mask(digest, 52))
            .bitwiseOR(_bit_mask(digest, 58))
        )
        bloom = keys.groupBy(slot.alias("_slot")).agg(F.bit_or(bits).alias("_bits"))
        probed = df.join(
            F.broadcast(materialize(bloom)), slot == F.col("_slot"), "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(bits) == bits
        candidates, non_candidates = (
            probed.filter(c).drop("_slot", "_bits") for c in (might_match, ~might_match)
        )
    unmatched = candidates.join(keys, key_cols, "left_anti").unionByName(non_candidates)
    return candidates.join(keys, key_cols, "left_semi"), unmatched


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Inner-join facts to a lookup table with one row per key. Fact columns come first.

    The lookup is broadcast if it fits. Otherwise each hot key's facts are salted across several
    tasks, and its lookup row is replicated per salt. Either way the join reads the facts once.

    ``key_counts`` has one ``(key, number of facts)`` row per key. Pass it if available to avoid an
    extra scan of the facts. The lookup is read several times and should be materialized.
    ``tasks`` sets the number of partitions for a salted join, which is otherwise left to Spark.
    """
    lookup = lookup.withColumnRenamed(key, "_key")
    same_key = F.col(key) == F.col("_key")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), same_key).drop("_key")
    if key_counts is None:
        key_counts = facts.groupBy(key).count()
    hot_keys = F.broadcast(_find_hot_keys(key_counts.toDF("_key", "_facts"), tasks))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salts must be deterministic across task retries, which rules out random numbers.
    salt_hash = F.hash(F.spark_partition_id(), *{"id"}.intersection(facts.columns))
    salted = facts.join(hot_keys, _hash_key(key) == F.col("_hot"), "left")
    salted = salted.withColumn("_salt", F.pmod(salt_hash, num_salts)).drop(
        "_hot", "_salts"
    )
    replicated = lookup.join(hot_keys, _hash_key("_key") == F.col("_hot"), "left")
    replicated = replicated.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if tasks:
        salted = salted.repartition(tasks, key, "_salt")
        replicated = replicated.repartition(tasks, "_key", "_copy")
    joined = salted.join(replicated, same_key & (F.col("_salt") == F.col("_copy")))
    return joined.drop("_salt", "_key", "_hot", "_salts", "_copy")


def _find_hot_keys(key_counts: DataFrame, tasks: int | None) -> DataFrame:
    """Return the hash of each hot key and the number of salts to spread its facts over."""
    tasks = tasks or int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = key_counts.agg(F.sum("_facts")).scalar() / MAX_HOT_KEYS
    num_salts = F.least(
        F.ceil(F.col("_facts") / threshold), F.lit(SALTS_PER_TASK * tasks)
    ).cast("int")
    hot_keys = key_counts.filter(F.col("_facts") > threshold).withColumn(
        "_salts", num_salts
    )
    return materialize(
        hot_keys.groupBy(_hash_key("_key").alias("_hot")).agg(
            F.max("_salts").alias("_salts")
        )
    )


def _hash_key(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def _bit_mask(digest: Column, start: int) -> Column:
    """Return a long with one bit set, selected by the six hash bits at offset ``start``."""
    position = F.shiftrightunsigned(digest, start).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _size_in_bytes(value: Column, kind: DataType) -> Column:
    """Return the stored size of a value, or infinity for an unsupported type."""
    match kind:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case AtomicType():
            data_bytes = F.lit(0)
        case StructType():
            data_bytes = sum(
                (_size_in_bytes(value[field.name], field.dataType) for field in kind),
                F.lit(0),
            )
        case ArrayType():
            data_bytes = F.aggregate(
                value,
                F.lit(0.0),
                lambda acc, x: acc + _size_in_bytes(x, kind.elementType),
            )
        case _:
            data_bytes = F.lit(float("inf"))
    return FIELD_BYTES + F.zeroifnull(data_bytes)
