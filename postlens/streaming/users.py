"""Streaming jobs that maintain per-user tables and word counts for active users."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postlens.defaults import MIN_CAPTIONS
from postlens.operators.accounts import (
    account_observations,
    latest_observations,
    observed_values,
)
from postlens.operators.words import count_words
from postlens.schema import POST_SCHEMA
from postlens.sources.batches import KeyedTable
from postlens.streaming.feed import TableJob

# Number of salted keys used to distribute the captions that bypass per-user state.
SALT_BUCKETS = 256

# Salted keys and usernames share one column, since each column adds Python overhead per key. A
# salted key is this marker plus a bucket number. A username's leading marker is escaped by doubling.
SALT_MARKER = "#"

# Number of hash buckets for user activity state, which caps the state function calls per batch.
USER_BUCKETS = 2_048

_ACTIVITY_SCHEMA = pa.schema(
    {
        "username": pa.string(),
        "image_count": pa.int64(),
        "earliest": pa.list_(pa.int64()),
    }
)


class UpsertAccounts(TableJob):
    """Upsert each account's latest known attributes.

    Each value is stored with its post's timestamp and ID, so a late, older post cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = account_observations(
            spark.createDataFrame([], POST_SCHEMA)
        ).schema.toNullable()
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/accounts", schema, ["username"])
        )

    def load(self, posts: DataFrame) -> None:
        """Load the initial accounts from ``posts``, unless the table is already initialized."""
        self._start_from(latest_observations(account_observations(posts)))

    def changes(self, feed: DataFrame) -> DataFrame:
        updates_df = account_observations(feed, source=1)
        return latest_observations(
            updates_df.unionByName(self._initial_rows(feed.sparkSession))
        )

    def result(self) -> DataFrame:
        return observed_values(super().result())


class ActiveUsers(TableJob):
    """Maintain ``image_count`` and ``active_since`` for each active user.

    ``active_since`` is the ``created_at`` of the caption that reaches ``min_captions`` in event-time
    order, so a late post can move it earlier. Only the earliest ``min_captions`` timestamps are
    kept per user. If the feed can contain duplicates, wrap the job in ``DeduplicatePosts``.

    Users are hashed into ``groups`` buckets with one state entry each, and a batch rewrites only
    the buckets of its own users. Increase ``groups`` when batches are small and there are very many
    users. Never change it for an existing checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_captions: int = MIN_CAPTIONS,
        groups: int = USER_BUCKETS,
    ):
        schema = "username string, image_count long, active_since timestamp"
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/users", schema, ["username"])
        )
        self._min_captions = min_captions
        self._groups = groups

    def changes(self, feed: DataFrame) -> DataFrame:
        activity_schema = "username string, image_count long, earliest array<long>"
        earliest = F.array_compact(F.array(F.unix_micros("created_at"))).alias(
            "earliest"
        )
        return (
            feed.dropna(subset=["username", "desc_image"])
            .select("username", F.lit(1).cast("long").alias("image_count"), earliest)
            .mapInArrow(
                partial(_preaggregate_activity, self._min_captions), activity_schema
            )
            .withColumn("group", F.pmod(F.xxhash64("username"), F.lit(self._groups)))
            .groupBy("group")
            .applyInPandasWithState(
                partial(_update_activity_state, self._min_captions),
                "username string, image_count long, active_since long",
                "users binary",
                "update",
                GroupStateTimeout.NoTimeout,
            )
            .withColumn("active_since", F.timestamp_micros("active_since"))
        )


class WordCounts(TableJob):
    """Maintain word counts over active users' captions.

    A user's captions are buffered in state and emitted in the batch where the user reaches
    ``min_captions``. If the feed can contain duplicates, wrap the job in ``DeduplicatePosts``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_captions: int = MIN_CAPTIONS
    ):
        counts_table = KeyedTable(
            spark, f"{folder}/word_counts", "value string, count long", ["value"]
        )
        super().__init__(folder, counts_table)
        self._min_captions = min_captions

    def changes(self, feed: DataFrame) -> DataFrame:
        captions_df = feed.select("username", "desc_image").dropna()
        active_captions_df = (
            captions_df.mapInArrow(
                partial(_bypass_state_for_active_users, self._min_captions),
                captions_df.schema,
            )
            .withColumn("username", _salted_state_key())
            .groupBy("username")
            .applyInPandasWithState(
                partial(_buffer_until_active, self._min_captions),
                "desc_image string",
                "active boolean, waiting array<string>",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return count_words(active_captions_df)


def _aggregate_by_user(threshold: int, activity: pa.RecordBatch) -> pa.RecordBatch:
    """Return each user's total count and earliest timestamps, in order of first appearance."""
    usernames = activity["username"].dictionary_encode()
    user_indices = usernames.indices.to_numpy()
    counts = np.zeros(len(usernames.dictionary), np.int64)
    np.add.at(counts, user_indices, activity["image_count"].to_numpy())
    flat_user_indices = np.repeat(
        user_indices, activity["earliest"].value_lengths().to_numpy()
    )
    timestamps = activity["earliest"].flatten().to_numpy()
    order = np.lexsort((timestamps, flat_user_indices))
    offsets = flat_user_indices[order].searchsorted(np.arange(len(counts) + 1))
    earliest = pc.list_slice(
        pa.ListArray.from_arrays(offsets, timestamps[order]), 0, threshold
    )
    return pa.record_batch(
        [usernames.dictionary, counts, earliest], _ACTIVITY_SCHEMA.names
    )


def _preaggregate_activity(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate captions to a count and the earliest timestamps per user before the shuffle."""
    return (_aggregate_by_user(threshold, batch) for batch in batches)


def _update_activity_state(
    threshold: int, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch into a bucket's state and yield the active users it updated."""
    batches = []
    for pdf in pdf_iter:
        columns = [
            pa.array(pdf[field.name].to_numpy(), field.type)
            for field in _ACTIVITY_SCHEMA
        ]
        batches.append(pa.record_batch(columns, _ACTIVITY_SCHEMA.names))
        batches = [_aggregate_by_user(threshold, pa.concat_batches(batches))]
    merged = incoming = batches[0]
    if state.exists:
        existing = pa.ipc.read_record_batch(
            pa.py_buffer(state.get[0]), _ACTIVITY_SCHEMA
        )
        merged = _aggregate_by_user(threshold, pa.concat_batches([incoming, existing]))
    state.update((merged.serialize().to_pybytes(),))

    updated = merged[: len(incoming)]
    usernames, counts, timestamps = updated.filter(
        updated["image_count"].to_numpy() >= threshold
    ).columns
    if len(usernames):
        activation_times = pc.list_slice(
            timestamps, threshold - 1, threshold, return_fixed_size_list=True
        )
        active_since = np.array(activation_times.flatten().to_pylist(), object)
        yield pd.DataFrame(
            {
                "username": usernames.to_pylist(),
                "image_count": counts.to_numpy(),
                "active_since": active_since,
            }
        )


def _bypass_state_for_active_users(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Null out the username on captions of users who reach the threshold within this partition.

    To avoid hot-key skew, each such user's state receives one sentinel row with a null caption instead.
    """
    if batches := list(batches):
        usernames, captions = pa.concat_batches(batches).columns
        counts = usernames.value_counts()
        active_users = counts.field("values").filter(
            pc.greater_equal(counts.field("counts"), threshold)
        )
        masked_usernames = pc.if_else(
            pc.is_in(usernames, active_users), None, usernames
        )
        for columns in (
            [masked_usernames, captions],
            [active_users, pa.nulls(len(active_users), captions.type)],
        ):
            yield pa.record_batch(columns, ["username", "desc_image"])


def _salted_state_key() -> Column:
    """Return a caption's state key: the escaped username, or a salted key if the username is null."""
    username = F.col("username")
    marker = F.lit(SALT_MARKER)
    salt = F.pmod(F.xxhash64("desc_image"), F.lit(SALT_BUCKETS)).cast("string")
    return (
        F.when(username.isNull(), F.concat(marker, salt))
        .when(username.startswith(marker), F.concat(marker, username))
        .otherwise(username)
    )


def _buffer_until_active(
    threshold: int, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield the captions of active users and buffer the rest in state.

    This runs once per user, usually on only a few captions, where lists are cheaper than pandas.
    """
    is_salted_key = key[0].startswith(SALT_MARKER) and not key[0].startswith(
        2 * SALT_MARKER
    )
    was_active, buffered = state.getOption or (is_salted_key, [])
    is_active = was_active
    for pdf in pdf_iter:
        incoming = pdf["desc_image"].tolist()
        captions = [caption for caption in incoming if isinstance(caption, str)]
        buffered = [*buffered, *captions]
        is_active = (
            is_active or len(captions) < len(incoming) or len(buffered) >= threshold
        )
        if is_active:
            yield pd.DataFrame({"desc_image": buffered}, dtype=object)
            buffered = []
    if not was_active:
        state.update((is_active, buffered))
