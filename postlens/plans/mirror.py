"""Incrementally maintain a stored copy of the posts and their word counts from change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.defaults import MIN_CAPTIONS
from postlens.functions import text
from postlens.operators.changes import (
    is_delete,
    get_latest_changes,
    sample_delta,
    word_count_delta,
)
from postlens.operators.ordering import top_per_group
from postlens.operators.partitioning import repartition_if_small
from postlens.operators.profiles import (
    explode_cluster_words,
    cluster_word_counts,
    word_lists,
)
from postlens.operators.sample import (
    CAPTION_COUNT_COL,
    TEXT_COUNT_COL,
    aggregate_accounts,
    build_active_sample,
    get_active_users,
    count_captions_by_user,
    sample_accounts,
    sample_posts,
)
from postlens.operators.words import count_words, with_word_ids
from postlens.plans.model import CaptionModel
from postlens.schema import ACCOUNT_ATTRIBUTES, POST_COLUMNS, POST_SCHEMA
from postlens.sources.batches import BatchTable, KeyedTable
from postlens.sources.stores import Store
from postlens.workspace import materialize

FIRST_VERSION = 0

_ACCOUNT_COLUMNS = ("username", *ACCOUNT_ATTRIBUTES)

# Additional per-account counts: total posts, and captions on posts with a non-null id.
_POSTS = "_posts"
_KEYED_CAPTIONS = "_keyed_captions"
_COUNT_COLUMNS = (CAPTION_COUNT_COL, TEXT_COUNT_COL, _POSTS, _KEYED_CAPTIONS)


class PostsMirror:
    """A stored copy of the posts, updated by merging change logs.

    Each row records its latest change id, and deleted posts are retained as tombstones. Merges
    are therefore idempotent, and logs can be applied out of order.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: StructType = POST_SCHEMA
    ):
        self._schema = (
            StructType(list(schema)).add("change_id", "long").add("op", "string")
        )
        self._rows = KeyedTable(spark, f"{base_dir}/posts", self._schema, ["id"])

    def load(self, posts: DataFrame) -> None:
        """Write the initial snapshot of the posts, unless the mirror is already initialized."""
        if not self._rows.batches():
            self._load_derived(posts)
            cdc_defaults = {
                "change_id": F.lit(None).cast("long"),
                "op": F.lit("insert"),
            }
            self._rows.replace(FIRST_VERSION, posts.withColumns(cdc_defaults))

    def merge(self, changes: DataFrame) -> None:
        """Apply a change log atomically. The final write commits the new version."""
        version = self._next_version()
        incoming = get_latest_changes(changes.to(self._schema))
        self._rows.write(
            version, self._decide(version, self._rows.with_stored(version, incoming))
        )

    def posts(self) -> DataFrame:
        """Return the current posts, excluding tombstones."""
        return self._rows.read().filter(~is_delete()).drop("change_id", "op")

    def _next_version(self) -> int:
        return max(self._rows.batches(), default=FIRST_VERSION) + 1

    def _load_derived(self, posts: DataFrame) -> None:
        """Write the initial version of the tables derived from the posts."""

    def _decide(self, version: int, candidates: DataFrame) -> DataFrame:
        """Return the latest record for each post among the incoming and stored rows."""
        return materialize(get_latest_changes(candidates.drop("stored")))


class WordCountMirror(PostsMirror):
    """A mirror that also maintains the sample's word counts incrementally."""

    _kept_columns: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, base_dir: str, min_captions: int = MIN_CAPTIONS
    ):
        super().__init__(spark, base_dir)
        self._min_captions = min_captions
        self._counts = KeyedTable(
            spark,
            f"{base_dir}/word_counts",
            "value string, count long",
            ["value"],
            alive="count > 0",
        )

    def word_counts(self) -> DataFrame:
        """Return the stored ``(value, count)`` rows, always consistent with :meth:`posts`."""
        return self._counts.read(before=self._next_version())

    def publish(self, store: Store) -> None:
        """Overwrite the tables in ``store`` that this mirror maintains."""
        store.overwrite("word_counts", with_word_ids(self.word_counts()))

    def _load_derived(self, posts: DataFrame) -> None:
        self._load_sample(build_active_sample(posts, self._min_captions))

    def _decide(self, version: int, candidates: DataFrame) -> DataFrame:
        candidates = materialize(candidates)
        changes = super()._decide(version, candidates)
        replaced = candidates.filter(F.col("stored") & ~is_delete()).select(
            *POST_COLUMNS
        )
        self._update_derived(version, changes, replaced)
        return changes

    def _update_derived(
        self, version: int, changes: DataFrame, replaced: DataFrame
    ) -> None:
        """Write a new version of the derived tables before :meth:`posts` reflects the changes."""
        delta = sample_delta(
            self.posts(),
            changes,
            self._min_captions,
            self._kept_columns,
            replaced=replaced,
            counts=self._caption_counts(),
        )
        self._update_sample(version, materialize(delta))

    def _caption_counts(self) -> DataFrame | None:
        """Return caption counts per user, or None if that would require scanning the posts."""

    def _load_sample(self, sample: DataFrame) -> None:
        self._counts.replace(FIRST_VERSION, count_words(sample))

    def _update_sample(self, version: int, delta: DataFrame) -> None:
        self._counts.add(version, word_count_delta(delta))


class ResultsMirror(WordCountMirror):
    """A mirror that maintains all of the main job's tables using a fixed model.

    Only posts added to, removed from or updated in the sample are labeled and counted. Sampled
    posts are stored as full rows with their clusters, so publishing shuffles only changed rows.
    Accounts are stored with pre-aggregated counts, so both account tables and the active users
    can be derived without scanning the posts.
    """

    _kept_columns = POST_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        model: CaptionModel,
        min_captions: int = MIN_CAPTIONS,
    ):
        super().__init__(spark, base_dir, min_captions)
        self._model = model
        sample_schema = StructType(list(POST_SCHEMA)).add("cluster", "integer")
        self._sample = KeyedTable(
            spark,
            f"{base_dir}/sample",
            sample_schema,
            ["id"],
            alive="cluster IS NOT NULL",
        )
        profile_schema = "cluster int, word string, count long"
        self._profiles = KeyedTable(
            spark,
            f"{base_dir}/profiles",
            profile_schema,
            ["cluster", "word"],
            alive="count > 0",
        )
        account_schema = StructType([POST_SCHEMA[name] for name in _ACCOUNT_COLUMNS])
        for name in _COUNT_COLUMNS:
            account_schema.add(name, "long")
        self._accounts = BatchTable(spark, f"{base_dir}/accounts", account_schema)

    def publish(self, store: Store) -> None:
        if FIRST_VERSION not in self._sample.batches():
            raise ValueError(
                "this mirror was not started with a model; use a new folder"
            )
        super().publish(store)
        account_counts = self._tallies().drop(_POSTS, _KEYED_CAPTIONS)
        version = self._next_version()
        users = get_active_users(account_counts, self._min_captions, tallied=True)
        store.overwrite("accounts", account_counts.select(*_ACCOUNT_COLUMNS))
        store.overwrite(
            "sample_accounts", sample_accounts(account_counts, users, tallied=True)
        )
        store.overwrite("sample_posts", self._sample.read(before=version))
        store.overwrite(
            "cluster_words", word_lists(self._profiles.read(before=version))
        )

    def _tallies(self) -> DataFrame:
        """Return the per-account counts for :meth:`posts`, backfilling them if missing."""
        version = self._next_version() - 1
        if version not in self._accounts.batches():
            self._accounts.write(version, _aggregate_account_counts(self.posts()))
        return self._accounts.read_batches([version]).drop("batch")

    def _caption_counts(self) -> DataFrame:
        keyed_counts = self._tallies().withColumn(
            CAPTION_COUNT_COL, F.col(_KEYED_CAPTIONS)
        )
        return count_captions_by_user(
            keyed_counts.dropna(subset=["username"]), tallied=True
        )

    def _load_derived(self, posts: DataFrame) -> None:
        posts = posts.to(POST_SCHEMA)
        self._accounts.write(FIRST_VERSION, _aggregate_account_counts(posts))
        users = get_active_users(self._tallies(), self._min_captions, tallied=True)
        self._sample.replace(
            FIRST_VERSION, self._model.label(sample_posts(posts, users))
        )
        stored = self._sample.read(before=FIRST_VERSION + 1).select(
            "desc_image", "cluster"
        )
        labeled = materialize(
            repartition_if_small(
                stored, users.agg(F.sum("image_count")).first()[0] or 0
            )
        )
        self._load_sample(labeled)
        self._profiles.replace(FIRST_VERSION, cluster_word_counts(labeled))

    def _update_derived(
        self, version: int, changes: DataFrame, replaced: DataFrame
    ) -> None:
        super()._update_derived(version, changes, replaced)
        # A change with a null id matches no post, but supersedes any earlier null-id change.
        if not changes.filter(F.isnull("id")).isEmpty():
            superseded = self._rows.updated(before=version).filter(
                F.isnull("id") & ~is_delete()
            )
            replaced = replaced.unionByName(superseded.select(*POST_COLUMNS))
        decrements = _aggregate_account_counts(replaced).withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        combined = (
            self._tallies()
            .unionByName(decrements)
            .unionByName(_aggregate_account_counts(changes.filter(~is_delete())))
        )
        totals = combined.groupBy(*_ACCOUNT_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        self._accounts.write(version, totals.filter(F.col(_POSTS) > 0))

    def _update_sample(self, version: int, delta: DataFrame) -> None:
        super()._update_sample(version, delta)
        labeled = materialize(
            self._model.label(delta).select(*delta.columns, "cluster")
        )
        updates = labeled.withColumn(
            "cluster", F.when(F.col("sign") > 0, F.col("cluster"))
        )
        self._sample.write(version, top_per_group(updates, ["id"], [F.desc("sign")], 1))
        grouped_words = explode_cluster_words(labeled, "sign").groupBy(
            "cluster", "word"
        )
        self._profiles.add(version, grouped_words.agg(F.sum("sign").alias("count")))


def run_refresh(
    store: Store,
    mirror_dir: str,
    posts: DataFrame,
    changes: DataFrame,
    min_captions: int = MIN_CAPTIONS,
    model: CaptionModel | None = None,
) -> None:
    """Merge a change log into the mirror in ``mirror_dir`` and overwrite ``word_counts``.

    If a model is given, all five result tables are overwritten; it must be the same in every run.
    ``posts`` is read only on the first run, to initialize the mirror.
    """
    if model is None:
        mirror = WordCountMirror(posts.sparkSession, mirror_dir, min_captions)
    else:
        mirror = ResultsMirror(posts.sparkSession, mirror_dir, model, min_captions)
    mirror.load(posts)
    mirror.merge(changes)
    mirror.publish(store)


def _aggregate_account_counts(posts: DataFrame) -> DataFrame:
    return aggregate_accounts(
        posts.select(*POST_COLUMNS),
        F.count_if(text.has_text("desc_image")).alias(TEXT_COUNT_COL),
        F.count("*").alias(_POSTS),
        F.count_if(F.isnotnull("id") & F.isnotnull("desc_image")).alias(
            _KEYED_CAPTIONS
        ),
    )
