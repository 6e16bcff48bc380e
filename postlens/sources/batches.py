"""Parquet tables partitioned by batch id, for jobs that may be interrupted at any point.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. A job
that derives batch n from earlier batches can retry it idempotently, with no lost or duplicate
rows. A batch writes only its own rows, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.operators.joins import split_by_keys
from postlens.operators.ordering import top_per_group
from postlens.sources import files
from postlens.workspace import materialize

# Number of batches between checks for whether to compact a table into a new snapshot.
SNAPSHOT_INTERVAL = 32

# Makes Spark write a _SUCCESS marker on commit. Some clusters disable this option.
MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchTable:
    """An append-only table stored in ``<path>/batch=<n>`` partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order."""
        markers = files.glob(self._spark, f"{self._path}/batch=*/_SUCCESS")
        batch_ids = sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any output from a previous attempt."""
        writer = df.to(self.schema).write.mode("overwrite")
        writer.option(MARK_SUCCESS, True).parquet(f"{self._path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id below ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        reader = self._spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        )
        if batch_ids:
            reader.option("basePath", self._path)
        return reader.parquet(
            *[f"{self._path}/batch={batch_id}" for batch_id in batch_ids]
        )

    def stream(self, batch_id: int) -> DataFrame:
        """Read one batch as a streaming DataFrame."""
        return self._spark.readStream.schema(self.schema).parquet(
            f"{self._path}/batch={batch_id}"
        )


class SnapshotTable:
    """A table stored as a compacted snapshot plus subsequent update batches.

    Compaction runs once the updates have at least as many rows as the latest snapshot, keeping its
    cost proportional to the update volume. Partitions older than the latest snapshot are obsolete,
    but are retained for readers that are still using them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._updates = BatchTable(spark, f"{path}/updates", schema)
        self.schema = self._updates.schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(
            {*self._snapshots.batches(before), *self._updates.batches(before)}
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot of the table as of ``batch_id``."""
        self._snapshots.write(batch_id, df)

    def stream_snapshot(self, batch_id: int) -> DataFrame:
        """Read a snapshot written by :meth:`replace` as a streaming DataFrame."""
        return self._snapshots.stream(batch_id)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write an update batch, compacting earlier batches first if needed."""
        if batch_id and batch_id % SNAPSHOT_INTERVAL == 0:
            snapshot, updates = self._parts(batch_id)
            if updates.count() >= max(snapshot.count(), 1):
                self.replace(batch_id - 1, self.read(before=batch_id).hint("rebalance"))
        self._updates.write(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        snapshot, updates = self._parts(before)
        return snapshot.union(updates).drop("batch")

    def _parts(self, before: int | None) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and subsequent updates, both with a ``batch`` column."""
        base_ids = self._snapshots.batches(before)[-1:]
        update_ids = [
            i for i in self._updates.batches(before) if not base_ids or i > base_ids[0]
        ]
        return self._snapshots.read_batches(base_ids), self._updates.read_batches(
            update_ids
        )


class KeyedTable(SnapshotTable):
    """A table with one row per non-null key, where each batch is applied as an upsert.

    Keys must be unique within a batch. A row for which the SQL predicate ``alive`` is false is a
    tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        alive: str = "true",
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._alive = alive

    def add(self, batch_id: int, deltas: DataFrame) -> None:
        """Increment each key's stored values by the non-key columns of ``deltas``."""
        sums = [
            F.sum(name).alias(name) for name in deltas.columns if name not in self._keys
        ]
        self.write(
            batch_id, self.with_stored(batch_id, deltas).groupBy(*self._keys).agg(*sums)
        )

    def with_stored(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Union ``df`` with the latest rows for its keys prior to ``batch_id``, ready to merge.

        The ``stored`` column flags the existing rows. Duplicate keys in a snapshot are preserved.
        """
        snapshot, updates = self._parts(batch_id)
        df = materialize(df)
        history, _ = split_by_keys(snapshot.union(updates), df.select(*self._keys))
        recency_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
        )
        current = (
            history.withColumn("rank", recency_rank)
            .filter("rank = 1")
            .filter(self._alive)
        )
        stored = current.drop("batch", "rank").withColumn("stored", F.lit(True))
        return df.withColumn("stored", F.lit(False)).unionByName(stored)

    def updated(self, before: int) -> DataFrame:
        """Return the current rows upserted since the latest snapshot, without scanning it."""
        return self._latest(self._parts(before)[1])

    def read(self, before: int | None = None) -> DataFrame:
        snapshot, updates = self._parts(before)
        _, unchanged = split_by_keys(
            snapshot.drop("batch"), updates.select(*self._keys)
        )
        return unchanged.unionByName(self._latest(updates)).select(*self.schema.names)

    def _latest(self, history: DataFrame) -> DataFrame:
        latest = top_per_group(history, self._keys, [F.desc("batch")], 1)
        return latest.drop("batch", "rank").filter(self._alive)
