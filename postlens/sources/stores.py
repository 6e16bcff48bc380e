"""Table stores backed by a Parquet directory or a relational database."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from postlens.workspace import materialize

# Databases that support array columns. For all others, arrays are serialized as JSON strings.
ARRAY_DATABASES = ("jdbc:postgresql:",)

# Databases that quote identifiers with backticks instead of double quotes.
BACKTICK_DATABASES = ("jdbc:mysql:", "jdbc:mariadb:")

JDBC_DEFAULTS = {"fetchsize": "10000", "batchsize": "10000"}
WRITE_ATTEMPTS = 3


class Store(Protocol):
    """Storage interface that jobs use to read and write tables."""

    def read(self, table: str) -> DataFrame:
        """Read the full table with the schema reported by the store."""

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Create the table, or overwrite its data and schema."""


class ParquetStore:
    """Tables stored as ``<base_dir>/<table>.parquet``, each a Parquet file or directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = str(base_dir).rstrip("/")

    def read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(self._path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"


class JdbcStore:
    """Tables in a relational database.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. Reads are
    range-partitioned if the table has an integer ``partition_column``. Each read or write opens
    at most ``max_connections`` connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        partition_column: str = "id",
        max_connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._options = {**JDBC_DEFAULTS, **(options or {}), "url": url}
        self._split_column = partition_column
        self._connections = max_connections

    def read(self, table: str) -> DataFrame:
        unpartitioned_df = self._reader().load(dbtable=table)
        column_types = {field.name: field.dataType for field in unpartitioned_df.schema}
        if not isinstance(column_types.get(self._split_column), IntegralType):
            return unpartitioned_df
        column = self._quoted(self._split_column)
        lower, upper = self._ask(
            f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
        )
        if lower is None:
            return unpartitioned_df
        return self._reader().load(
            dbtable=table,
            partitionColumn=self._split_column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self._connections,
        )

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the table and validate its row count.

        Tasks commit independently, so losing an executor just after a commit causes the retried
        task to insert duplicates. A row count mismatch detects this and triggers a full rewrite.
        """
        df = self._storable(df)
        expected_count = df.count()
        for _ in range(WRITE_ATTEMPTS):
            writer = df.write.format("jdbc").mode("overwrite").options(**self._options)
            writer.save(dbtable=table, numPartitions=self._connections)
            (actual_count,) = self._ask(f"SELECT COUNT(*) AS n FROM {table}")
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows after {expected_count} were written"
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        if not self._url.startswith(ARRAY_DATABASES):
            arrays = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, ArrayType)
            ]
            df = df.withColumns({name: F.to_json(f"`{name}`") for name in arrays})
        return materialize(df)

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(**self._options)

    def _ask(self, query: str) -> Row:
        return self._reader().load(query=query).first()

    def _quoted(self, identifier: str) -> str:
        quote = "`" if self._url.startswith(BACKTICK_DATABASES) else '"'
        return quote + identifier.replace(quote, quote * 2) + quote


def overwrite_all(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite tables in parallel for Parquet, otherwise sequentially to limit connections."""
    max_workers = len(tables) if isinstance(store, ParquetStore) else 1
    with ThreadPoolExecutor(max_workers) as pool:
        list(pool.map(store.overwrite, tables, tables.values()))


def open_store(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> Store:
    """Return a JDBC store for a JDBC URL, or a Parquet store for a directory path."""
    if location.startswith("jdbc:"):
        return JdbcStore(spark, location, jdbc_options)
    return ParquetStore(spark, location)
