"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import configured
from postlens.sources.files import delete_on_exit
from postlens.workspace import new_folder, ship_package

ROW_KEY = ("doc", "version")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage, deleted on application exit.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. Spark
    can also apply skew join optimization to it, which it cannot do directly on an aggregation.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    ship_package(spark)
    with configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*extra_cols: Column) -> list[Column]:
    """Return ``doc`` and ``version``, a compact non-null key for joining results to documents.

    The key combines the id with a checksum of the text and any extra columns. Rows with a null or
    duplicate id therefore keep their own results, and only identical rows share a key.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return [doc_key.alias("doc"), F.hash("text", *extra_cols).alias("version")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_row_key(
    docs: DataFrame, lookup_df: DataFrame, value_col: str
) -> tuple[DataFrame, str]:
    """Left-join ``value_col`` from ``lookup_df``, which has one row per :func:`row_key`.

    Return the joined DataFrame and the column's name, which may be suffixed to avoid a collision.
    """
    aliases = {name: unique_column_name(docs, name) for name in (*ROW_KEY, value_col)}
    join_keys = [aliases[name] for name in ROW_KEY]
    keyed_df = docs.withColumns(dict(zip(join_keys, row_key())))
    renamed_df = lookup_df.select(*aliases).toDF(*aliases.values())
    return (
        keyed_df.join(renamed_df, join_keys, "left").drop(*join_keys),
        aliases[value_col],
    )


def with_struct_fields(df: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    columns = {field: F.col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct_expr).withColumns(columns).drop(temp_col)


def with_offset(
    df: DataFrame, output_col: str, group_col: str, sort_hash: Column, size: Column
) -> DataFrame:
    """Add each row's offset in its group: the sum of preceding sizes in ``sort_hash`` order.

    The leading bits of the 64-bit hash range-partition each group into slices. Only slice totals go
    through a single task, so groups can be any size. The result is independent of the slice count.
    """
    prefix_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    slice_col = unique_column_name(df, "part")
    base_col = unique_column_name(df, "base")
    sliced_df = df.withColumn(
        slice_col,
        F.struct(
            F.col(group_col).alias("group"),
            F.shiftright(sort_hash, 64 - prefix_bits).alias("slice"),
        ),
    )
    group_window = Window.partitionBy(f"{slice_col}.group").orderBy(
        f"{slice_col}.slice"
    )
    base_offsets = (
        sliced_df.groupBy(slice_col)
        .agg(F.sum(size).alias("total"))
        .select(
            slice_col,
            exclusive_running_sum(F.col("total"), group_window).alias(base_col),
        )
    )
    offset = F.col(base_col) + exclusive_running_sum(
        size, Window.partitionBy(slice_col).orderBy(sort_hash)
    )
    return (
        sliced_df.join(base_offsets, slice_col)
        .withColumn(output_col, offset)
        .drop(slice_col, base_col)
    )


def exclusive_running_sum(value: Column, window) -> Column:
    """Return the running sum of ``value`` over an ordered window, excluding the current row."""
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
