"""Sinks: create-or-replace, idempotent batch append, range buckets, pruned lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Create or replace the table at ``path`` (Parquet) and return the path."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a stored table with at least one data file."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def write_batch(df: DataFrame, path: str, batch_col: str, batch: int) -> str:
    """Add one numbered batch to a table partitioned by ``batch_col``.

    Only the folder of that batch is replaced (dynamic partition overwrite), so
    writing the same batch again after a stop never adds a second copy, and the
    other batches are left untouched. Columns of the table that the batch omits are stored
    as NULL of their type.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        omitted = [f for f in spark.read.parquet(path).schema if f.name not in (*df.columns, batch_col)]
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in omitted})
    (df.withColumn(batch_col, F.lit(batch).cast("int"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(batch_col)
       .parquet(path))
    return path


def bucket_of(key: str, width: int) -> Column:
    """``key div width`` as bigint: integral division truncating toward zero."""
    if width <= 0:
        raise ValueError("width must be positive")
    return F.expr(f"cast(`{key}` as bigint) div {int(width)}")


def bucket_value(value: int, width: int) -> int:
    """The same truncating division on the driver, for a lookup literal."""
    q = abs(int(value)) // int(width)
    return -q if value < 0 else q


def write_range_partitioned(df: DataFrame, key: str, width: int, path: str,
                            bucket_col: str = "bucket") -> str:
    """Write rows into folders ``bucket=key div width``, created as rows need them.

    The rows are rebalanced on the bucket column before the write: adaptive
    execution sizes the partitions from the data and splits a bucket holding a
    large share of the rows over several tasks, while each ordinary bucket is
    written by one task as few files. Rows inside each file are sorted by key,
    so Parquet statistics skip row groups on point lookups.
    """
    bucketed = df.withColumn(bucket_col, bucket_of(key, width))
    (bucketed.hint("rebalance", bucket_col)
             .sortWithinPartitions(bucket_col, key)
             .write.mode("overwrite")
             .partitionBy(bucket_col)
             .parquet(path))
    return path


def add_to_buckets(df: DataFrame, key: str, width: int, path: str, load: int, bucket_col: str = "bucket") -> str:
    """Add one numbered load to a folder of range buckets, creating the buckets it needs.

    Rows whose key an earlier or later load stored are left out, and a key that the load itself
    repeats is stored once (its smallest row); keys must not be NULL. The rows of a load lie in
    ``bucket=<n>/load=<load>``, and those folders alone are replaced, so a load that stopped half
    way or runs again adds no copies.
    """
    spark = df.sparkSession
    once = df.groupBy(F.col(key).alias("_ts_key")).agg(F.min(F.struct(*df.columns)).alias("_ts_row")).select("_ts_row.*")
    rows = once.withColumn(bucket_col, bucket_of(key, width))
    if table_exists(spark, path):
        stored = (spark.read.parquet(path).where(F.col("load") != F.lit(load))
                       .select(F.col(bucket_col).cast("bigint").alias(bucket_col), key))
        rows = rows.join(stored, [bucket_col, key], "left_anti").select(*df.columns, bucket_col)
    (rows.withColumn("load", F.lit(load))
         .hint("rebalance", bucket_col)
         .sortWithinPartitions(bucket_col, key)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(bucket_col, "load")
         .parquet(path))
    return path


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  bucket_col: str = "bucket") -> DataFrame:
    """A range-bucketed folder read back whole, with the bucket column as bigint
    (partition discovery would otherwise infer the narrowest integer type).

    ``schema`` names the columns stored in the files; with it, a folder without rows can be read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(bucket_col, T.LongType())]))
    df = reader.parquet(path)
    return df.withColumn(bucket_col, F.col(bucket_col).cast("bigint"))


def partition_lookup(spark: SparkSession, path: str, key: str, width: int, value: int,
                     bucket_col: str = "bucket", keep_bucket: bool = False) -> DataFrame:
    """Rows with ``key = value`` from a range-bucketed folder, listing and reading one bucket.

    The key equality is pushed into the Parquet scan. A key outside every bucket gives no rows.
    """
    bucket = bucket_value(value, width)
    folder = f"{path.rstrip('/')}/{bucket_col}={bucket}"
    source = spark.read.option("basePath", path).parquet(folder) if table_exists(spark, folder) else spark.read.parquet(path)
    out = source.where((F.col(bucket_col) == F.lit(bucket)) & (F.col(key) == F.lit(int(value))))
    return out if keep_bucket else out.drop(bucket_col)
