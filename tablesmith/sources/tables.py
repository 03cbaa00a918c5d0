"""Read the registry, corpus and grid tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.relational import assign_serial

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_with_position(spark: SparkSession, path: str, out: str = "_pos") -> DataFrame:
    """A Parquet table plus a stable row-position key ``file:row``.

    The key comes from the scan's file metadata (file name and row index inside
    the file), so it is the same under any split size or partition count and
    tells exact repeated rows apart.
    """
    df = spark.read.parquet(path)
    return df.select(
        "*",
        F.concat_ws(":", F.col("_metadata.file_name"),
                    F.col("_metadata.row_index").cast("string")).alias(out),
    )


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A newline-separated word file as (line_no, word), numbered 1.. in file order.

    Lines are split at newlines only and keep their text exactly (a carriage
    return before the newline stays). The numbering follows file name, then
    position inside the file, so a folder of word files is numbered file after
    file.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(F.col("_metadata.file_name").alias("_ts_file"),
                       F.monotonically_increasing_id().alias("_ts_at"), F.col("value").alias("word"))
    return assign_serial(lines, ["_ts_file", "_ts_at"], out="line_no").select("line_no", "word")


def inline_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small literal table (e.g. a dimension list) from Python rows and a DDL schema."""
    return spark.createDataFrame(list(rows), schema)
