"""Shared pieces of the corpus operators: reading documents, words, batches and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import work_dir
from tablesmith.sources.tables import read_table

#: Separators of words: blank and the control characters from tab to carriage return. This is
#: also where Python's ``bytes.split()`` cuts.
SEPARATORS = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 2_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def words(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use refers to it, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared checkpoint folder and read it back.

    Cuts lineage like a checkpoint, survives lost executors, and later stages
    read only the columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """A stored table, marked for broadcast if it was counted to have few rows.

    For tables of short rows; larger ones are joined by whatever way Spark plans.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES,
                size: Callable[[bytes], int] = len) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.array([size(x) for x in _raw(batch.column(text))], dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as a zstd frame: a third less to shuffle than plain text, which Spark compresses faster but less."""
    pack = zstandard.ZstdCompressor(level=1)
    for batch in text_chunks(batches):
        yield _with_texts(batch, [pack.compress(x) for x in raw_texts(batch)])


def unpacked_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`packed_texts` with their texts as UTF-8, in chunks of bounded size."""
    unpack = zstandard.ZstdDecompressor()
    for batch in text_chunks(batches, size=zstandard.frame_content_size):
        yield _with_texts(batch, [unpack.decompress(x) for x in raw_texts(batch)])


def _with_texts(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def _raw(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def raw_texts(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; NULL is the empty text."""
    return _raw(batch.column(text))
