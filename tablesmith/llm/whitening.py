"""Whiten embeddings: rotate and scale them so that their components are uncorrelated and of equal spread.

The covariance comes from whole numbers and is exact. Every entry becomes a whole number, the entries of a
dimension are shifted to start at zero, and their binary digits are sliced across rows: one bit plane for
each dimension and digit, packed 64 rows to a word. The sum of products of two dimensions is then the number of rows that
have both bits, counted by AND and popcount and weighted by the digits, over all pairs of planes. Tasks
send these sums as whole numbers, so neither the number of tasks nor their order changes a result. Only sums of the
size of the covariance matrix reach Spark's driver, which centres them as integers and finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.documents import stored
from tablesmith.sources.tables import read_table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Entries of this size and more, times SCALE, don't fit the whole numbers; their rows are dropped.
LARGEST = 2.0 ** 61
_LIMB = 40  # sums travel as digits of 40 bits, so that Spark can add them without overflow
_ROWS = 1 << 14  # rows that a task slices at once
_SUMS = "i int, j int, " + ", ".join(f"s{k} long" for k in range(4))


def _whole(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors in the batch: their rows, and floor(scale * entry) as a matrix.

    Rows with a missing, infinite, undefined or too large entry are left out.
    """
    column = batch.column("embedding").cast(pa.list_(pa.float64()))
    sizes = np.asarray(column.value_lengths().fill_null(0))
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten()
        entries = np.asarray(values.fill_null(np.nan)).reshape(len(rows), size)
        good = (np.abs(entries) < LARGEST / scale).all(axis=1)  # false for NaN
        yield rows[good], np.floor(entries[good] * scale).astype(np.int64)


def _vectors(scale: int):
    """(vector, size): the whole numbers of each vector, in as few bytes as its largest entry needs."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, z in _whole(batch, scale):
                widest = np.maximum(z.max(axis=1, initial=0), -1 - z.min(axis=1, initial=0))
                for width, low in ((1, 0), (2, 1 << 7), (4, 1 << 15), (8, 1 << 31)):
                    chosen = z[(widest >= low) & (widest < (1 << 8 * width - 1))].astype(f"<i{width}")
                    vectors = [x.tobytes() for x in chosen]
                    yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary()), pa.array([z.shape[1]] * len(vectors), pa.int32())],
                                                     ["vector", "size"])
    return pack


def _unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            vectors = batch.column("vector").slice(start, _ROWS).to_pylist()
            widths = np.array([len(v) // size for v in vectors])
            yield np.concatenate([np.frombuffer(b"".join([v for v, w in zip(vectors, widths) if w == width]), f"<i{width}")
                                  .astype(np.int64) for width in (1, 2, 4, 8)]).reshape(-1, size)


def scatter(z: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns of whole numbers, as Python's unbounded integers.

    >>> scatter(np.array([[1, -2], [3, 5]]))
    array([[10, 13],
           [13, 29]], dtype=object)
    """
    n, size = z.shape
    least = z.min(axis=0)
    shifted = (z - least).view(np.uint64)
    bits = np.bitwise_or.reduce(shifted, axis=0)
    dims, digits = np.nonzero(bits[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
    planes = np.zeros((len(dims), -(-n // 64) * 8), np.uint8)
    for k, (dim, digit) in enumerate(zip(dims, digits.astype(np.uint64))):
        packed = np.packbits(shifted[:, dim] >> digit & np.uint64(1) == 1)
        planes[k, :len(packed)] = packed
    planes = planes.view(np.uint64)
    weights = [1 << int(d) for d in digits]
    sums = np.zeros((size, size), object)
    for k, dim in enumerate(dims):
        both = np.bitwise_count(planes[k] & planes[k:]).sum(axis=1, dtype=np.int64)
        for i, dim2, times in zip(range(k, len(dims)), dims[k:], both.tolist()):
            product = times * weights[k] * weights[i]
            sums[dim, dim2] += product
            if dim != dim2:
                sums[dim2, dim] += product
            elif i > k:
                sums[dim, dim] += product
    least, totals = least.astype(object), shifted.astype(object).sum(axis=0)
    return sums + np.outer(least, totals) + np.outer(totals, least) + n * np.outer(least, least)


def _scattered(size: int):
    """Sums over the rows of each task: of 1 (i and j -1), of each dimension (j -1) and of products."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size + 1), object)  # row and column 0 stand for the constant 1
        for z in _unpacked(batches, size):
            if len(z):
                sums[0, 0] += len(z)
                sums[1:, 0] += z.astype(object).sum(axis=0)
                sums[1:, 1:] += scatter(z)
        i, j = np.tril_indices(size + 1)
        values = sums[i, j].tolist()
        limbs = [[v >> _LIMB * k & (1 << _LIMB) - 1 if k < 3 else v >> _LIMB * 3 for v in values] for k in range(4)]
        yield pa.RecordBatch.from_arrays([pa.array(i - 1, pa.int32()), pa.array(j - 1, pa.int32()), *[pa.array(x, pa.int64()) for x in limbs]],
                                         ["i", "j", *[f"s{k}" for k in range(4)]])
    return add


def _covered(size: int, n: int, sums: list[int], axes: np.ndarray):
    """(i, j, product): sums of products of whitened components over the rows of each task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for z in _unpacked(batches, size):
            w = _centred(z, n, sums) @ axes
            total += w.T @ w
        i, j = np.tril_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "product"])
    return add


def _centred(z: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """z less the mean; the mean's whole part is taken off before anything is rounded."""
    whole = np.array([s // n for s in sums], np.int64)
    return (z - whole) - np.array([s % n / n for s in sums])


class Whitening:
    """What the distinct vectors of a table say about its components.

    n is their number, size their length, sums their whole-number sums in each dimension. values and
    vectors are the eigenvalues, falling, and unit eigenvectors (columns) of the covariance; trace is its trace.
    """

    def __init__(self, size: int, n: int, sums: list[int], products: np.ndarray, components: int):
        self.size, self.n, self.sums = size, n, sums
        centred = products * n - np.outer(np.array(sums, object), np.array(sums, object))
        covariance = np.array([[int(x) / (n * n) for x in row] for row in centred])
        self.trace = sum(int(centred[i, i]) for i in range(size)) / (n * n)
        values, vectors = np.linalg.eigh(covariance)
        used = np.flatnonzero(values > self.trace * size * 1e-14)[::-1][:components]
        self.values, self.vectors = values[used], vectors[:, used]
        self.vectors *= np.where(self.vectors[np.abs(self.vectors).argmax(axis=0), range(len(used))] < 0, -1, 1)
        self.axes = self.vectors / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The whitening of the distinct vectors of a table, and its largest error; None if there is nothing to fit.

    The error is the largest difference between the covariance of the whitened vectors and the
    identity. Only vectors of the most frequent length (of several, the longest) are fitted.
    """
    distinct = stored(vectors.select("embedding").mapInArrow(_vectors(scale), "vector binary, size int").distinct(), "vectors")
    size = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None:
        return None
    size, distinct = size["size"], distinct.where(F.col("size") == size["size"]).select("vector")
    total = np.zeros((size + 1, size + 1), object)
    limbs = [F.sum(F.col(f"s{k}").cast("decimal(38)")).alias(f"s{k}") for k in range(4)]
    for row in distinct.mapInArrow(_scattered(size), _SUMS).groupBy("i", "j").agg(*limbs).collect():
        total[row.i + 1, row.j + 1] = total[row.j + 1, row.i + 1] = sum(int(row[f"s{k}"]) << _LIMB * k for k in range(4))
    fitted = Whitening(size, total[0, 0], total[1:, 0].tolist(), total[1:, 1:], components)
    covered = distinct.mapInArrow(_covered(size, fitted.n, fitted.sums, fitted.axes), "i int, j int, product double")
    errors = [abs(row.product / fitted.n - (row.i == row.j)) for row in covered.groupBy("i", "j").agg(F.sum("product").alias("product")).collect()]
    return fitted, max(errors, default=0.0)


def whiten(vectors: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every row and component.

    vectors needs ``vec_id`` and ``embedding``. Entries become floor(scale * entry). Rows whose vector is
    NULL, empty, of another length than most, or holds a missing, infinite, undefined or huge entry are dropped; repeated
    rows are returned as often as they come, but equal vectors are fitted once. Components are numbered from 1 by
    falling variance; those without any are left out, so a table of equal vectors gives no rows.
    deviation is the exact sum of (n * x - S)^2 over the dimensions, S being the sum of x over the fitted vectors.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38), whitened double, explained double, identity_error double"
    found = fit_whitening(vectors, scale, components)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fitted, error = found
    n, sums, explained = fitted.n, fitted.sums, fitted.values / fitted.trace if fitted.trace else fitted.values
    middle = [s // n for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle)]  # from 0 to n - 1, so few digits are left to multiply

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, z in _whole(batch, scale):
                if z.shape[1] != fitted.size:
                    continue
                y = z - np.array(middle, np.int64)
                wide = np.abs(y).max(initial=0) >= 1 << 20 or n >= 1 << 36  # else all sums fit 64 bits
                y2, rest2 = (y.astype(object), np.array(rest, object)) if wide else (y, np.array(rest, np.int64))
                squares, mixed, constant = (y2 * y2).sum(axis=1).tolist(), (y2 @ rest2).tolist(), sum(r * r for r in rest)
                deviation = [n * n * a - 2 * n * b + constant for a, b in zip(squares, mixed)]
                k = len(explained)
                whitened = (_centred(z, n, sums) @ fitted.axes).ravel()
                every = pa.array(np.repeat(np.arange(len(rows)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)).take(every), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(whitened), n)), pa.array(deviation, pa.decimal128(38)).take(every), pa.array(whitened),
                    pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(whitened), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(project, schema)


def whitened_embeddings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every stored embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
