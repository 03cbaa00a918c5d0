"""Relational building blocks: dense numbering, exact samples, duplicate groups.

Dense numbering does not use a window without ``partitionBy`` (that runs in one
task) nor ``monotonically_increasing_id`` alone (not dense). Rows are range
partitioned on the order key plus a tie-breaker, so even a key that holds a
third of the rows is spread over many tasks; the layout is pinned with a
reliable checkpoint; per-partition counts give cumulative offsets, a table with
one row per partition that is broadcast back; each row's number is its offset
plus its index inside the partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.draws import uniform
from tablesmith.session import checkpoint_root

_PID, _MID, _TIE, _OFF, _U = "_ts_pid", "_ts_mid", "_ts_tie", "_ts_off", "_ts_u"


def _cols(cols) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in cols]


def assign_serial(df: DataFrame, order_by: Sequence[Column | str], out: str = "serial",
                  start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Number every row densely from ``start`` in ``order_by`` order.

    Rows with equal order keys get consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order_by) + [F.col(_TIE)]
    ranged = (df.withColumn(_TIE, F.monotonically_increasing_id())
                .repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .checkpoint(eager=True))
    tagged = ranged.select("*", F.spark_partition_id().alias(_PID),
                           F.monotonically_increasing_id().alias(_MID))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(_PID).count()
                     .select(_PID, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFF)))
    index_in_partition = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
                  .withColumn(out, (F.col(_OFF) + index_in_partition + F.lit(start)).cast("bigint"))
                  .drop(_PID, _MID, _TIE, _OFF))


def _smallest_draws(scored: DataFrame, n: int, total: int, order: Sequence[Column], distinct: bool) -> DataFrame:
    """The ``n`` rows of ``scored`` with the smallest draws, among about ``total`` rows.

    Rows are filtered on a draw threshold a little above ``n / total``, widened in the rare case
    that it keeps too few, and only what passes is made distinct and ranked.
    """
    fraction = min(1.0, 1.1 * (n + 10.0 * math.sqrt(n) + 100.0) / max(total, 1))
    while True:
        candidates = scored.where(F.col(_U) < F.lit(fraction)) if fraction < 1.0 else scored
        candidates = (candidates.distinct() if distinct else candidates).checkpoint(eager=True)
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 1.5)
    ranked = assign_serial(candidates, order, out="_ts_rank")
    return ranked.where(F.col("_ts_rank") <= n).drop("_ts_rank", _U)


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[Column | str], stream: str = "sample") -> DataFrame:
    """Exactly ``min(n, count)`` rows chosen uniformly without replacement.

    Every row gets a seeded draw from its key (which must tell rows apart); the
    rows with the ``n`` smallest draws are kept.
    """
    if n <= 0:
        return df.limit(0)
    checkpoint_root(df.sparkSession)
    key_cols = _cols(key)
    scored = df.withColumn(_U, uniform(seed, stream, *key_cols))
    return _smallest_draws(scored, n, df.count(), [F.col(_U), *key_cols], distinct=False)


def sample_distinct(df: DataFrame, cols: Sequence[str], n: int, seed: int,
                    stream: str = "sample") -> DataFrame:
    """``min(n, d)`` distinct non-null key tuples, uniform over distinct values.

    Equal keys have equal draws, so rows are filtered on their draw before the
    distinct, which then sees little more than the sample. The number of keys
    is estimated by a sketch.
    """
    keys = df.select(*cols).dropna()
    if n <= 0:
        return keys.limit(0)
    checkpoint_root(df.sparkSession)
    about = keys.agg(F.approx_count_distinct(F.struct(*cols))).first()[0]
    scored = keys.withColumn(_U, uniform(seed, stream, *_cols(cols)))
    return _smallest_draws(scored, n, about, [F.col(_U), *_cols(cols)], distinct=True)


def duplicate_groups(df: DataFrame, keys: Sequence[Column | str], count_col: str = "copies") -> DataFrame:
    """Key tuples occurring more than once, with their row count (NULL is a value)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def number_distinct(df: DataFrame, key: str, out: str = "_ts_k") -> DataFrame:
    """Distinct non-null values of ``key`` numbered densely from 1 in value order."""
    return assign_serial(df.select(key).where(F.col(key).isNotNull()).distinct(), [key], out=out)


def collect_array(df: DataFrame, keys: Sequence[str], col: str, order_by: str | None = None,
                  out: str | None = None) -> DataFrame:
    """One row per key with the group's values as an array, in ``order_by`` order (value order
    by default). Partial arrays are built map-side before the shuffle."""
    name = out or col
    if order_by is None or order_by == col:
        return df.groupBy(*keys).agg(F.array_sort(F.collect_list(col)).alias(name))
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(col).alias("v"))))
    return df.groupBy(*keys).agg(pairs.alias("_ts_pairs")).select(
        *keys, F.col("_ts_pairs.v").alias(name))


def collect_text(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",", order_by: str | None = None,
                 out: str | None = None) -> DataFrame:
    """One row per key with the group's values joined by ``sep`` in order."""
    name = out or col
    arrays = collect_array(df, keys, col, order_by, "_ts_arr")
    return arrays.select(*keys, F.array_join("_ts_arr", sep).alias(name))


def lag_within_key(df: DataFrame, key: Column | str, order_by: Sequence[Column | str], col: str, out: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add the previous row's ``col`` within each key in ``order_by`` order (NULL for a key's first row).

    Equivalent to ``lag(col) over (partition by key order by ...)`` but safe when
    one key holds a large share of the rows: rows are range-partitioned on
    (key, order, tie-breaker) so a hot key is spread over many partitions, the
    layout is pinned with a checkpoint, the lag is taken inside each
    (partition, key) piece, and each piece's first row takes the last value of
    the same key from the nearest earlier partition, found over a small table
    with one row per (partition, key). ``order_by`` must make ``col``'s last value
    in a piece the one of its last row (e.g. ``col`` is the first order column);
    order columns are plain ascending columns (NULLs first).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    k = key if isinstance(key, Column) else F.col(key)
    order = _cols(order_by)
    keyed = df.withColumn("_ts_key", k).withColumn(_TIE, F.monotonically_increasing_id())
    full = [F.col("_ts_key"), *order, F.col(_TIE)]
    ranged = keyed.repartitionByRange(n, *full).sortWithinPartitions(*full).checkpoint(eager=True)
    tagged = ranged.withColumn(_PID, F.spark_partition_id())
    piece = Window.partitionBy(_PID, "_ts_key").orderBy(*order, F.col(_TIE))
    local = tagged.withColumn(out, F.lag(col).over(piece))
    last = tagged.groupBy(_PID, "_ts_key").agg(F.max_by(col, F.struct(*order, F.col(_TIE))).alias("_ts_last"))
    carry = last.select(_PID, "_ts_key", F.lag("_ts_last").over(
        Window.partitionBy("_ts_key").orderBy(_PID)).alias("_ts_carry"))
    return (local.join(carry, [_PID, "_ts_key"], "left")
                 .withColumn(out, F.coalesce(F.col(out), F.col("_ts_carry")))
                 .drop(_PID, _TIE, "_ts_key", "_ts_carry"))
