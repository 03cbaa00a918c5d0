"""Column generators: every value is a pure function of (seed, stream, row key).

Each operator adds one column to a DataFrame whose ``key`` column(s) identify a
row; none of them shuffles except where a parent table must be numbered
(foreign keys), a dictionary joined (words) or a dense index built (codes).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.draws import ROUNDED, UNIFORM, choice, draw_int, uniform
from tablesmith.operators.relational import assign_serial, number_distinct


def _keys(key) -> list:
    return list(key) if isinstance(key, (list, tuple)) else [key]


def random_choice(df: DataFrame, out: str, values: Sequence, seed: int, key,
                  shape: str = ROUNDED, stream: str | None = None) -> DataFrame:
    """Pick an entry of a literal list per row, with replacement."""
    u = uniform(seed, stream or out, *_keys(key))
    return df.withColumn(out, choice(values, u, shape))


def random_int(df: DataFrame, out: str, lo, hi, seed: int, key, shape: str = ROUNDED,
               stream: str | None = None) -> DataFrame:
    """An integer in the closed range lo..hi per row."""
    return df.withColumn(out, draw_int(uniform(seed, stream or out, *_keys(key)), lo, hi, shape))


def random_decimal(df: DataFrame, out: str, hi: float, seed: int, key, precision: int = 8,
                   scale: int = 2, stream: str | None = None) -> DataFrame:
    """A uniform amount in 0..hi rounded to ``scale`` decimals, as decimal(precision, scale).

    Fails before any work when ``hi`` does not fit the precision.
    """
    if hi < 0 or hi >= 10 ** (precision - scale):
        raise ValueError(f"upper bound {hi} does not fit decimal({precision},{scale})")
    u = uniform(seed, stream or out, *_keys(key))
    return df.withColumn(out, F.round(u * F.lit(float(hi)), scale).cast(f"decimal({precision},{scale})"))


def past_date(as_of: date | Column, k: Column, unit: str = "days") -> Column:
    """``as_of`` minus ``k`` days or whole years (29 February becomes 28 February)."""
    anchor = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    if unit in ("day", "days"):
        return F.date_sub(anchor, k.cast("int"))
    if unit in ("year", "years"):
        return F.add_months(anchor, (k * F.lit(-12)).cast("int"))
    raise ValueError(f"unit must be days or years, got {unit!r}")


def random_past_date(df: DataFrame, out: str, as_of: date, lo: int, hi: int, seed: int, key,
                     unit: str = "days", shape: str = ROUNDED, stream: str | None = None) -> DataFrame:
    """A date a random whole number (lo..hi) of days or years before ``as_of``."""
    k = draw_int(uniform(seed, stream or out, *_keys(key)), lo, hi, shape)
    return df.withColumn(out, past_date(as_of, k, unit))


def random_key_in_range(df: DataFrame, out: str, lo: int, hi: int, seed: int, key,
                        stream: str | None = None) -> DataFrame:
    """A key drawn uniformly from the dense range lo..hi, without reading the parent."""
    return random_int(df, out, lo, hi, seed, key, UNIFORM, stream)


def random_enum(df: DataFrame, out: str, labels: Sequence[str], seed: int, key,
                stream: str | None = None) -> DataFrame:
    """A label of a declared enum, rounded shape over the declaration order."""
    return random_choice(df, out, labels, seed, key, ROUNDED, stream)


def random_foreign_key(df: DataFrame, out: str, parent: DataFrame, parent_key: str, seed: int, key,
                       stream: str | None = None) -> DataFrame:
    """A parent key chosen uniformly among the distinct non-null parent keys.

    Parent keys need not be dense: they are numbered 1..m first, each child
    row draws a number uniformly and is equi-joined to it. The draws are
    uniform, so the join has no hot key.
    """
    numbered = number_distinct(parent, parent_key, "_ts_fk")
    m = numbered.select(F.count(F.lit(1))).scalar()
    drawn = df.withColumn("_ts_fk", draw_int(uniform(seed, stream or out, *_keys(key)), 1, m, UNIFORM))
    parent_keys = numbered.select("_ts_fk", F.col(parent_key).alias(out))
    return drawn.join(parent_keys, "_ts_fk", "left").drop("_ts_fk")


def affine_parameters(width: int, seed: int) -> tuple[int, int, int]:
    """(a, b, m) for a bijection i -> (a*i + b) mod m on the w-digit code space.

    ``a`` is coprime with ``m = 9 * 10**(w-1)`` and small enough that
    ``a*(m-1) + b`` stays inside a signed 64-bit integer.
    """
    m = 9 * 10 ** (width - 1)
    bound = min(m - 1, (2 ** 63 - 1 - m) // max(m - 1, 1))
    h = int(hashlib.md5(f"{seed}|code".encode()).hexdigest(), 16)
    a = 1 + h % max(bound, 1)
    while math.gcd(a, m) != 1:
        a = a - 1 if a > 1 else bound
    b = (h >> 64) % m
    return a, b, m


def code_from_index(index: Column, width: int, seed: int) -> Column:
    """A w-digit code, first digit non-zero, unique for distinct indexes in 0..m-1."""
    a, b, m = affine_parameters(width, seed)
    first = 10 ** (width - 1)
    return (F.lit(first) + F.pmod(index * F.lit(a) + F.lit(b), F.lit(m))).cast("string")


def unique_code(df: DataFrame, out: str, width: int, seed: int, key,
                stream: str | None = None) -> DataFrame:
    """A fixed-width digit code per row, unique across the output.

    Rows are numbered densely in a seeded random order and the number is mapped
    through an affine bijection of the code space. Raises, before any output is
    written, when there are more rows than codes.
    """
    if not 1 <= width <= 18:
        raise ValueError("width must be between 1 and 18")
    capacity = 9 * 10 ** (width - 1)
    rows = df.count()
    if rows > capacity:
        raise ValueError(f"{rows} rows exceed the {capacity} codes of width {width}")
    keys = [F.col(k) for k in _keys(key)]
    numbered = assign_serial(df, [uniform(seed, stream or out, *keys), *keys], out="_ts_idx", start=0)
    return numbered.withColumn(out, code_from_index(F.col("_ts_idx"), width, seed)).drop("_ts_idx")


def random_words(df: DataFrame, id_col: str, count: Column | int, dictionary: DataFrame, seed: int,
                 out: str = "words", stream: str = "words") -> DataFrame:
    """``count`` dictionary words per row, drawn uniformly with replacement, in draw order.

    ``dictionary`` is ``(pos, word)`` with ``pos`` dense from 1. Each row is
    exploded into its slots, every slot draws a position, the dictionary is
    joined on it and the slots are regrouped by id. A count below 1 gives NULL.
    """
    m = dictionary.count()
    cnt = count if isinstance(count, Column) else F.lit(count)
    base = df.select(F.col(id_col), cnt.cast("int").alias("_ts_n"))
    slots = (base.where(F.col("_ts_n") >= 1)
                 .select(id_col, F.explode(F.sequence(F.lit(1), F.col("_ts_n"))).alias("_ts_slot")))
    slots = slots.withColumn(
        "pos", draw_int(uniform(seed, stream, F.col(id_col), F.col("_ts_slot")), 1, max(m, 1), UNIFORM))
    words = dictionary.select("pos", F.col("word").alias("_ts_word"))
    joined = slots.join(words, "pos", "left")
    grouped = (joined.groupBy(id_col)
                     .agg(F.array_sort(F.collect_list(F.struct("_ts_slot", "_ts_word"))).alias("_ts_a"))
                     .select(id_col, F.col("_ts_a._ts_word").alias(out)))
    no_words = ~F.coalesce(F.col("_ts_n") >= 1, F.lit(False))
    empty = base.where(no_words).select(id_col, F.lit(None).cast("array<string>").alias(out))
    return grouped.unionByName(empty)
