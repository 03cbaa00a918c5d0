"""Seeded random draws as pure functions of (seed, stream, row key).

``rand(seed)`` depends on the partition layout, so it cannot give the same rows
twice on a cluster. Here a draw is the first 52 bits of
``md5(seed|stream|key)`` divided by 2**52: a uniform value in [0, 1) that depends
only on its inputs. The same formula is plain SQL in other engines, so results
can be checked value by value.

Each generated column uses its own ``stream`` name so columns are independent;
a slot or batch number is added to the key where one row needs several draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0

ROUNDED = "rounded"
UNIFORM = "uniform"
SHAPES = (ROUNDED, UNIFORM)


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def uniform(seed: int, stream: str, *key: Column | str) -> Column:
    """Uniform double in [0, 1) determined by seed, stream and key columns."""
    parts = [F.lit(str(seed)), F.lit(stream)] + [_col(k).cast("string") for k in key]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def draw_int(u: Column, lo, hi, shape: str = ROUNDED) -> Column:
    """Integer in the closed range lo..hi from a uniform draw ``u``.

    ``rounded`` is lo + round(u*(hi-lo)): both ends get half the weight of the
    inner values. ``uniform`` is lo + floor(u*(hi-lo+1)): every value equal.
    """
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    if shape == ROUNDED:
        step = F.floor(u * (hi_c - lo_c) + F.lit(0.5))
    elif shape == UNIFORM:
        step = F.floor(u * (hi_c - lo_c + F.lit(1)))
    else:
        raise ValueError(f"shape must be one of {SHAPES}, got {shape!r}")
    return (lo_c + step).cast("bigint")


def pick(values: Sequence, index: Column) -> Column:
    """The entry of a literal list at a 0-based index column."""
    if not values:
        raise ValueError("cannot pick from an empty list")
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + F.lit(1)).cast("int"))


def choice(values: Sequence, u: Column, shape: str = ROUNDED) -> Column:
    """A list entry chosen by a draw, in the rounded or uniform shape."""
    return pick(values, draw_int(u, 0, len(values) - 1, shape))
