"""Vector arithmetic on ``array<double>`` columns with higher-order functions.

Spark has no built-in dot product or norm, so these fold with ``aggregate`` over ``zip_with``.
Sums run in double and in component order. ``zip_with`` pads a shorter array with nulls, which
makes the result null: callers check widths before relying on these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def sq_norm(a: Column | str) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(a: Column | str) -> Column:
    return F.sqrt(sq_norm(a))


def sq_distance(a: Column | str, b: Column | str) -> Column:
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") - y.cast("double"))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v * v)


def scale(a: Column | str, divisor: Column) -> Column:
    """Divide every component by ``divisor``.

    The divisor enters as an ``array_repeat`` argument rather than inside the lambda: the
    optimizer would otherwise inline its expression into the lambda and evaluate it once per
    component.
    """
    arr = _col(a)
    return F.zip_with(arr, F.array_repeat(divisor, F.size(arr)), lambda x, d: x.cast("double") / d)


def unit_or_null(a: Column | str, norm: Column) -> Column:
    """The vector scaled to unit length, or null when its norm is zero (no division by zero)."""
    return F.when(norm > 0, scale(a, norm))
