"""Array expressions whose time grows with the length of the array.

Appending to an array copies it, and taking a part of a text counts code points from its start, so
doing either once for each element takes time that grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64
PIECE_CHARS = 1000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where a lambda in ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _folds(values: Column, start: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """The fold from ``start`` of the values before each element, then of all; copies the result for each element."""
    first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("done"))

    def step(a: Column, x: Column) -> Column:
        return F.struct(fold(a["at"], x).alias("at"), F.concat(a["done"], F.array(a["at"])).alias("done"))

    return F.aggregate(values, first, step, lambda a: F.concat(a["done"], F.array(a["at"])))


def running(values: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """From an ``array<int>``: the fold from 0 of the values before each element, then of all.

    ``fold`` is associative and keeps a value folded with 0, like a sum or the maximum of lengths.
    Blocks are folded to one value each, and then each from the value that precedes it.
    """

    def blocks(xs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(xs) + 1, F.lit(BLOCK)), lambda i: F.slice(xs, i, F.lit(BLOCK)))

    def inside(parts: Column, starts: Column) -> Column:
        # The last value of a block is the first of the next one.
        each = F.transform(parts, lambda b, i: F.slice(_folds(b, F.get(starts, i), fold), 1, F.size(b)))
        return F.concat(F.flatten(each), F.array(F.element_at(starts, -1)))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda b: F.aggregate(b, F.lit(0), fold))
        return bind(_folds(totals, F.lit(0), fold), lambda starts: inside(parts, starts))

    return bind(bind(values, blocks), joined)


def cut(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``use(piece)``, where ``piece(start, end)`` is that range of code points of ``text``."""

    def with_pieces(parts: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE_CHARS).cast("int")
            last = F.floor(end / PIECE_CHARS).cast("int")
            return F.substr(F.array_join(F.slice(parts, first + 1, last - first + 1), ""), start % PIECE_CHARS + 1, end - start)

        return use(piece)

    return bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0)), with_pieces)
