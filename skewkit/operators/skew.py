"""Inner equi-join that survives heavily skewed keys.

A plain shuffle join sends every row of a key to one task, so a key holding a third of the rows
stalls the whole job. The salted join finds the hot keys of the left side with an exact,
partially aggregated count, gives each left row of a hot key one salt in ``[0, salts)``,
replicates each right row of a hot key once per salt, and joins on ``(key, salt)``. Rows of
other keys carry salt 0 on both sides, so the result is exactly the plain inner join, duplicates
included, for every threshold and salt count.

The hot-key set is bounded by construction: each hot key holds more than ``threshold`` rows, so
there are at most ``rows / threshold`` of them. Small sets are inlined as an ``IN`` list (no
join at all); larger ones are joined with a broadcast only below a checked size, and with a
shuffle join otherwise.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewkit.session import checkpoint_root

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 100_000
DEFAULT_SALTS = 1_000
# Hot sets up to this many keys are inlined into the plan as literals.
MAX_INLINE_KEYS = 10_000
# Hot sets up to this many keys are broadcast; beyond it the flag join shuffles.
MAX_BROADCAST_KEYS = 2_000_000

_HOT = "__hot"


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(
    df: DataFrame,
    keys: str | list[str],
    threshold: int = DEFAULT_THRESHOLD,
    null_safe: bool = False,
) -> DataFrame:
    """Keys whose exact row count is strictly above ``threshold``: columns ``keys..., n``.

    Null keys are never hot unless ``null_safe`` is set, in which case the all-null key is a
    key like any other (it matches in a null-safe join, so it can be skewed too).
    """
    ks = _keys(keys)
    src = df.select(*ks)
    if not null_safe:
        src = src.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in ks]))
    return src.groupBy(*ks).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > F.lit(threshold))


@dataclass
class HotSet:
    """A materialised hot-key set and how to test membership."""

    keys: list[str]
    rows: list[tuple] | None  # inlined keys, when small
    table: DataFrame | None  # otherwise the hot-key table
    count: int
    null_safe: bool

    def flag(self, df: DataFrame) -> DataFrame:
        """``df`` with a boolean column ``__hot``."""
        if self.count == 0:
            return df.withColumn(_HOT, F.lit(False))
        if self.rows is not None:
            return df.withColumn(_HOT, _membership(self.keys, self.rows, self.null_safe))
        hot = self.table.select(*self.keys).withColumn(_HOT, F.lit(True))
        renamed = hot.select(*[F.col(k).alias(f"__hk_{k}") for k in self.keys], _HOT)
        if self.count <= MAX_BROADCAST_KEYS:
            renamed = F.broadcast(renamed)
        cond = reduce(
            lambda a, b: a & b,
            [
                (df[k].eqNullSafe(renamed[f"__hk_{k}"]) if self.null_safe else df[k] == renamed[f"__hk_{k}"])
                for k in self.keys
            ],
        )
        out = df.join(renamed, cond, "left").drop(*[f"__hk_{k}" for k in self.keys])
        return out.withColumn(_HOT, F.coalesce(F.col(_HOT), F.lit(False)))


def _membership(keys: list[str], rows: list[tuple], null_safe: bool) -> Column:
    if len(keys) == 1:
        vals = [r[0] for r in rows]
        non_null = [v for v in vals if v is not None]
        c = F.col(keys[0])
        test = c.isin(non_null) if non_null else F.lit(False)
        if null_safe and any(v is None for v in vals):
            test = test | c.isNull()
        return F.coalesce(test, F.lit(False))
    tests = []
    for r in rows:
        parts = [
            (F.col(k).eqNullSafe(F.lit(v)) if null_safe else F.col(k) == F.lit(v))
            for k, v in zip(keys, r)
        ]
        tests.append(reduce(lambda a, b: a & b, parts))
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def find_hot_set(
    df: DataFrame,
    keys: str | list[str],
    threshold: int = DEFAULT_THRESHOLD,
    null_safe: bool = False,
) -> HotSet:
    """Run the statistics pass and materialise the hot-key set.

    Only up to ``MAX_INLINE_KEYS + 1`` keys reach the driver; a larger set stays a table.
    """
    ks = _keys(keys)
    hot = hot_keys(df, ks, threshold, null_safe)
    head = hot.limit(MAX_INLINE_KEYS + 1).collect()
    if len(head) <= MAX_INLINE_KEYS:
        rows = [tuple(r[k] for k in ks) for r in head]
        return HotSet(ks, rows, None, len(rows), null_safe)
    checkpoint_root(df.sparkSession)
    table = hot.checkpoint(eager=True)
    return HotSet(ks, None, table, table.count(), null_safe)


def salt_hot_keys(
    df: DataFrame,
    hot: HotSet,
    salts: int = DEFAULT_SALTS,
    seed: int = 0,
    salt_col: str = "salt",
) -> DataFrame:
    """Give each row of a hot key one salt in ``[0, salts)``, other rows salt 0.

    The salt hashes the seed, the row's position in its input split and its key, so it is
    spread evenly even over identical copies of one row, and a recomputed split gets the same
    salts again.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    flagged = hot.flag(df)
    h = F.xxhash64(F.lit(seed), F.monotonically_increasing_id(), *[F.col(k) for k in hot.keys])
    salt = F.when(F.col(_HOT), F.pmod(h, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    return flagged.withColumn(salt_col, salt).drop(_HOT)


def replicate_hot_keys(
    df: DataFrame,
    hot: HotSet,
    salts: int = DEFAULT_SALTS,
    salt_col: str = "salt",
) -> DataFrame:
    """Copy each row of a hot key once per salt ``0..salts-1``; other rows once with salt 0."""
    if salts < 1:
        raise ValueError("salts must be at least 1")
    flagged = hot.flag(df)
    seq = F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return flagged.withColumn(salt_col, F.explode(seq)).drop(_HOT)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | list[str],
    threshold: int = DEFAULT_THRESHOLD,
    salts: int = DEFAULT_SALTS,
    null_safe: bool = False,
    seed: int = 0,
    hot: HotSet | None = None,
    how: str = "inner",
) -> tuple[DataFrame, HotSet]:
    """Inner (or left outer, ``how="left"``) join on ``keys`` with hot left keys salted.

    Salting is exact for both: a left row meets exactly the copy of each matching right row
    that carries its salt, and an unmatched left row meets none.

    Returns the joined rows (left columns, then the right's non-key columns) and the hot set,
    whose ``count`` is the number of hot keys found. With ``null_safe`` null keys match each
    other, as a key-value join of the raw records would.
    """
    ks = _keys(keys)
    hot = hot or find_hot_set(left, ks, threshold, null_safe)
    log.info("skew join: %d hot keys above %d rows", hot.count, threshold)
    salt = "__salt"
    lsalted = salt_hot_keys(left, hot, salts, seed, salt)
    rrep = replicate_hot_keys(right, hot, salts, salt)
    rcols = [c for c in right.columns if c not in ks]
    rsel = rrep.select(*[F.col(k).alias(f"__rk_{k}") for k in ks], F.col(salt).alias("__rsalt"), *rcols)
    conds = [lsalted[salt] == rsel["__rsalt"]]
    for k in ks:
        conds.append(lsalted[k].eqNullSafe(rsel[f"__rk_{k}"]) if null_safe else lsalted[k] == rsel[f"__rk_{k}"])
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    joined = lsalted.join(rsel, reduce(lambda a, b: a & b, conds), how)
    out = joined.select(*[lsalted[c] for c in left.columns], *[rsel[c] for c in rcols])
    return out, hot


def plain_join(left: DataFrame, right: DataFrame, keys: str | list[str], null_safe: bool = False) -> DataFrame:
    """What :func:`skew_join` returns, computed as one plain join (for tests and comparisons)."""
    ks = _keys(keys)
    rcols = [c for c in right.columns if c not in ks]
    r = right.select(*[F.col(k).alias(f"__rk_{k}") for k in ks], *rcols)
    cond = reduce(
        lambda a, b: a & b,
        [(left[k].eqNullSafe(r[f"__rk_{k}"]) if null_safe else left[k] == r[f"__rk_{k}"]) for k in ks],
    )
    return left.join(r, cond, "inner").select(*[left[c] for c in left.columns], *[r[c] for c in rcols])
