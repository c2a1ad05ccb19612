"""Training-pair shards: lines of ``left_id<TAB>right_id`` in decimal.

One expression assigns each line the first reason it is unusable; the strict and defaulting
scans, the validator and the profile all share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewkit.functions.parsing import tab_fields

FIELD_COUNT = "field_count"
EMPTY_FIELD = "empty_field"
NOT_DIGITS = "not_digits"
UNKNOWN_ID = "unknown_id"


def _ids(line: Column, default_id: int | None) -> tuple[Column, Column, Column]:
    """(usable, left_id, right_id) from cheap code-generated expressions: one anchored regular
    expression over the whole line and ``substring_index`` for the two fields."""
    digits = r"\A[0-9]++\t[0-9]++\z" if default_id is None else r"\A[0-9]*+\t[0-9]*+\z"
    a, b = F.substring_index(line, "\t", 1), F.substring_index(line, "\t", -1)
    if default_id is not None:
        dflt = F.lit(str(default_id))
        a = F.when(a == "", dflt).otherwise(a)
        b = F.when(b == "", dflt).otherwise(b)
    left, right = a.try_cast("bigint"), b.try_cast("bigint")
    usable = F.coalesce(line.rlike(digits) & left.isNotNull() & right.isNotNull(), F.lit(False))
    return usable, left, right


def parse_pair_lines(lines: DataFrame, line_col: str = "line", default_id: int | None = None) -> DataFrame:
    """Add ``left_id``, ``right_id`` (null when unusable) and ``reason`` (null when usable).

    With ``default_id`` an empty field reads as that id instead of being an error.
    """
    line = F.col(line_col)
    usable, left, right = _ids(line, default_id)
    f = tab_fields(line)
    reason = (
        F.when(usable, F.lit(None).cast("string"))
        .when(F.size(f) != 2, F.lit(FIELD_COUNT))
        .when(((f[0] == "") | (f[1] == "")) & F.lit(default_id is None), F.lit(EMPTY_FIELD))
        .otherwise(F.lit(NOT_DIGITS))
    )
    return lines.select(
        "*",
        F.when(usable, left).alias("left_id"),
        F.when(usable, right).alias("right_id"),
        reason.alias("reason"),
    )


def usable_pairs(lines: DataFrame, keep=("file", "line_no"), default_id: int | None = None, line_col: str = "line") -> DataFrame:
    """Usable lines only: ``keep..., left_id, right_id`` (no reasons computed)."""
    usable, left, right = _ids(F.col(line_col), default_id)
    return lines.where(usable).select(*keep, left.alias("left_id"), right.alias("right_id"))


def require_well_formed(parsed: DataFrame, what: str = "pair") -> None:
    """Fail the job if any parsed line has a reason; the message names the first few."""
    bad = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "reason").limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['file']}:{r['line_no']} ({r['reason']})" for r in bad)
        raise ValueError(f"malformed {what} lines: {shown}")


def flag_unknown_ids(parsed: DataFrame, left_ids: DataFrame, right_ids: DataFrame) -> DataFrame:
    """Set ``reason = unknown_id`` on usable lines whose ids are not in the dictionaries.

    ``left_ids``/``right_ids`` hold one column ``id``; each is joined once (left outer), so the
    dictionaries are never collected.
    """
    li = left_ids.select(F.col("id").alias("__lid"), F.lit(True).alias("__lk")).distinct()
    ri = right_ids.select(F.col("id").alias("__rid"), F.lit(True).alias("__rk")).distinct()
    j = parsed.join(li, parsed["left_id"] == li["__lid"], "left").join(ri, parsed["right_id"] == ri["__rid"], "left")
    unknown = F.col("reason").isNull() & (F.col("__lk").isNull() | F.col("__rk").isNull())
    return j.withColumn("reason", F.when(unknown, F.lit(UNKNOWN_ID)).otherwise(F.col("reason"))).drop(
        "__lid", "__lk", "__rid", "__rk"
    )


def pair_profile(lines: DataFrame) -> DataFrame:
    """lines, pairs, bad, distinct ids and largest ids per side, distinct pairs: one row.

    Lines are first counted per (left_id, right_id) with a partial aggregation (bad lines fall
    in the all-null group), and every figure is read off that table in one global pass.
    """
    g = parse_pair_lines(lines).groupBy("left_id", "right_id").agg(F.count(F.lit(1)).alias("c"))
    usable = F.col("left_id").isNotNull()
    return g.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(usable, F.col("c"))), F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce(F.sum(F.when(~usable, F.col("c"))), F.lit(0)).cast("bigint").alias("bad"),
        F.count_distinct("left_id").alias("distinct_left"),
        F.count_distinct("right_id").alias("distinct_right"),
        F.max("left_id").alias("max_left"),
        F.max("right_id").alias("max_right"),
        F.count("left_id").alias("distinct_pairs"),
    )


def scan_pairs(spark, path: str | list[str], default_id: int | None = None, base_path: str | None = None) -> DataFrame:
    """Read pair shards; any malformed line fails the job before any row is returned.

    The check is a pass of its own over the files; the returned rows read them again.

    ``default_id`` makes an empty field read as that id (other defects still fail). Returns
    ``file, line_no, left_id, right_id``, repeats kept.
    """
    from skewkit.sources.shards import scan_text_shards

    lines = scan_text_shards(spark, path, base_path=base_path).withColumnRenamed("value", "line")
    parsed = parse_pair_lines(lines, default_id=default_id)
    require_well_formed(parsed)
    return parsed.select("file", "line_no", "left_id", "right_id")
