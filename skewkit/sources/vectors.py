"""Vector shards: lines of ``key<TAB>count<TAB>x1<TAB>...<TAB>xd``.

Parsing stays in Spark expressions: split on tab, check every field with anchored patterns,
cast with ``try_cast``. One pass assigns each line the first reason that makes it unusable, so
validation, cleaning and profiling share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewkit.functions.parsing import NUMBER, is_digits, tab_fields
from skewkit.functions.vectors import l2_norm, unit_or_null

DEFAULT_WIDTH = 32

# Reasons, in the order they are tested.
FIELD_COUNT = "field_count"
BAD_COUNT = "bad_count"
BAD_NUMBER = "bad_number"
WIDTH = "width"
ZERO_VECTOR = "zero_vector"


# A line whose third and later fields are all finite-decimal syntax: any first field, any
# second field (checked separately), then one or more tab-separated numbers.
_NUMBERS_LINE = r"\A[^\t]*+\t[^\t]*+(?:\t" + NUMBER + r")++\z"
_INF = float("inf")


def _components(fields: Column) -> Column:
    n = F.size(fields)
    return F.when(n >= 3, F.slice(fields, 3, n - 2)).otherwise(F.array().cast("array<string>"))


def parse_vector_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``key``, ``aux``, ``num``, ``comps`` (text), ``vec`` (doubles, null unless every
    component is a finite decimal number), ``n_fields`` and ``well_formed``.

    Validity is one anchored regular expression over the whole line plus code-generated array
    functions (``try_cast`` to ``array<double>``, ``array_max``/``array_min``), so the check
    stays cheap even where the optimizer inlines it into several filters.
    """
    fields = tab_fields(F.col(line_col))
    df = lines.withColumn("__f", fields)
    df = df.select(
        "*",
        F.size("__f").alias("n_fields"),
        F.col("__f")[0].alias("key"),
        F.when(F.size("__f") >= 2, F.col("__f")[1]).alias("aux"),
        _components(F.col("__f")).alias("comps"),
    ).drop("__f")
    syntax = F.col(line_col).rlike(_NUMBERS_LINE)
    cast = F.col("comps").try_cast("array<double>")
    finite = (F.array_max(cast) < F.lit(_INF)) & (F.array_min(cast) > F.lit(-_INF))
    ok_numbers = F.coalesce(syntax & finite, F.lit(False))
    well = (F.col("n_fields") >= 3) & F.coalesce(is_digits(F.col("aux")), F.lit(False)) & ok_numbers
    return df.select(
        "*",
        ok_numbers.alias("numbers_ok"),
        well.alias("well_formed"),
        F.when(ok_numbers, cast).alias("vec"),
        F.col("aux").try_cast("bigint").alias("num"),
    )


def vector_reason(width: int | None = DEFAULT_WIDTH, reject_zero: bool = True) -> Column:
    """First reason a parsed line is unusable, or null for a clean line."""
    r = (
        F.when(F.col("n_fields") < 3, F.lit(FIELD_COUNT))
        .when(~F.coalesce(is_digits(F.col("aux")), F.lit(False)), F.lit(BAD_COUNT))
        .when(~F.col("numbers_ok"), F.lit(BAD_NUMBER))
    )
    if width is not None:
        r = r.when(F.size("comps") != F.lit(width), F.lit(WIDTH))
    if reject_zero:
        r = r.when((F.array_max("vec") == F.lit(0.0)) & (F.array_min("vec") == F.lit(0.0)), F.lit(ZERO_VECTOR))
    return r


def flag_vector_lines(lines: DataFrame, width: int | None = DEFAULT_WIDTH, reject_zero: bool = True) -> DataFrame:
    """Parsed lines with a ``reason`` column (null when clean)."""
    return parse_vector_lines(lines).withColumn("reason", vector_reason(width, reject_zero))


def clean_vectors(
    lines: DataFrame,
    width: int | None = DEFAULT_WIDTH,
    allow_zero: bool = True,
    keep: tuple[str, ...] = ("file", "line_no"),
) -> DataFrame:
    """Clean lines as ``keep..., key, num, vec``; other lines are skipped."""
    flagged = flag_vector_lines(lines, width, reject_zero=not allow_zero)
    return flagged.where(F.col("reason").isNull()).select(*keep, "key", "num", "vec")


def with_unit(vectors: DataFrame, vec: str = "vec") -> DataFrame:
    """Add ``norm`` and ``unit`` (null for a zero vector, whose norm is 0)."""
    return vectors.withColumn("norm", l2_norm(vec)).withColumn("unit", unit_or_null(vec, F.col("norm")))


def unit_vectors(lines: DataFrame, width: int = DEFAULT_WIDTH, keep=("file", "line_no")) -> DataFrame:
    """Clean, non-zero lines scaled to unit length: ``keep..., key, num, vec, unit``."""
    return with_unit(clean_vectors(lines, width, allow_zero=False, keep=keep)).where(F.col("norm") > 0).drop("norm")


def l2_normalize(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every clean line with its norm and unit vector (null unit for a zero vector)."""
    v = with_unit(clean_vectors(lines, width, allow_zero=True))
    return v.select("file", "line_no", "norm", "unit")


def vector_profile(lines: DataFrame) -> DataFrame:
    """Count of lines with three or more fields and their smallest and largest width."""
    w = (F.size(tab_fields("line")) - 2).alias("w")
    df = lines.select(w).where(F.col("w") >= 1)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("w").cast("int").alias("min_width"),
        F.max("w").cast("int").alias("max_width"),
    ).withColumn("ragged", F.coalesce(F.col("min_width") != F.col("max_width"), F.lit(False)))


def duplicate_vector_keys(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Keys on two or more clean lines, with how many distinct vectors they carry.

    Vectors are compared as lists of doubles.
    """
    clean = flag_vector_lines(lines, width, reject_zero=False).where(F.col("reason").isNull())
    return (
        clean.groupBy("key")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(F.col("vec")).alias("distinct_vectors"))
        .where(F.col("lines") >= 2)
    )


def validate_vector_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Split lines into clean vectors ``(file, line_no, key, count, vec)`` and a quarantine
    ``(file, line_no, line, reason)``."""
    flagged = flag_vector_lines(lines, width, reject_zero=True)
    clean = flagged.where(F.col("reason").isNull()).select(
        "file", "line_no", "key", F.col("num").alias("count"), "vec"
    )
    bad = flagged.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return clean, bad


def scan_vectors_tsv(spark, path: str | list[str], base_path: str | None = None) -> DataFrame:
    """Read vector shards: ``file, line_no, key, aux, vec``; any malformed line fails the job.

    Widths are not checked here (see :func:`vector_profile`).
    """
    from skewkit.sources.shards import scan_text_shards

    lines = scan_text_shards(spark, path, base_path=base_path).withColumnRenamed("value", "line")
    parsed = flag_vector_lines(lines, width=None, reject_zero=False)
    bad = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "reason").limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['file']}:{r['line_no']} ({r['reason']})" for r in bad)
        raise ValueError(f"malformed vector lines: {shown}")
    return parsed.select("file", "line_no", "key", "aux", "vec")
