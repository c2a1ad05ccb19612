"""Dense positions within groups, without gathering a group in one task.

``row_number()`` over a window sends every row of a partition key to one task, so a group
holding a third of the data would run on one core. Here the rows are range-partitioned on
(group, order) and sorted within partitions; each task numbers its rows consecutively; a small
table with one row per (task, group) gives each task's offset within the group; a row's position
is its offset plus its index in the task. This is how ``zipWithIndex`` works, expressed with
DataFrame operators.

The numbered rows are written once as a table under the session's checkpoint folder before the
offsets are taken: task ids of a shuffle read are not stable across two reads (adaptive
execution may coalesce partitions differently for each), the written table is computed once
(an eager ``checkpoint()`` computes its input twice), and it cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skewkit.session import job_dir


def positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``pos_col``: the 0-based position of each row within its group in ``order``.

    Rows with equal group and order values get distinct, consecutive positions in an
    unspecified order among themselves. Null group values form a group. Without
    ``num_partitions`` the session's shuffle partitions apply, coalesced to the data's size.
    """
    spark = df.sparkSession
    keys = [F.col(g) for g in group_cols] + list(order)
    spread = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = spread.sortWithinPartitions(*keys)
    path = job_dir(spark, "positions")
    ranged.select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__id")).write.parquet(path)
    ided = spark.read.parquet(path)
    stats = ided.groupBy("__pid", *group_cols).agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    same = [ided["__pid"] == F.col("__of_pid"), *[ided[g].eqNullSafe(F.col(f"__of_{g}")) for g in group_cols]]
    renamed = stats.withColumnsRenamed({c: f"__of_{c.removeprefix('__')}" for c in ["__pid", *group_cols]})
    joined = ided.join(renamed, same, "inner").drop(*[c for c in renamed.columns if c.startswith("__of_")])
    return joined.withColumn(pos_col, F.col("__off") + F.col("__id") - F.col("__first")).drop(
        "__pid", "__id", "__first", "__off"
    )


def top_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their ``rank`` from 1.

    Spark cuts every group to ``n`` rows inside each task before it shuffles them.
    """
    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= n)


def shuffled(pos: Column, n: Column, key: Column, rounds: int = 24) -> Column:
    """A place in ``[0, n)`` for each position in ``[0, n)``: a permutation drawn by ``key``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway 2012). Each round pairs every position
    with another one and swaps the two or not, as a hash decides that is the same for both. Rows are
    shuffled by arithmetic on their own position, without a sort.
    """

    def swap_or_not(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, i), n) - x, n)
        return F.when(F.xxhash64(key, i, F.greatest(x, other)) < 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), pos.cast("long"), swap_or_not)
