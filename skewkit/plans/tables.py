"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "visits",
    "site_catalog",
    "ip_dictionary",
    "site_dictionary",
    "pair_lines",
    "vector_lines",
    "load_lines",
)


# Tables of raw text lines, whose parsing dominates the jobs that read them.
TEXT_TABLES = ("pair_lines", "vector_lines", "load_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``.

    A file written as one row group is read by one task. A text-shard table read that way is
    spread over the cores with a round-robin repartition (of the pruned columns), so that its
    parsing runs in parallel; inputs with at least one split per core are left as they are.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if name not in TEXT_TABLES:
        return df
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
