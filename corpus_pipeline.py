"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes ``(spark, docs, data_dir)``, works on all documents its predecessor kept, and
is written as a table before the next one reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.bpe import encode_texts, n_tokens, read_tokenizer
from skewkit.llm.decontamination import contamination
from skewkit.llm.personal_data import mask_personal_data
from skewkit.llm.simhash import near_duplicates
from skewkit.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from skewkit.session import job_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model learnt from the table ``labels``."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def _with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``__row``, written so that every later reading sees the same keys.

    A doc_id can be null or repeated, so it cannot say which row to drop.
    """
    path = job_dir(spark, "keyed")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, if any has one."""
    keyed = _with_row_key(spark, docs)
    ids = keyed.select("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row").alias("place"))
    groups = near_duplicates(keyed, "__row").join(ids, "__row").groupBy("component")
    first = groups.agg(F.min("place").alias("place")).select("place.__row")
    extra = keyed.select("__row").join(first, "__row", "left_anti")
    return keyed.join(extra, "__row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the table ``benchmark``."""
    keyed = _with_row_key(spark, docs)
    found = contamination(keyed.select(F.col("__row").alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("__row"))
    return keyed.join(hit, "__row", "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted again."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its other columns but the text."""
    return encode_texts(docs, read_tokenizer()).drop("text").withColumn("n_tokens", n_tokens())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    path = job_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
