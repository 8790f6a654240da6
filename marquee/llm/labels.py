"""Bounded, reproducible samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/documents.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """Cross-validation fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id), F.lit(folds))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet (ignoring case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_bytes: int, learnable: Column | None = None) -> DataFrame:
    """``text, target`` of at most ``per_class`` labelled documents of each class.

    Ids are taken in hash order, so the sample does not depend on how the
    tables are partitioned. Ids with a null or contradicting label are not
    used, nor are texts over ``max_bytes``, which keeps the sample's size
    bounded whatever the corpus holds.
    """
    known = labels if learnable is None else labels.where(learnable)
    agreed = (known.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("target"), F.max(label).alias("__most"))
              .where(F.col("target") == F.col("__most")))
    picked = [agreed.where(F.col("target") == value)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).select("doc_id", "target")
              for value in (0, 1)]
    ids = picked[0].unionByName(picked[1])  # 2 * per_class rows at most
    short = documents.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    return short.join(F.broadcast(ids), "doc_id").select("text", F.col("target").cast("int").alias("target"))
