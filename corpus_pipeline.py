"""The corpus pipeline: from raw documents to token ids, one written stage after the other.

Toxic documents go first, so that nothing later is spent on them. Copied line
runs are cut before whole documents are compared, because shared boilerplate
would make unlike documents look alike. Of each class of near copies one
document stays, contaminated documents go, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.byte_bpe import encode_documents
from marquee.llm.decontaminate import drop_contaminated
from marquee.llm.jaccard import drop_near_copies
from marquee.llm.labels import read_documents
from marquee.llm.lines import drop_copied_lines
from marquee.llm.toxicity import drop_toxic
from marquee.session import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(spark, docs, sf_dir)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copied_lines(spark, docs, sf_dir)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(spark, docs, sf_dir)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(spark, docs, sf_dir)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(spark, docs, sf_dir)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written as Parquet and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
