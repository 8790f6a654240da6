"""Removal of repeated line runs, named by prefix doubling over line sequences.

Boilerplate repeats as runs of lines. As in the construction of a suffix array
by prefix doubling, every line gets a name, and two adjoining runs of 1, 2, 4
... lines give the name of the run twice as long. A run of any other length is
named by the two such runs, overlapping, that begin and end with it. Places
whose runs have the same name are an interval of the suffix array that shares
a prefix of that length. Runs never leave their document, so names double
inside a row, and only the finished names are shuffled.

A run is a copy if an equal one starts earlier in the corpus, which is ordered
by document id, and does not overlap it. Every line of a copied run of
``MIN_BYTES`` or more, line ends included, is deleted; the first occurrence
stays. Each such line also lies in a copied run that is just long enough and
begins or ends there, so these runs, of two lengths at most for a line, settle
the longest ones as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from marquee.llm.labels import free_name, read_documents
from marquee.llm.words import mix
from marquee.session import materialize

MIN_BYTES = 50
#: A document that keeps less of its text than this is a near copy of what stands elsewhere.
LEAST_KEPT = 0.2


def least_runs(sizes: np.ndarray, bounds: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, lengths)`` of all runs of ``min_bytes`` that would be too short without their first or last line.

    ``sizes`` holds the lines of many documents, those of document ``i`` from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    total = np.concatenate([[0], np.cumsum(sizes)])
    line = np.arange(len(sizes))
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = np.searchsorted(total, total[:-1] + min_bytes)
    start = np.searchsorted(total, total[1:] - min_bytes, "right") - 1
    onward = end <= bounds[document + 1]
    back = start >= bounds[document]
    back[back] = end[start[back]] != line[back] + 1  # the same run, found from its start
    return np.concatenate([line[onward], start[back]]), np.concatenate([(end - line)[onward], (line + 1 - start)[back]])


def run_names(names: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit names of runs of lines, equal for equal runs, from the names of the lines."""
    out = np.zeros(len(starts), np.uint64)
    length = 1
    while (wanted := lengths >= length).any():
        now = np.flatnonzero(wanted & (lengths < 2 * length))
        second = names[starts[now] + lengths[now] - length]
        out[now] = mix(mix(names[starts[now]] + lengths[now].astype(np.uint64)) ^ second)
        doubled = names.copy()
        doubled[:-length] = mix(mix(names[:-length]) + names[length:])
        names, length = doubled, 2 * length
    return out


def _run_rows(min_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["names"].value_lengths().to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
            names = batch["names"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            starts, lengths = least_runs(batch["sizes"].flatten().to_numpy(zero_copy_only=False), bounds, min_bytes)
            document = np.searchsorted(bounds, starts, "right") - 1
            keys = batch.select(["doc_id", "text_key"]).take(pa.array(document))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array((starts - bounds[document]).astype(np.int32)), pa.array(lengths.astype(np.int32)),
                 pa.array(run_names(names, starts, lengths).view(np.int64))],
                ["doc_id", "text_key", "line", "length", "name"])

    return rows


def copied_lines(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, text_key, copied``: numbers (from 0) of the lines to delete, for documents that have any.

    Lines are what ``\\n`` separates. Rows with equal id and text are one document.
    """
    schema = (StructType().add("doc_id", documents.schema["doc_id"].dataType).add("text_key", LongType())
              .add("line", IntegerType()).add("length", IntegerType()).add("name", LongType()))
    lines = F.split("text", "\n")
    runs = documents.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.transform(lines, lambda v: F.xxhash64(v)).alias("names"),
        F.transform(lines, lambda v: F.octet_length(v) + 1).alias("sizes")).mapInArrow(_run_rows(min_bytes), schema)
    place = F.struct("doc_id", "text_key", "line")
    # Written first, so that a very common run is a skewed key of a plain join, which Spark splits.
    first = materialize(runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first != last").drop("last"), "first-runs")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    copies = runs.join(first, "name").where(~same | (F.col("line") >= F.col("first.line") + F.col("length")))
    # Copies overlap: each adds the lines after the furthest end so far.
    ends = copies.select("doc_id", "text_key", "line", (F.col("line") + F.col("length")).alias("end"))
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("line", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = ends.withColumn("from", F.greatest("line", F.max("end").over(earlier))).where("from < end")
    return fresh.groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list(F.sequence("from", F.col("end") - 1))).alias("copied"))


def without_copied_lines(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``documents`` with copied runs cut from ``text``, and the number of deleted lines as ``copied_lines``.

    Null and empty texts stay as they are. A text of which every line is a
    copy becomes empty.
    """
    copied = copied_lines(documents, min_bytes).withColumnsRenamed({"doc_id": "copy_id", "text_key": "copy_key"})
    key, count = free_name(documents, "text_key"), free_name(documents, "copied_lines")
    keyed = documents.withColumn(key, F.xxhash64("text"))
    joined = keyed.join(copied, keyed.doc_id.eqNullSafe(copied.copy_id) & (keyed[key] == copied.copy_key), "left")
    lines = F.split(keyed.text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), copied.copied)
    columns = [keyed[c] for c in documents.columns if c.lower() != "text"]
    cut = joined.select(*columns, keyed.text.alias("text"), lines.alias("__lines"), copied.copied.alias("__copied"),
                        F.when(copied.copied.isNotNull(), kept).alias("__kept"))
    text = F.when(F.col("__copied").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform("__kept", lambda i: F.get("__lines", i)), "\n"))
    return cut.withColumn("text", text).select(
        *documents.columns, F.coalesce(F.size("__copied"), F.lit(0)).alias(count))


def documents_without_copied_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without line runs that an earlier document, or an earlier place in it, holds."""
    return without_copied_lines(read_documents(spark, table_dir).select("doc_id", "text"))


def drop_copied_lines(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents with copied line runs cut out; those that keep less than ``LEAST_KEPT`` of their bytes are dropped.

    Such a document is a near copy, and what is left of it are the lines in
    which it differs. Documents without copied runs stay, whatever they hold.
    """
    count, size = free_name(documents, "copied_lines"), free_name(documents, "text_bytes")
    cut = without_copied_lines(documents.withColumn(size, F.octet_length("text")))
    return cut.where((F.col(count) == 0) | (F.octet_length(F.trim("text", F.lit(" \t\r\n"))) >= LEAST_KEPT * F.col(size))
                     & (F.trim("text", F.lit(" \t\r\n")) != "")).select(*documents.columns)
