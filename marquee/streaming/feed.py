"""Structured Streaming over the change feed.

The feed is read as a file stream (a folder new change files land in).
Every job writes per-micro-batch output under ``<out>/<part>/epoch=<id>``,
overwriting that folder, and its checkpoint records which batches are
committed. A restart therefore replays at most the uncommitted batch, whose
output is simply rewritten: nothing is lost and nothing is counted twice.
Repeated deliveries of one change (same event_id) are recognised however long
ago the first one came: the ids seen so far are kept as merged intervals.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import CHANGE_FEED_SCHEMA
from marquee.session import ScratchTables, is_file, list_names, path_exists
from marquee.sources.catalog import table_path

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream from a folder of Parquet files (or one file)."""
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # A file stream reads folders; a one-character class turns the file
        # name into a pattern that matches exactly that file.
        folder, name = os.path.split(path)
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return reader.parquet(path)


def catalog_feed_stream(spark: SparkSession, catalog_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return feed_stream(spark, table_path(spark, catalog_dir, "change_feed"), max_files_per_trigger)


def epoch_path(out_dir: str, part: str, epoch: int) -> str:
    return os.path.join(out_dir, part, f"epoch={epoch}")


def write_epoch(df: DataFrame, out_dir: str, part: str, epoch: int) -> None:
    """Write one batch's output, replacing it if the batch is replayed."""
    df.write.mode("overwrite").parquet(epoch_path(out_dir, part, epoch))


def latest_epoch_before(spark: SparkSession, out_dir: str, part: str, epoch: int) -> str | None:
    """Folder of the newest committed ``part`` output from a batch before ``epoch``.

    Folder names are only listed if the epoch just before wrote none; a folder
    counts once its ``_SUCCESS`` marker exists.
    """
    if path_exists(spark, os.path.join(epoch_path(out_dir, part, epoch - 1), "_SUCCESS")):
        return epoch_path(out_dir, part, epoch - 1)
    found = [int(name[6:]) for name in list_names(spark, os.path.join(out_dir, part))
             if name.startswith("epoch=") and name[6:].isdigit() and int(name[6:]) < epoch]
    for candidate in sorted(found, reverse=True):
        path = epoch_path(out_dir, part, candidate)
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return path
    return None


def read_epochs(spark: SparkSession, out_dir: str, part: str, schema: str) -> DataFrame:
    folder = os.path.join(out_dir, part)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


SEEN_SCHEMA = "block bigint, first bigint, last bigint"
#: Event ids per block. An interval never leaves its block, so a complete block is one row.
BLOCK_EVENTS = 1 << 20


def merged_intervals(intervals: DataFrame) -> DataFrame:
    """``(block, first, last)`` intervals of event ids, with touching and overlapping ones joined."""
    in_order = Window.partitionBy("block").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = intervals.withColumn("opens", opens).withColumn(
        "run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def first_deliveries(handler: Callable[[DataFrame, int], None], out_dir: str) -> Callable[[DataFrame, int], None]:
    """Wrap a batch handler so that it sees every change (event_id) once.

    Event ids are sequence numbers, so the ids seen so far merge into a few
    intervals. Each batch reads those that the last one left under
    ``<out_dir>/seen`` and writes them again with its own ids; a replayed batch
    starts from the same intervals as before.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        last = latest_epoch_before(spark, out_dir, "seen", epoch)
        seen = spark.read.schema(SEEN_SCHEMA).parquet(last) if last else spark.createDataFrame([], SEEN_SCHEMA)
        rows = batch.dropDuplicates(["event_id"]).withColumn("block", F.floor(F.col("event_id") / BLOCK_EVENTS))
        known = (rows["block"] == seen["block"]) & rows["event_id"].between(seen["first"], seen["last"])
        with ScratchTables(spark, "first-deliveries") as scratch:
            new = scratch.materialize(rows.join(seen, known, "left_anti"), "new")
            added = new.select("block", F.col("event_id").alias("first"), F.col("event_id").alias("last"))
            write_epoch(merged_intervals(seen.unionByName(added.where("first IS NOT NULL"))), out_dir, "seen", epoch)
            handler(new.drop("block"), epoch)

    return handle


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``handler`` on every non-empty micro-batch, checkpointed at ``checkpoint``."""
    def guarded(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            handler(batch, epoch)

    writer = stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (the batch-style trigger)."""
    start(stream, handler, checkpoint, {"availableNow": True}).awaitTermination()


# ---------------------------------------------------------------------------
# Change counts per entity.

PARTIAL_COUNTS = "entity string, id string, changes bigint, last_committed_at timestamp"


def count_changes(batch: DataFrame, epoch: int, out_dir: str) -> None:
    partial = batch.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("changes"),
                                                F.max("committed_at").alias("last_committed_at"))
    write_epoch(partial, out_dir, "partials", epoch)


def change_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(entity, changes, rows_changed, last_committed_at)`` over all committed batches."""
    partials = read_epochs(spark, out_dir, "partials", PARTIAL_COUNTS)
    per_row = partials.groupBy("entity", "id").agg(F.sum("changes").alias("changes"),
                                                   F.max("last_committed_at").alias("last_committed_at"))
    return per_row.groupBy("entity").agg(
        F.sum("changes").cast("bigint").alias("changes"),
        F.count(F.lit(1)).alias("rows_changed"),
        F.max("last_committed_at").alias("last_committed_at"),
    )
