"""Streaming jobs over the change feed: affected films, late-change alerts, sync.

Each job is a ``foreachBatch`` handler plus a reader of its committed
output; the catalogue is re-read in every micro-batch so joins see current
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes as C
from marquee.operators.indexing import checked_documents, routed_documents
from marquee.operators.links import existing
from marquee.operators.ordering import max_before
from marquee.operators.store import IndexStore
from marquee.operators.sync import COMPACT_EVERY
from marquee.schemas import ENTITIES
from marquee.session import ScratchTables
from marquee.sources.catalog import Catalog
from marquee.streaming.feed import latest_epoch_before, read_epochs, write_epoch

# ---------------------------------------------------------------------------
# Films whose documents must be rebuilt.


def affected_films_handler(load_catalog: Callable[[], Catalog], out_dir: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        films = C.reached_films(load_catalog(), batch).select(F.col("film_id").alias("id")).distinct()
        write_epoch(films, out_dir, "films", epoch)

    return handle


def affected_films(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, out_dir, "films", "id string").select("id").distinct()


# ---------------------------------------------------------------------------
# Late changes: committed after a timestamp cursor would have passed them.

STATE_SCHEMA = "entity string, last_committed_at timestamp, at_last timestamp, before_last timestamp"
ALERT_SCHEMA = ("event_id bigint, entity string, id string, updated_at timestamp, "
                "committed_at timestamp, passed_at timestamp")


def _previous_state(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame:
    """The per-entity state written by the latest batch before ``epoch``.

    Every state carries all entities forward, so only that one folder is
    read however long the stream has run.
    """
    path = latest_epoch_before(spark, out_dir, "state", epoch)
    if path is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def late_alerts_handler(out_dir: str):
    """Flag late changes in commit order, carrying a small per-entity state.

    The state holds, per entity, the latest commit time seen, the greatest
    updated_at committed at that instant and the greatest committed
    strictly before it, so ties on the commit time across batches are
    handled exactly. Batches must arrive in commit order.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        with ScratchTables(batch.sparkSession, "late-alerts") as scratch:
            _flag_late(batch, epoch, scratch)

    def _flag_late(batch: DataFrame, epoch: int, scratch: ScratchTables) -> None:
        spark = batch.sparkSession
        rows = scratch.materialize(batch.dropDuplicates(["event_id"]), "rows")
        scanned = max_before(rows, ["entity"], "committed_at", "updated_at", "in_batch", scratch=scratch)
        state = F.broadcast(_previous_state(spark, out_dir, epoch))
        joined = scanned.join(state, "entity", "left")
        carried = (F.when(F.col("last_committed_at").isNull(), F.lit(None))
                   .when(F.col("committed_at") > F.col("last_committed_at"), F.greatest("at_last", "before_last"))
                   .otherwise(F.col("before_last")))
        passed = F.greatest("in_batch", carried)
        flagged = joined.withColumn("passed_at", passed)
        late = (F.col("updated_at").isNotNull() & F.col("passed_at").isNotNull()
                & (F.col("updated_at") <= F.col("passed_at")))
        write_epoch(flagged.where(late).select("event_id", "entity", "id", "updated_at", "committed_at", "passed_at"),
                    out_dir, "alerts", epoch)

        last = rows.groupBy("entity").agg(F.max("committed_at").alias("batch_last"))
        with_last = rows.join(F.broadcast(last), "entity")
        summary = with_last.groupBy("entity", "batch_last").agg(
            F.max(F.when(F.col("committed_at") == F.col("batch_last"), F.col("updated_at"))).alias("batch_at_last"),
            F.max(F.when(F.col("committed_at") < F.col("batch_last"), F.col("updated_at"))).alias("batch_before"))
        old = _previous_state(spark, out_dir, epoch)
        merged = summary.join(old, "entity", "full_outer")
        new_last = F.greatest("batch_last", "last_committed_at")
        same = F.col("batch_last") == F.col("last_committed_at")
        moved = F.col("last_committed_at").isNull() | (F.col("batch_last") > F.col("last_committed_at"))
        new_state = merged.select(
            "entity",
            new_last.alias("last_committed_at"),
            F.when(F.col("batch_last").isNull(), F.col("at_last"))
             .when(same, F.greatest("batch_at_last", "at_last"))
             .when(moved, F.col("batch_at_last"))
             .otherwise(F.col("at_last")).alias("at_last"),
            F.when(F.col("batch_last").isNull(), F.col("before_last"))
             .when(same, F.greatest("before_last", "batch_before"))
             .when(moved, F.greatest("batch_before", "before_last", "at_last"))
             .otherwise(F.greatest("before_last", "batch_before", "batch_at_last")).alias("before_last"),
        )
        write_epoch(new_state, out_dir, "state", epoch)

    return handle


def late_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    alerts = read_epochs(spark, out_dir, "alerts", ALERT_SCHEMA)
    return alerts.select("event_id", "entity", "id", "updated_at", "committed_at", "passed_at")


# ---------------------------------------------------------------------------
# Index sync from the stream.


def sync_handler(load_catalog: Callable[[], Catalog], store: IndexStore, compact_every: int | None = COMPACT_EVERY):
    """Rebuild and upsert the documents each micro-batch names.

    The batch id is the stream's epoch, so a replayed micro-batch rewrites
    its own documents; feed ids with no catalogue row are skipped. Every
    ``compact_every`` epochs the batches before this one are compacted; this one
    may still be replayed.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        cat = load_catalog()
        with ScratchTables(batch.sparkSession, "stream-sync") as scratch:
            named = scratch.materialize(batch.select("entity", "id").distinct(), "named")
            ids = {e: existing(named.where(F.col("entity") == e).select("id"), "id", C.entity_table(cat, e))
                   for e in ENTITIES}
            films = scratch.materialize(ids["filmwork"].unionByName(C.films_of_persons(cat, ids["person"]))
                                        .unionByName(C.films_of_genres(cat, ids["genre"])).distinct(), "refresh")
            routed = routed_documents(cat, film_ids=films, person_ids=ids["person"], genre_ids=ids["genre"])
            store.upsert_checked(checked_documents(routed), epoch + 1)
        if compact_every and (epoch + 1) % compact_every == 0:
            store.compact(through=epoch)

    return handle
