"""Index jobs: routing, bulk export and loading, full rebuilds and sync runs.

Every job writes under its own folder (``out_dir``, or a new folder in the
shared checkpoint root) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import bulk as B
from marquee.operators import changes as C
from marquee.operators import sync as S
from marquee.operators.conform import conform
from marquee.operators.indexing import (
    document_digest,
    full_build,
    index_drift,
    merge_by_id,
    publish_table,
    read_published,
    routed_documents,
)
from marquee.operators.links import write_link_buckets
from marquee.operators.loading import MAX_ROUNDS, Sender, load_documents, through_transport
from marquee.operators.store import IndexStore
from marquee.schemas import INDEX_MAPPINGS
from marquee.plans.changes import cursors_cte
from marquee.plans.documents import DOCS_CTE
from marquee.schemas import CATALOG_SCHEMAS
from marquee.session import TABLE_OPTIONS, job_folder, materialize
from marquee.sources.catalog import (
    LINK_BUCKET_FOLDER,
    READERS,
    TABLE_FIELDS,
    read_catalog,
    read_sync_state,
    sampled_keys,
    split_points,
)

START_FROM = C.DEFAULT_START
BACKFILL_PAGE_SIZE = 10_000
LATE_LOOKBACK = timedelta(days=30)
POLL_SECONDS = 5.0


def route_documents(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """All film, person and genre documents, tagged with their index and
    written together, partitioned by index name."""
    folder = os.path.join(job_folder(spark, "route_documents", out_dir), "documents")
    routed_documents(read_catalog(spark, catalog_dir)).write.mode("overwrite").partitionBy(
        "index_name").parquet(folder)
    return spark.read.parquet(folder).select("index_name", "id", "document")


def bulk_ndjson_export(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-index request lines of every document, written as NDJSON files per index."""
    folder = job_folder(spark, "bulk_ndjson_export", out_dir)
    payloads = B.bulk_payloads(routed_documents(read_catalog(spark, catalog_dir)))
    payloads.write.options(**TABLE_OPTIONS).mode("overwrite").parquet(os.path.join(folder, "payloads"))
    stored = spark.read.parquet(os.path.join(folder, "payloads"))
    B.write_ndjson(stored, os.path.join(folder, "ndjson"))
    return stored


def load_with_retries(spark: SparkSession, catalog_dir: str, send: Sender, out_dir: str | None = None,
                      max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Load every document through ``send``; refused ones again, lastingly refused ones set aside.

    Returns one outcome per document, see ``load_documents``.
    """
    folder = job_folder(spark, "bulk_load", out_dir)
    return load_documents(routed_documents(read_catalog(spark, catalog_dir)), send, folder, max_rounds)


def bulk_sink_load(spark: SparkSession, catalog_dir: str, transport, out_dir: str | None = None,
                   max_docs: int = 500, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Post every document to an index (``HttpTransport``) in requests of at most ``max_docs`` documents.

    The raw responses stay under ``responses/`` of the job folder.
    """
    folder = job_folder(spark, "bulk_sink_load", out_dir)
    send = through_transport(transport, os.path.join(folder, "responses"), max_docs)
    return load_with_retries(spark, catalog_dir, send, folder, max_rounds)


def _full_build(spark, catalog_dir, index_name, out_dir):
    folder = job_folder(spark, f"{index_name}_index_full_build", out_dir)
    return full_build(spark, read_catalog(spark, catalog_dir), index_name, folder)


def film_index_full_build(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole film index rebuilt from the catalogue, validated and published atomically."""
    return _full_build(spark, catalog_dir, "filmwork", out_dir)


def person_index_full_build(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole person index rebuilt from the catalogue, validated and published atomically."""
    return _full_build(spark, catalog_dir, "person", out_dir)


def genre_index_full_build(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole genre index rebuilt from the catalogue, validated and published atomically."""
    return _full_build(spark, catalog_dir, "genre", out_dir)


def _store(spark, job, out_dir):
    return IndexStore(spark, job_folder(spark, job, out_dir))


def incremental_sync_cycle(spark: SparkSession, catalog_dir: str, page_size: int | None = None,
                           start_from=START_FROM, out_dir: str | None = None) -> DataFrame:
    """One sync cycle from the saved cursors; returns the documents it wrote."""
    store = _store(spark, "incremental_sync_cycle", out_dir)
    result = S.sync_cycle(spark, read_catalog(spark, catalog_dir), store, read_sync_state(spark, catalog_dir),
                          page_size, start_from)
    if result.empty:
        return spark.createDataFrame([], "index_name string, id string, document string")
    return store.batch(result.batch_id)


def resumable_backfill(spark: SparkSession, catalog_dir: str, page_size: int | None = BACKFILL_PAGE_SIZE,
                       start_from=START_FROM, out_dir: str | None = None) -> DataFrame:
    """Drain all changes after the saved cursors page by page; returns the index contents.

    Calling it again with the same ``out_dir`` resumes after the last
    committed page.
    """
    store = _store(spark, "resumable_backfill", out_dir)
    S.backfill(spark, read_catalog(spark, catalog_dir), store, read_sync_state(spark, catalog_dir),
               page_size, start_from)
    return store.current()


def continuous_sync_service(spark: SparkSession, catalog_dir: str, page_size: int | None = None,
                            start_from=START_FROM, out_dir: str | None = None,
                            poll_seconds: float = POLL_SECONDS, stop_when_drained: bool = True) -> DataFrame:
    """The always-on sync loop over the live catalogue; returns the index contents
    once a cycle finds nothing left to sync (unless told to keep running)."""
    store = _store(spark, "continuous_sync_service", out_dir)
    S.run_service(spark, lambda: read_catalog(spark, catalog_dir), store,
                  lambda: read_sync_state(spark, catalog_dir), page_size, start_from,
                  poll_seconds=poll_seconds, stop_when_drained=stop_when_drained)
    return store.current()


def late_row_resync(spark: SparkSession, catalog_dir: str, lookback: timedelta = LATE_LOOKBACK,
                    start_from=START_FROM, out_dir: str | None = None) -> DataFrame:
    """Re-send documents of rows changed within ``lookback`` before each saved cursor."""
    store = _store(spark, "late_row_resync", out_dir)
    batch_id = S.resync_late_rows(spark, read_catalog(spark, catalog_dir), store,
                                  read_sync_state(spark, catalog_dir), lookback, start_from)
    return store.batch(batch_id)


def index_drift_report(spark: SparkSession, catalog_dir: str, index_dir: str | None = None) -> DataFrame:
    """Documents of a sync job's index that are missing, stale or orphaned
    compared with a full rebuild of the catalogue.

    The index in ``index_dir`` is only read. Without one, the report is on
    the index that a first cycle from the saved cursors writes; everything
    before the cursors then shows up as missing.
    """
    store = _store(spark, "index_drift_report", index_dir)
    cat = read_catalog(spark, catalog_dir)
    if index_dir is None:
        S.sync_cycle(spark, cat, store, read_sync_state(spark, catalog_dir), None, START_FROM)
    rebuilt = routed_documents(cat).select("index_name", "id", document_digest().alias("document"))
    return index_drift(store.current(document_digest()), rebuilt)


def conform_documents(spark: SparkSession, json_docs: DataFrame, index_name: str,
                      out_dir: str | None = None) -> DataFrame:
    """Check ``(id, json)`` documents against an index's strict mapping.

    Valid documents and rejects (with their reasons) are written to separate
    tables under the job folder; returns ``(id, valid, reason)`` as written.
    """
    folder = job_folder(spark, f"{index_name}_conform", out_dir)
    checked = materialize(conform(json_docs, INDEX_MAPPINGS[index_name]), "conformed")
    checked.where(F.col("valid")).select("id", "json").write.mode("overwrite").parquet(os.path.join(folder, "valid"))
    checked.where(~F.col("valid")).select("id", "reason", "json").write.mode("overwrite").parquet(
        os.path.join(folder, "rejects"))
    valid = spark.read.parquet(os.path.join(folder, "valid")).select(
        "id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    rejects = spark.read.parquet(os.path.join(folder, "rejects")).select("id", F.lit(False).alias("valid"), "reason")
    return valid.unionByName(rejects)


def upsert_index(spark: SparkSession, current: DataFrame, batch: DataFrame, out_dir: str | None = None,
                 key: str = "id") -> DataFrame:
    """Merge a batch of rebuilt documents into an index by id and publish the
    merged table; returns it as written."""
    folder = job_folder(spark, "upsert_by_id", out_dir)
    publish_table(spark, merge_by_id(current, batch, key), folder)
    return read_published(spark, folder)


def snapshot_catalog(spark: SparkSession, source, folder: str) -> None:
    """Write the catalogue as a Parquet snapshot: entity tables partitioned
    by change month, link tables spread by their first key and, for lookups of
    few ids, once more in buckets of each key."""
    for name, field in TABLE_FIELDS.items():
        df = getattr(source, field)
        writer = df.write.mode("overwrite")
        if "updated_at" in CATALOG_SCHEMAS[name].fieldNames():
            df = df.withColumn("change_month", F.date_format("updated_at", "yyyy-MM"))
            writer = df.repartition("change_month").write.mode("overwrite").partitionBy("change_month")
        else:
            key = CATALOG_SCHEMAS[name].fieldNames()[0]
            writer = df.repartition(key).write.mode("overwrite")
        writer.parquet(os.path.join(folder, name))
    write_link_buckets(source, os.path.join(folder, LINK_BUCKET_FOLDER))


def catalog_snapshot_extract(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the catalogue into a partitioned columnar snapshot with declared types.

    The source here is a folder of exported tables; ``read_catalog_jdbc``
    gives the same ``Catalog`` straight from the database, read in parallel.
    Returns the row count of every snapshot table, read back.
    """
    folder = job_folder(spark, "catalog_snapshot_extract", out_dir)
    snapshot_catalog(spark, read_catalog(spark, catalog_dir), folder)
    parts = [spark.read.parquet(os.path.join(folder, name)).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in TABLE_FIELDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def extract_key_ranges(spark: SparkSession, catalog_dir: str, n: int = READERS) -> DataFrame:
    """``n`` key ranges of similar size for every catalogue table, one for each parallel reader.

    ``(table_name, range_no, lower, upper)``: a reader takes the keys from
    ``lower`` on and below ``upper``; NULL means no bound.
    """
    cat = read_catalog(spark, catalog_dir)
    rows = []
    for name in TABLE_FIELDS:
        table = cat.table(name)
        points = split_points(sampled_keys(table, table.columns[0], n), n)
        rows += [(name, i + 1, lower, upper) for i, (lower, upper) in enumerate(zip([None, *points], [*points, None]))]
    return spark.createDataFrame(rows, "table_name string, range_no int, lower string, upper string")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters above.

def _sync_sql(page_size: int | None) -> str:
    return "WITH " + DOCS_CTE + ",\n" + cursors_cte(page_size) + """
SELECT r.index_name, r.id, r.document FROM routed r
WHERE (r.index_name = 'filmwork' AND r.id IN (SELECT id FROM reached))
   OR (r.index_name <> 'filmwork'
       AND EXISTS (SELECT 1 FROM pages p WHERE p.entity = r.index_name AND p.id = r.id))"""


INCREMENTAL_SYNC_CYCLE_SQL = _sync_sql(None)
# The drained index does not depend on the page size.
RESUMABLE_BACKFILL_SQL = _sync_sql(None)
CONTINUOUS_SYNC_SERVICE_SQL = _sync_sql(None)

LATE_ROW_RESYNC_SQL = "WITH " + DOCS_CTE + ",\n" + cursors_cte(None) + f""",
selected AS (
    SELECT t.entity, t.id
    FROM (SELECT 'filmwork' AS entity, id, updated_at FROM movies_filmwork
          UNION ALL SELECT 'person', id, updated_at FROM movies_person
          UNION ALL SELECT 'genre', id, updated_at FROM movies_genre) t
    JOIN cursors c ON c.entity = t.entity
    WHERE t.updated_at > c.cursor_at - INTERVAL {LATE_LOOKBACK.days} DAY AND t.updated_at <= c.cursor_at
),
films AS (
    SELECT id FROM selected WHERE entity = 'filmwork'
    UNION SELECT c.filmwork_id FROM credits c JOIN selected s ON s.entity = 'person' AND s.id = c.person_id
    UNION SELECT fg.filmwork_id FROM movies_filmwork_genres fg
        JOIN selected s ON s.entity = 'genre' AND s.id = fg.genre_id
)
SELECT r.index_name, r.id, r.document FROM routed r
WHERE (r.index_name = 'filmwork' AND r.id IN (SELECT id FROM films))
   OR (r.index_name <> 'filmwork'
       AND EXISTS (SELECT 1 FROM selected s WHERE s.entity = r.index_name AND s.id = r.id))"""
