"""Bulk-response jobs: item outcomes, failures, unconfirmed rows and re-sends.

Each job also records the responses it could not read (NULL, cut off, or
without an item list) under its job folder, keyed by batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import bulk as B
from marquee.operators.changes import entity_table
from marquee.operators.indexing import routed_documents
from marquee.operators.links import existing
from marquee.plans.documents import DOCS_CTE
from marquee.schemas import ENTITIES
from marquee.session import job_folder, materialize
from marquee.sources.catalog import read_bulk_responses, read_catalog


def _record_unreadable(spark: SparkSession, responses: DataFrame, job: str, out_dir: str | None) -> None:
    folder = job_folder(spark, job, out_dir)
    B.unreadable_bodies(responses).write.mode("overwrite").parquet(os.path.join(folder, "unreadable"))


def bulk_item_outcomes(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per document outcome of every readable bulk response."""
    responses = read_bulk_responses(spark, catalog_dir)
    _record_unreadable(spark, responses, "bulk_item_outcomes", out_dir)
    return B.bulk_items(responses).select("batch_id", "position", "index_name", "doc_id", "status",
                                          "result", "error_type")


def bulk_item_errors(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every failed document of the bulk responses, with its error."""
    responses = read_bulk_responses(spark, catalog_dir)
    _record_unreadable(spark, responses, "bulk_item_errors", out_dir)
    return B.failed_items(responses).select("batch_id", "position", "index_name", "doc_id", "status",
                                            "error_type", "error_reason")


def bulk_error_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Failed bulk items per index and error type."""
    failed = B.failed_items(read_bulk_responses(spark, catalog_dir))
    return failed.groupBy("index_name", "error_type").agg(
        F.count(F.lit(1)).alias("failed_items"),
        F.countDistinct("doc_id").alias("failed_ids"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def unconfirmed_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Catalogue rows the index never acknowledged (no item with status 200 or 201)."""
    cat = read_catalog(spark, catalog_dir)
    items = B.bulk_items(read_bulk_responses(spark, catalog_dir))
    confirmed = items.where(F.col("status").isin(*B.SUCCESS_STATUSES)).select(
        "index_name", F.col("doc_id").alias("id"))
    parts = [entity_table(cat, e).select(F.lit(e).alias("index_name"), "id") for e in ENTITIES]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # One anti-join for all three indexes, so the responses are parsed once.
    return rows.join(confirmed, ["index_name", "id"], "left_anti")


def rejected_documents_resend(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Documents whose latest bulk outcome failed, rebuilt from the current catalogue.

    The failed items feed three id sets and the final join, so they are
    written once (parsing every response and reducing to the latest outcome
    a single time) and read back.
    """
    cat = read_catalog(spark, catalog_dir)
    latest = B.latest_outcomes(B.bulk_items(read_bulk_responses(spark, catalog_dir)))
    failed = materialize(latest.where(F.col("latest.failed")).select(
        "index_name", F.col("doc_id").alias("id"), F.col("latest.error_type").alias("error_type")),
        "failed-items")
    ids = {e: existing(failed.where(F.col("index_name") == e).select("id"), "id", entity_table(cat, e))
           for e in ENTITIES}
    docs = routed_documents(cat, film_ids=ids["filmwork"], person_ids=ids["person"], genre_ids=ids["genre"],
                            all_rows=False)
    return failed.join(docs, ["index_name", "id"], "inner").select("index_name", "id", "error_type", "document")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

ITEMS_CTE = """readable AS (
    SELECT batch_id, index_name, sent_at, body FROM bulk_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
),
items AS (
    SELECT batch_id, index_name, sent_at,
        CAST(generate_subscripts(from_json(json_extract(body, '$.items'), '["JSON"]'), 1) AS INTEGER) AS position,
        unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) AS item
    FROM readable
),
outcomes AS (
    SELECT batch_id, position, index_name, sent_at,
        json_extract_string(item, '$.index._id') AS doc_id,
        CAST(json_extract(item, '$.index.status') AS INTEGER) AS status,
        json_extract_string(item, '$.index.result') AS result,
        coalesce(json_type(item, '$.index.error') NOT IN ('NULL'), false) AS failed,
        json_extract_string(item, '$.index.error.type') AS error_type,
        json_extract_string(item, '$.index.error.reason') AS error_reason
    FROM items
)"""

BULK_ITEM_OUTCOMES_SQL = f"""WITH {ITEMS_CTE}
SELECT batch_id, position, index_name, doc_id, status, result, error_type FROM outcomes"""

BULK_ITEM_ERRORS_SQL = f"""WITH {ITEMS_CTE}
SELECT batch_id, position, index_name, doc_id, status, error_type, error_reason FROM outcomes WHERE failed"""

BULK_ERROR_SUMMARY_SQL = f"""WITH {ITEMS_CTE}
SELECT index_name, error_type, count(*) AS failed_items, count(DISTINCT doc_id) AS failed_ids,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM outcomes WHERE failed GROUP BY index_name, error_type"""

UNCONFIRMED_DOCUMENTS_SQL = f"""WITH {ITEMS_CTE},
confirmed AS (SELECT DISTINCT index_name, doc_id FROM outcomes WHERE status IN (200, 201))
SELECT 'filmwork' AS index_name, id FROM movies_filmwork
    WHERE id NOT IN (SELECT doc_id FROM confirmed WHERE index_name = 'filmwork' AND doc_id IS NOT NULL)
UNION ALL SELECT 'person', id FROM movies_person
    WHERE id NOT IN (SELECT doc_id FROM confirmed WHERE index_name = 'person' AND doc_id IS NOT NULL)
UNION ALL SELECT 'genre', id FROM movies_genre
    WHERE id NOT IN (SELECT doc_id FROM confirmed WHERE index_name = 'genre' AND doc_id IS NOT NULL)"""

REJECTED_DOCUMENTS_RESEND_SQL = "WITH " + DOCS_CTE + ",\n" + ITEMS_CTE + """,
latest AS (
    SELECT index_name, doc_id, failed, error_type,
        row_number() OVER (PARTITION BY index_name, doc_id
                           ORDER BY sent_at DESC, batch_id DESC, position DESC) AS rn
    FROM outcomes)
SELECT l.index_name, l.doc_id AS id, l.error_type, r.document
FROM latest l JOIN routed r ON r.index_name = l.index_name AND r.id = l.doc_id
WHERE l.rn = 1 AND l.failed"""
