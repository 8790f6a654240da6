"""Search-index documents: routing, checks, atomic full rebuilds and comparison.

Full rebuilds are written to a new version folder; readers take the newest
committed version, so they see the old or the new table, never a mix.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import json_document
from marquee.operators import documents as D
from marquee.operators.conform import conform
from marquee.schemas import DOCUMENT_SCHEMAS, INDEX_MAPPINGS
from marquee.session import TABLE_OPTIONS, ScratchTables, list_names, path_exists
from marquee.sources.catalog import Catalog

ROUTED_SCHEMA = "index_name string, id string, document string"


def as_routed(docs: DataFrame, index_name: str) -> DataFrame:
    """``(index_name, id, document)``: documents of one index as JSON objects."""
    columns = DOCUMENT_SCHEMAS[index_name].fieldNames()
    return docs.select(F.lit(index_name).alias("index_name"), "id", json_document(columns).alias("document"))


def routed_documents(cat: Catalog, film_ids: DataFrame | None = None, person_ids: DataFrame | None = None,
                     genre_ids: DataFrame | None = None, all_rows: bool = True) -> DataFrame:
    """Film, person and genre documents tagged with their index, as one table.

    With ``all_rows`` False, only the given id sets are rebuilt (an index
    whose id set is None is skipped).
    """
    parts = []
    for index_name, ids in (("filmwork", film_ids), ("person", person_ids), ("genre", genre_ids)):
        if ids is None and not all_rows:
            continue
        parts.append(as_routed(D.DOCUMENT_BUILDERS[index_name](cat, ids), index_name))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def checked_documents(routed: DataFrame) -> DataFrame:
    """Routed documents with ``valid`` and ``reason`` from each index's strict mapping."""
    parts = []
    for index_name, mapping in INDEX_MAPPINGS.items():
        docs = routed.where(F.col("index_name") == index_name)
        checked = conform(docs.withColumnRenamed("document", "json"), mapping)
        parts.append(checked.select(F.lit(index_name).alias("index_name"), "id",
                                    F.col("json").alias("document"), "valid", "reason"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_table(spark: SparkSession, df: DataFrame, root: str, tag: str = "") -> str:
    """Write ``df`` as a new version under ``root/versions`` and return its name.

    Version names sort by creation time, and a version counts only once its
    ``_SUCCESS`` marker exists (written when the job commits), so readers
    switch from the old table to the new one in a single step.
    """
    version = f"v-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}{tag}"
    df.write.options(**TABLE_OPTIONS).mode("error").parquet(os.path.join(root, "versions", version))
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    for name in sorted(list_names(spark, os.path.join(root, "versions")), reverse=True):
        if path_exists(spark, os.path.join(root, "versions", name, "_SUCCESS")):
            return name
    return None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a published table."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published table under {root}")
    return spark.read.parquet(os.path.join(root, "versions", version))


def full_build(spark: SparkSession, cat: Catalog, index_name: str, root: str) -> DataFrame:
    """Rebuild one whole index, validate it and publish it; rejects go beside it.

    The documents are built once and written; the strict-mapping check reads
    them, and the published table is that copy minus the rejects. Returns
    the published index table (typed document columns).
    """
    with ScratchTables(spark, f"{index_name}-full-build") as scratch:
        docs = scratch.materialize(D.DOCUMENT_BUILDERS[index_name](cat, None), "documents")
        checked = scratch.materialize(
            checked_documents(as_routed(docs, index_name)).where(F.col("index_name") == index_name)
            .select("id", "valid", "reason", F.when(~F.col("valid"), F.col("document")).alias("document")),
            "checked")
        checked.where(~F.col("valid")).select("id", "reason", "document").write.options(**TABLE_OPTIONS).mode("overwrite").parquet(
            os.path.join(root, "rejects"))
        rejected = checked.where(~F.col("valid")).select("id")
        publish_table(spark, docs.join(rejected, "id", "left_anti"), os.path.join(root, "index"))
    return read_published(spark, os.path.join(root, "index"))


def document_digest(document: Column | str = "document") -> Column:
    """A digest of a JSON document's parsed value, so key order and spacing do not count."""
    return F.md5(F.to_json(F.parse_json(document)))


def index_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``(index_name, id, status)``: missing, stale or orphaned stored documents.

    Both sides have ``(index_name, id, document)`` rows with a
    ``document_digest`` as the document, so no text is shuffled.
    """
    joined = stored.withColumnRenamed("document", "stored").join(
        rebuilt.withColumnRenamed("document", "rebuilt"), ["index_name", "id"], "full_outer")
    status = (F.when(F.col("stored").isNull(), F.lit("missing"))
              .when(F.col("rebuilt").isNull(), F.lit("orphaned"))
              .when(F.col("stored") != F.col("rebuilt"), F.lit("stale")))
    return joined.select("index_name", "id", status.alias("status")).where(F.col("status").isNotNull())


def merge_by_id(current: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Current rows whose key is not in ``updates``, plus every update row.

    A whole document is replaced, never merged field by field; applying the
    same updates twice gives the same rows.
    """
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)
