"""Bulk responses, routing, full builds and sync cycles."""

import glob
import io
import json
import os
import urllib.error
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from marquee.plans import bulk as PB
from marquee.plans import documents as PD
from marquee.plans import indexes as PI
from marquee.sources.catalog import read_catalog
from oracle import assert_same

BULK_CASES = [
    ("bulk_item_outcomes", PB.bulk_item_outcomes, PB.BULK_ITEM_OUTCOMES_SQL, ["batch_id", "position"]),
    ("bulk_item_errors", PB.bulk_item_errors, PB.BULK_ITEM_ERRORS_SQL, ["batch_id", "position"]),
    ("bulk_error_summary", PB.bulk_error_summary, PB.BULK_ERROR_SUMMARY_SQL, ["index_name", "error_type"]),
    ("unconfirmed_documents", PB.unconfirmed_documents, PB.UNCONFIRMED_DOCUMENTS_SQL, ["index_name", "id"]),
]


@pytest.mark.parametrize("name,job,sql,key", BULK_CASES, ids=[c[0] for c in BULK_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bulk_matches_reference_sql(spark, scale, name, job, sql, key):
    from oracle import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder, key)


JSON_CASES = [
    ("route_documents", PI.route_documents, PD.ROUTE_DOCUMENTS_SQL, ["index_name", "id"], ["document"]),
    ("document_json", PD.document_json, PD.DOCUMENT_JSON_SQL, ["id"], ["json"]),
    ("incremental_sync_cycle", PI.incremental_sync_cycle, PI.INCREMENTAL_SYNC_CYCLE_SQL,
     ["index_name", "id"], ["document"]),
    ("late_row_resync", PI.late_row_resync, PI.LATE_ROW_RESYNC_SQL, ["index_name", "id"], ["document"]),
    ("rejected_documents_resend", PB.rejected_documents_resend, PB.REJECTED_DOCUMENTS_RESEND_SQL,
     ["index_name", "id"], ["document"]),
]


@pytest.mark.parametrize("name,job,sql,key,json_cols", JSON_CASES, ids=[c[0] for c in JSON_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_reference_sql(spark, scale, name, job, sql, key, json_cols):
    from oracle import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder, key, json_cols)


@pytest.mark.parametrize("page_size", [None, 600])
def test_backfill_does_not_depend_on_page_size(spark, sf001, page_size, tmp_path):
    out = PI.resumable_backfill(spark, sf001, page_size=page_size, out_dir=str(tmp_path / "store"))
    assert_same(out, PI.RESUMABLE_BACKFILL_SQL, sf001, ["index_name", "id"], ["document"])


def test_full_build_twice_gives_same_table(spark, odd, tmp_path):
    out = str(tmp_path / "film")
    first = PI.film_index_full_build(spark, odd, out_dir=out)
    second = PI.film_index_full_build(spark, odd, out_dir=out)
    assert_same(second, PD.FILM_DOCUMENTS_SQL, odd, ["id"])
    assert first.count() == second.count()


def test_ndjson_export_keeps_pairs_together(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    payloads = PI.bulk_ndjson_export(spark, odd, out_dir=out)
    files = glob.glob(os.path.join(out, "ndjson", "index_name=*", "*.txt"))
    assert files
    total = 0
    for path in files:
        text = open(path, encoding="utf-8").read()
        assert text.endswith("\n")
        lines = text[:-1].split("\n")
        assert len(lines) % 2 == 0
        for action, doc in zip(lines[0::2], lines[1::2]):
            assert json.loads(action)["index"]["_id"] == json.loads(doc)["id"]
            total += 1
    assert total == payloads.count()


@pytest.mark.parametrize("max_docs", [200, 5])
def test_bulk_sink_sends_every_document_in_bounded_chunks(spark, odd, tmp_path, max_docs):
    class Accepting:  # a made-up index that takes every document
        def send(self, body):
            targets = [json.loads(line)["index"] for line in body.split("\n")[0::2] if line]
            return json.dumps({"items": [{"index": {**target, "status": 201}} for target in targets]})

    out = str(tmp_path / "sink")
    outcomes = PI.bulk_sink_load(spark, odd, Accepting(), out_dir=out, max_docs=max_docs)
    rows = spark.read.parquet(os.path.join(out, "responses")).collect()
    assert all(r["documents"] <= max_docs for r in rows)
    chunks = {}
    for r in rows:
        chunks.setdefault(r["partition_id"], []).append(r["chunk"])
    assert all(sorted(c) == list(range(len(c))) for c in chunks.values())
    sent = sum(r["documents"] for r in rows)
    assert sent == PI.route_documents(spark, odd, out_dir=str(tmp_path / "routed")).count()
    assert outcomes.where("loaded").count() == sent
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 0


def test_drift_report_flags_rows_before_the_cursors(spark, sf001):
    drift = PI.index_drift_report(spark, sf001)
    statuses = {r["status"] for r in drift.select("status").distinct().collect()}
    assert statuses <= {"missing", "stale", "orphaned"}
    assert drift.where(F.col("status") == "missing").count() > 0


def test_late_rows_within_no_lookback_are_none(spark, odd):
    assert PI.late_row_resync(spark, odd, lookback=timedelta(0)).count() == 0
