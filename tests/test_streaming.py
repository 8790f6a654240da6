"""Streaming jobs: final results over the whole feed, and restarts mid-feed."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.plans.changes import LATE_CHANGE_AUDIT_SQL
from marquee.sources.catalog import read_catalog
from marquee.streaming import feed as FS
from marquee.streaming import jobs as J
from marquee.streaming import queries as Q
from oracle import assert_same


def _split_feed(spark, source, folder, pieces):
    """Write the feed in commit order as ``pieces`` files; copies land in other files."""
    feed = spark.read.parquet(f"{source}/change_feed.parquet")
    ordered = feed.withColumn("n", F.row_number().over(Window.orderBy("committed_at", "event_id")))
    total = ordered.count()
    step = total // pieces + 1
    paths = []
    for i in range(pieces):
        part = ordered.where((F.col("n") > i * step) & (F.col("n") <= (i + 1) * step)).drop("n")
        if i > 0:
            part = part.unionByName(ordered.where(F.col("n") == i * step).drop("n"))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_loses_and_repeats_nothing(spark, odd, tmp_path):
    staged = str(tmp_path / "staged")
    paths = _split_feed(spark, odd, staged, 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = FS.feed_stream(spark, str(landing), max_files_per_trigger=1)
        FS.run_to_end(stream, FS.first_deliveries(J.late_alerts_handler(out), out), checkpoint)
        stream = FS.feed_stream(spark, str(landing), max_files_per_trigger=1)
        FS.run_to_end(stream, FS.first_deliveries(lambda b, e: FS.count_changes(b, e, out + "-counts"), out + "-counts"),
                      checkpoint + "-counts")

    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), str(landing / f"{i:03d}-{name}"))
        if i in (2, 5):
            run()
    assert_same(J.late_alerts(spark, out), LATE_CHANGE_AUDIT_SQL, odd, ["event_id"])
    assert_same(FS.change_counts(spark, out + "-counts"), Q.STREAMING_CHANGE_COUNTS_SQL, odd, ["entity"])
    assert len(os.listdir(os.path.join(out, "alerts"))) >= 2


def test_affected_films_across_batches(spark, odd, tmp_path):
    staged = str(tmp_path / "staged")
    _split_feed(spark, odd, staged, 4)
    files = [os.path.join(r, f) for r, _, fs in os.walk(staged) for f in fs if f.endswith(".parquet")]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, path in enumerate(sorted(files)):
        os.link(path, str(landing / f"{i:03d}.parquet"))
    out = str(tmp_path / "out")
    stream = FS.feed_stream(spark, str(landing), max_files_per_trigger=1)
    FS.run_to_end(stream, J.affected_films_handler(lambda: read_catalog(spark, odd), out), str(tmp_path / "ck"))
    assert_same(J.affected_films(spark, out), Q.STREAMING_AFFECTED_FILMS_SQL, odd, ["id"])


def test_changes_months_out_of_order_count_once(spark, tmp_path):
    from marquee.schemas import CHANGE_FEED_SCHEMA

    def event(number, day):
        at = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
        return {"event_id": number, "entity": "genre", "id": str(number), "updated_at": at, "committed_at": at}

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    batches = [[event(1, "2024-01-05")], [event(2, "2024-06-01")], [event(3, "2024-01-06"), event(1, "2024-01-05")]]
    for batch in batches:  # the last holds a change that is months late and one delivered months ago
        spark.createDataFrame(batch, CHANGE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        FS.run_to_end(FS.feed_stream(spark, landing), FS.first_deliveries(
            lambda b, e: FS.count_changes(b, e, out), out), str(tmp_path / "checkpoint"))
    assert [(r.changes, r.rows_changed) for r in FS.change_counts(spark, out).collect()] == [(3, 3)]
