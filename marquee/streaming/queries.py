"""Streaming queries over a catalogue folder, run until the available feed is drained.

Each reads ``change_feed`` as a stream with an ``availableNow`` trigger (the
same handlers run unchanged under a ``processingTime`` trigger in a
long-lived stream), then returns the committed result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from marquee.plans.documents import DOCS_CTE
from marquee.session import job_folder
from marquee.sources.catalog import read_catalog
from marquee.streaming import feed as FS
from marquee.streaming import jobs as J


def _folders(spark, job, out_dir):
    folder = job_folder(spark, job, out_dir)
    return folder, os.path.join(folder, "_checkpoint")


def streaming_change_counts(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes, distinct rows and latest commit per entity, counted as the feed streams in."""
    folder, checkpoint = _folders(spark, "streaming_change_counts", out_dir)
    stream = FS.catalog_feed_stream(spark, catalog_dir)
    FS.run_to_end(stream, FS.first_deliveries(lambda b, e: FS.count_changes(b, e, folder), folder), checkpoint)
    return FS.change_counts(spark, folder)


def streaming_affected_films(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """The set of films whose documents must be rebuilt, maintained from the feed stream."""
    folder, checkpoint = _folders(spark, "streaming_affected_films", out_dir)
    stream = FS.catalog_feed_stream(spark, catalog_dir)
    FS.run_to_end(stream, J.affected_films_handler(lambda: read_catalog(spark, catalog_dir), folder), checkpoint)
    return J.affected_films(spark, folder)


def streaming_late_change_alerts(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes committed after a timestamp cursor would have passed them, flagged in stream."""
    folder, checkpoint = _folders(spark, "streaming_late_change_alerts", out_dir)
    stream = FS.catalog_feed_stream(spark, catalog_dir)
    FS.run_to_end(stream, FS.first_deliveries(J.late_alerts_handler(folder), folder), checkpoint)
    return J.late_alerts(spark, folder)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): each stream's final result over the whole feed.

STREAMING_CHANGE_COUNTS_SQL = """
WITH feed AS (SELECT DISTINCT * FROM change_feed)
SELECT entity, count(DISTINCT event_id) AS changes, count(DISTINCT id) AS rows_changed,
    max(committed_at) AS last_committed_at
FROM feed GROUP BY entity"""

_NAMED_CTE = """named AS (
    SELECT DISTINCT f.entity, f.id FROM change_feed f
    WHERE (f.entity = 'filmwork' AND f.id IN (SELECT id FROM movies_filmwork))
       OR (f.entity = 'person' AND f.id IN (SELECT id FROM movies_person))
       OR (f.entity = 'genre' AND f.id IN (SELECT id FROM movies_genre))
),
reached_films AS (
    SELECT id FROM named WHERE entity = 'filmwork'
    UNION SELECT c.filmwork_id FROM (
        SELECT filmwork_id, person_id FROM movies_filmwork_actors
        UNION ALL SELECT filmwork_id, person_id FROM movies_filmwork_writers
        UNION ALL SELECT filmwork_id, person_id FROM movies_filmwork_directors) c
        JOIN named n ON n.entity = 'person' AND n.id = c.person_id
        WHERE c.filmwork_id IN (SELECT id FROM movies_filmwork)
    UNION SELECT fg.filmwork_id FROM movies_filmwork_genres fg
        JOIN named n ON n.entity = 'genre' AND n.id = fg.genre_id
        WHERE fg.filmwork_id IN (SELECT id FROM movies_filmwork)
)"""

STREAMING_AFFECTED_FILMS_SQL = f"WITH {_NAMED_CTE} SELECT id FROM reached_films"


def _streaming_sync_sql() -> str:
    return "WITH " + DOCS_CTE + ",\n" + _NAMED_CTE + """
SELECT r.index_name, r.id, r.document FROM routed r
WHERE (r.index_name = 'filmwork' AND r.id IN (SELECT id FROM reached_films))
   OR (r.index_name <> 'filmwork'
       AND EXISTS (SELECT 1 FROM named n WHERE n.entity = r.index_name AND n.id = r.id))"""


STREAMING_SYNC_SQL = _streaming_sync_sql()
