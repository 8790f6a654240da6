"""Change-detection jobs: changed rows, pages after cursors and their fan-out.

Defaults: time-range jobs look at changes after ``RANGE_LO`` with no upper
bound; paging jobs use pages of ``PAGE_SIZE`` rows from the saved cursors
(or ``START_FROM`` for an entity without one); the single-cursor page jobs
start after ``(PAGE_CURSOR_AT, PAGE_CURSOR_ID)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes as C
from marquee.plans.documents import FILM_LISTS_CTE, PERSON_LISTS_CTE
from marquee.operators import documents as D
from marquee.operators.store import IndexStore
from marquee.operators.links import existing
from marquee.operators.ordering import max_before, sequence_number
from marquee.operators.sync import sync_cycle
from marquee.schemas import ENTITIES
from marquee.session import job_folder
from marquee.sources.catalog import read_catalog, read_change_feed, read_sync_state

RANGE_LO = "2026-01-01 00:00:00"
RANGE_HI = None
PAGE_SIZE = 1000
START_FROM = C.DEFAULT_START
PAGE_CURSOR_AT = "2024-01-01 00:00:00"
PAGE_CURSOR_ID = None
# Relative error of the distinct-count sketches (well inside a 2% target).
SKETCH_RSD = 0.005


def changed_since(spark: SparkSession, catalog_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Films, persons and genres changed in ``(lo, hi]``."""
    return C.changed_since(read_catalog(spark, catalog_dir), lo, hi)


def _page_of(spark, catalog_dir, entity, cursor_at, cursor_id, page_size):
    cat = read_catalog(spark, catalog_dir)
    cursor = C.Cursor(entity, C.utc(cursor_at), cursor_id)
    return cat, C.page(C.entity_table(cat, entity), cursor, page_size)


def change_page_films(spark: SparkSession, catalog_dir: str, cursor_at=PAGE_CURSOR_AT,
                      cursor_id=PAGE_CURSOR_ID, page_size: int = PAGE_SIZE) -> DataFrame:
    """The next page of changed films with their embedded lists.

    The page is cut first; only its films' links are then aggregated.
    """
    cat, pg = _page_of(spark, catalog_dir, "filmwork", cursor_at, cursor_id, page_size)
    wide = D.film_wide(cat, film_ids=pg.select("id")).select(*D.FILM_WIDE_COLUMNS)
    return C.with_page_rank(wide)


def change_page_persons(spark: SparkSession, catalog_dir: str, cursor_at=PAGE_CURSOR_AT,
                        cursor_id=PAGE_CURSOR_ID, page_size: int = PAGE_SIZE) -> DataFrame:
    """The next page of changed persons with roles and film ids attached."""
    cat, pg = _page_of(spark, catalog_dir, "person", cursor_at, cursor_id, page_size)
    wide = D.person_wide(cat, person_ids=pg.select("id")).select(*D.PERSON_WIDE_COLUMNS)
    return C.with_page_rank(wide)


def change_page_genres(spark: SparkSession, catalog_dir: str, cursor_at=PAGE_CURSOR_AT,
                       cursor_id=PAGE_CURSOR_ID, page_size: int = PAGE_SIZE) -> DataFrame:
    """The next page of changed genres."""
    _, pg = _page_of(spark, catalog_dir, "genre", cursor_at, cursor_id, page_size)
    return C.with_page_rank(pg.select("id", "title", "description", "updated_at"))


def _cycle_pages(spark, catalog_dir, page_size, start_from):
    cat = read_catalog(spark, catalog_dir)
    cursors = C.latest_cursors(read_sync_state(spark, catalog_dir), start_from)
    return cat, cursors, C.page_ids(cat, cursors, page_size)


def high_water_mark(spark: SparkSession, catalog_dir: str, page_size: int = PAGE_SIZE,
                    start_from=START_FROM) -> DataFrame:
    """The next cursor of every entity whose page after its saved cursor is non-empty."""
    _, _, pages = _cycle_pages(spark, catalog_dir, page_size, start_from)
    return C.page_last_rows(pages)


def cursor_advance(spark: SparkSession, catalog_dir: str, page_size: int = PAGE_SIZE,
                   start_from=START_FROM, out_dir: str | None = None) -> DataFrame:
    """The cursors saved by one cycle: advanced, or unchanged for an empty page.

    Runs the cycle, so the documents are written first and the new cursors
    are appended to the job's cursor table with their saved_at only then;
    returns the current cursor of every entity from that table.
    """
    store = IndexStore(spark, job_folder(spark, "cursor_advance", out_dir))
    state = read_sync_state(spark, catalog_dir)
    sync_cycle(spark, read_catalog(spark, catalog_dir), store, state, page_size, start_from)
    cursors = C.latest_cursors(store.cursor_rows(state), start_from)
    return spark.createDataFrame([(c.entity, c.at, c.id) for c in cursors.values()],
                                 "entity string, cursor_at timestamp, cursor_id string")


def change_page_assignment(spark: SparkSession, catalog_dir: str, page_size: int = PAGE_SIZE,
                           start_from=START_FROM) -> DataFrame:
    """Every pending row with the page number of the cycle that will carry it."""
    cursors = C.latest_cursors(read_sync_state(spark, catalog_dir), start_from)
    return C.numbered_pages(read_catalog(spark, catalog_dir), cursors, page_size)


def films_affected_by_persons(spark: SparkSession, catalog_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Existing films crediting any person changed in ``(lo, hi]``."""
    cat = read_catalog(spark, catalog_dir)
    return C.films_of_persons(cat, C.changed_ids(cat.person, lo, hi))


def films_affected_by_genres(spark: SparkSession, catalog_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Existing films tagged with any genre changed in ``(lo, hi]``."""
    cat = read_catalog(spark, catalog_dir)
    return C.films_of_genres(cat, C.changed_ids(cat.genre, lo, hi))


def affected_films_ordered(spark: SparkSession, catalog_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Films reached through changed persons or genres, oldest change first."""
    cat = read_catalog(spark, catalog_dir)
    ids = (C.films_of_persons(cat, C.changed_ids(cat.person, lo, hi))
           .unionByName(C.films_of_genres(cat, C.changed_ids(cat.genre, lo, hi))).distinct())
    films = cat.film.join(ids, "id", "left_semi").select("id", "updated_at")
    ranked = sequence_number(films, [], [F.col("updated_at").asc_nulls_last(), F.col("id")], "position")
    return ranked.select("id", "updated_at", "position")


def film_refresh_set(spark: SparkSession, catalog_dir: str, page_size: int = PAGE_SIZE,
                     start_from=START_FROM) -> DataFrame:
    """The films one cycle rewrites and through which entity each is reached."""
    cat, _, pages = _cycle_pages(spark, catalog_dir, page_size, start_from)
    return C.refresh_set(cat, pages)


def sync_counts(spark: SparkSession, catalog_dir: str, page_size: int | None = None,
                start_from=START_FROM) -> DataFrame:
    """Rows found and documents loaded per entity by one sync cycle."""
    cat, _, pages = _cycle_pages(spark, catalog_dir, page_size, start_from)
    one, zero = F.lit(1), F.lit(0)
    counted = spark.createDataFrame([(e, 0, 0) for e in ENTITIES], "entity string, p int, d int")
    for e in ENTITIES:
        counted = counted.unionByName(pages[e].select(F.lit(e).alias("entity"), one.alias("p"), zero.alias("d")))
    counted = counted.unionByName(C.refresh_set(cat, pages).select(
        F.lit("filmwork").alias("entity"), zero.alias("p"), one.alias("d")))
    for e in ("person", "genre"):
        counted = counted.unionByName(pages[e].select(F.lit(e).alias("entity"), zero.alias("p"), one.alias("d")))
    return counted.groupBy("entity").agg(F.sum("p").cast("bigint").alias("page_rows"),
                                         F.sum("d").cast("bigint").alias("documents_loaded"))


def fanout_per_change(spark: SparkSession, catalog_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """How many films each person or genre changed in ``(lo, hi]`` forces to rebuild."""
    return C.fanout(read_catalog(spark, catalog_dir), lo, hi)


def change_feed_latest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The latest known change of every catalogue row named by the feed."""
    feed = C.dedup_feed(read_change_feed(spark, catalog_dir))
    return feed.groupBy("entity", "id").agg(
        F.max("updated_at").alias("last_updated_at"),
        F.max("committed_at").alias("last_committed_at"),
        F.count(F.lit(1)).alias("changes"),
    )


def late_changes(feed: DataFrame) -> DataFrame:
    """Changes a timestamp cursor would have passed before they were committed.

    passed_at is the greatest updated_at among changes of the same entity
    committed strictly earlier, computed as a distributed prefix maximum.
    """
    deduped = C.dedup_feed(feed)
    scanned = max_before(deduped, ["entity"], "committed_at", "updated_at", "passed_at")
    late = (F.col("updated_at").isNotNull() & F.col("passed_at").isNotNull()
            & (F.col("updated_at") <= F.col("passed_at")))
    return scanned.where(late).select("event_id", "entity", "id", "updated_at", "committed_at", "passed_at")


def late_change_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Changes committed too late for a timestamp cursor to see them."""
    return late_changes(read_change_feed(spark, catalog_dir))


def approx_distinct_affected_films(spark: SparkSession, catalog_dir: str,
                                   rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct films reached by each entity's feed rows (HyperLogLog++).

    The sketch merges per partition, so no exact distinct set is shuffled.
    """
    cat = read_catalog(spark, catalog_dir)
    feed = read_change_feed(spark, catalog_dir)
    reached = C.reached_films(cat, feed)
    estimates = reached.groupBy("entity").agg(F.approx_count_distinct("film_id", rsd).alias("n"))
    named = [existing(feed.where(F.col("entity") == e).select("id"), "id", C.entity_table(cat, e))
             .select(F.lit(e).alias("entity")) for e in ENTITIES]
    kinds = named[0].unionByName(named[1]).unionByName(named[2]).distinct()
    return kinds.join(estimates, "entity", "left").select(
        "entity", F.coalesce("n", F.lit(0)).cast("double").alias("films_estimate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), with the default parameters above.

def _ts(value: str) -> str:
    return f"TIMESTAMPTZ '{value}+00'"


_RANGE = f"updated_at > {_ts(RANGE_LO)}"
_PAGE_AFTER = f"updated_at > {_ts(PAGE_CURSOR_AT)}"

CHANGED_SINCE_SQL = f"""
SELECT 'filmwork' AS entity, id, updated_at FROM movies_filmwork WHERE {_RANGE}
UNION ALL SELECT 'person', id, updated_at FROM movies_person WHERE {_RANGE}
UNION ALL SELECT 'genre', id, updated_at FROM movies_genre WHERE {_RANGE}"""

_CREDIT_UNION = """(SELECT filmwork_id, person_id FROM movies_filmwork_actors
    UNION ALL SELECT filmwork_id, person_id FROM movies_filmwork_writers
    UNION ALL SELECT filmwork_id, person_id FROM movies_filmwork_directors)"""

FILMS_AFFECTED_BY_PERSONS_SQL = f"""
SELECT DISTINCT f.id FROM movies_filmwork f
JOIN {_CREDIT_UNION} c ON c.filmwork_id = f.id
JOIN movies_person p ON p.id = c.person_id AND p.{_RANGE}"""

FILMS_AFFECTED_BY_GENRES_SQL = f"""
SELECT DISTINCT f.id FROM movies_filmwork f
JOIN movies_filmwork_genres fg ON fg.filmwork_id = f.id
JOIN movies_genre g ON g.id = fg.genre_id AND g.{_RANGE}"""

AFFECTED_FILMS_ORDERED_SQL = f"""
WITH ids AS ({FILMS_AFFECTED_BY_PERSONS_SQL} UNION {FILMS_AFFECTED_BY_GENRES_SQL})
SELECT f.id, f.updated_at,
    row_number() OVER (ORDER BY f.updated_at ASC NULLS LAST, f.id) AS position
FROM movies_filmwork f JOIN ids ON ids.id = f.id"""

FANOUT_PER_CHANGE_SQL = f"""
SELECT 'person' AS entity, p.id, count(DISTINCT f.id) AS films
FROM movies_person p
LEFT JOIN {_CREDIT_UNION} c ON c.person_id = p.id
LEFT JOIN movies_filmwork f ON f.id = c.filmwork_id
WHERE p.{_RANGE} GROUP BY p.id
UNION ALL
SELECT 'genre', g.id, count(DISTINCT f.id)
FROM movies_genre g
LEFT JOIN movies_filmwork_genres fg ON fg.genre_id = g.id
LEFT JOIN movies_filmwork f ON f.id = fg.filmwork_id
WHERE g.{_RANGE} GROUP BY g.id"""

CHANGE_PAGE_GENRES_SQL = f"""
WITH pg AS (SELECT id, title, description, updated_at FROM movies_genre
            WHERE {_PAGE_AFTER} ORDER BY updated_at, id LIMIT {PAGE_SIZE})
SELECT id, title, description, updated_at,
    CAST(row_number() OVER (ORDER BY updated_at, id) AS INTEGER) AS page_rank
FROM pg"""

def cursors_cte(page_size: int | None) -> str:
    """Cursors, pending rows, pages and the films they reach, for one page size."""
    limit = "" if page_size is None else f"WHERE rnk <= {page_size}"
    return f"""cursors AS (
    SELECT e.entity,
        CASE WHEN s.entity IS NULL THEN {_ts(START_FROM)} ELSE s.cursor_at END AS cursor_at,
        s.cursor_id
    FROM (VALUES ('filmwork'), ('person'), ('genre')) e(entity)
    LEFT JOIN (
        SELECT entity, cursor_at, cursor_id,
            row_number() OVER (PARTITION BY entity
                               ORDER BY saved_at DESC, cursor_at DESC, cursor_id DESC) AS rn
        FROM sync_state) s ON s.entity = e.entity AND s.rn = 1
),
pending AS (
    SELECT c.entity, t.id, t.updated_at
    FROM (SELECT 'filmwork' AS entity, id, updated_at FROM movies_filmwork
          UNION ALL SELECT 'person', id, updated_at FROM movies_person
          UNION ALL SELECT 'genre', id, updated_at FROM movies_genre) t
    JOIN cursors c ON c.entity = t.entity
    WHERE t.updated_at > c.cursor_at
       OR (t.updated_at = c.cursor_at AND c.cursor_id IS NOT NULL AND t.id > c.cursor_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY updated_at, id) AS rnk FROM pending
),
pages AS (SELECT * FROM ranked {limit}),
last_rows AS (
    SELECT entity, max_by(updated_at, rnk) AS cursor_at, max_by(id, rnk) AS cursor_id
    FROM pages GROUP BY entity
),
reached AS (
    SELECT f.id, 'filmwork' AS via FROM movies_filmwork f
    JOIN pages p ON p.entity = 'filmwork' AND p.id = f.id
    UNION
    SELECT f.id, 'person' FROM movies_filmwork f
    JOIN {_CREDIT_UNION} c ON c.filmwork_id = f.id
    JOIN pages p ON p.entity = 'person' AND p.id = c.person_id
    UNION
    SELECT f.id, 'genre' FROM movies_filmwork f
    JOIN movies_filmwork_genres fg ON fg.filmwork_id = f.id
    JOIN pages p ON p.entity = 'genre' AND p.id = fg.genre_id
)"""


CURSORS_CTE = cursors_cte(PAGE_SIZE)

HIGH_WATER_MARK_SQL = f"WITH {CURSORS_CTE} SELECT entity, cursor_at, cursor_id FROM last_rows"

CURSOR_ADVANCE_SQL = f"""WITH {CURSORS_CTE}
SELECT c.entity,
    CASE WHEN l.entity IS NULL THEN c.cursor_at ELSE l.cursor_at END AS cursor_at,
    CASE WHEN l.entity IS NULL THEN c.cursor_id ELSE l.cursor_id END AS cursor_id
FROM cursors c LEFT JOIN last_rows l ON l.entity = c.entity"""

CHANGE_PAGE_ASSIGNMENT_SQL = f"""WITH {CURSORS_CTE}
SELECT entity, id, updated_at, CAST(ceil(rnk / {PAGE_SIZE}) AS BIGINT) AS page FROM ranked"""

FILM_REFRESH_SET_SQL = f"""WITH {CURSORS_CTE}
SELECT id, list_sort(list(DISTINCT via)) AS via FROM reached GROUP BY id"""

SYNC_COUNTS_SQL = f"""WITH {cursors_cte(None)}
SELECT e.entity,
    (SELECT count(*) FROM pages p WHERE p.entity = e.entity) AS page_rows,
    CASE WHEN e.entity = 'filmwork' THEN (SELECT count(DISTINCT id) FROM reached)
         ELSE (SELECT count(*) FROM pages p WHERE p.entity = e.entity) END AS documents_loaded
FROM (VALUES ('filmwork'), ('person'), ('genre')) e(entity)"""

CHANGE_FEED_LATEST_SQL = """
WITH feed AS (SELECT DISTINCT * FROM change_feed)
SELECT entity, id, max(updated_at) AS last_updated_at, max(committed_at) AS last_committed_at,
    count(DISTINCT event_id) AS changes
FROM feed GROUP BY entity, id"""

LATE_CHANGE_AUDIT_SQL = """
WITH feed AS (SELECT DISTINCT * FROM change_feed),
groups AS (SELECT entity, committed_at, max(updated_at) AS m FROM feed GROUP BY entity, committed_at),
passed AS (
    SELECT entity, committed_at,
        max(m) OVER (PARTITION BY entity ORDER BY committed_at
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passed_at
    FROM groups)
SELECT f.event_id, f.entity, f.id, f.updated_at, f.committed_at, p.passed_at
FROM feed f JOIN passed p ON p.entity = f.entity AND p.committed_at = f.committed_at
WHERE f.updated_at IS NOT NULL AND p.passed_at IS NOT NULL AND f.updated_at <= p.passed_at"""

CHANGE_PAGE_FILMS_SQL = "WITH " + FILM_LISTS_CTE + f"""
, pg AS (SELECT * FROM film_documents WHERE {_PAGE_AFTER} ORDER BY updated_at, id LIMIT {PAGE_SIZE})
SELECT id, title, description, type, rating, genres, actors, writers, directors,
    genres_names, actors_names, writers_names, directors_names, updated_at,
    CAST(row_number() OVER (ORDER BY updated_at, id) AS INTEGER) AS page_rank
FROM pg"""

CHANGE_PAGE_PERSONS_SQL = "WITH " + PERSON_LISTS_CTE + f"""
, pg AS (SELECT * FROM person_wide WHERE {_PAGE_AFTER} ORDER BY updated_at, id LIMIT {PAGE_SIZE})
SELECT id, full_name, birth_day, updated_at, roles, films_as_actor, films_as_writer,
    films_as_director, CAST(row_number() OVER (ORDER BY updated_at, id) AS INTEGER) AS page_rank
FROM pg"""
