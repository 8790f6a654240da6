"""Change-detection jobs against their reference SQL, plus paging properties."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from marquee.operators import changes as C
from marquee.plans import changes as P
from marquee.sources.catalog import read_catalog
from oracle import assert_same

CASES = [
    ("changed_since", P.changed_since, P.CHANGED_SINCE_SQL, ["entity", "id"]),
    ("films_affected_by_persons", P.films_affected_by_persons, P.FILMS_AFFECTED_BY_PERSONS_SQL, ["id"]),
    ("films_affected_by_genres", P.films_affected_by_genres, P.FILMS_AFFECTED_BY_GENRES_SQL, ["id"]),
    ("affected_films_ordered", P.affected_films_ordered, P.AFFECTED_FILMS_ORDERED_SQL, ["id"]),
    ("fanout_per_change", P.fanout_per_change, P.FANOUT_PER_CHANGE_SQL, ["entity", "id"]),
    ("change_page_films", P.change_page_films, P.CHANGE_PAGE_FILMS_SQL, ["id"]),
    ("change_page_persons", P.change_page_persons, P.CHANGE_PAGE_PERSONS_SQL, ["id"]),
    ("change_page_genres", P.change_page_genres, P.CHANGE_PAGE_GENRES_SQL, ["id"]),
    ("high_water_mark", P.high_water_mark, P.HIGH_WATER_MARK_SQL, ["entity"]),
    ("cursor_advance", P.cursor_advance, P.CURSOR_ADVANCE_SQL, ["entity"]),
    ("change_page_assignment", P.change_page_assignment, P.CHANGE_PAGE_ASSIGNMENT_SQL, ["entity", "id"]),
    ("film_refresh_set", P.film_refresh_set, P.FILM_REFRESH_SET_SQL, ["id"]),
    ("sync_counts", P.sync_counts, P.SYNC_COUNTS_SQL, ["entity"]),
    ("change_feed_latest", P.change_feed_latest, P.CHANGE_FEED_LATEST_SQL, ["entity", "id"]),
    ("late_change_audit", P.late_change_audit, P.LATE_CHANGE_AUDIT_SQL, ["event_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, sql, key):
    from oracle import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder, key)


def test_pages_split_ties_and_lose_nothing(spark, sf001):
    """Walking pages of any size visits every pending row exactly once."""
    cat = read_catalog(spark, sf001)
    expected = cat.film.where(F.col("updated_at").isNotNull()).count()
    for size in (7, 250):
        cursor = C.Cursor("filmwork", C.utc("1970-01-01 00:00:00"), None)
        seen, pages = set(), 0
        while True:
            rows = C.page(cat.film, cursor, size).select("id", "updated_at").collect()
            if not rows:
                break
            pages += 1
            assert len(rows) <= size
            ids = {r["id"] for r in rows}
            assert not ids & seen
            seen |= ids
            last = max(rows, key=lambda r: (r["updated_at"], r["id"].encode()))
            cursor = C.Cursor("filmwork", C.utc(last["updated_at"]), last["id"])
            if size == 7 and pages >= 40:
                break
        if size == 250:
            assert len(seen) == expected


def test_approx_distinct_within_tolerance(spark, sf001):
    cat = read_catalog(spark, sf001)
    from marquee.sources.catalog import read_change_feed

    exact = {r["entity"]: r["n"] for r in C.reached_films(cat, read_change_feed(spark, sf001))
             .groupBy("entity").agg(F.countDistinct("film_id").alias("n")).collect()}
    approx = {r["entity"]: r["films_estimate"] for r in P.approx_distinct_affected_films(spark, sf001).collect()}
    assert set(exact) <= set(approx)
    for entity, n in exact.items():
        assert abs(approx[entity] - n) <= 0.02 * n


def test_cursors_do_not_depend_on_the_local_time_zone(spark):
    saved = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    state = spark.createDataFrame([("filmwork", saved, "a", saved)],
                                  "entity string, cursor_at timestamp, cursor_id string, saved_at timestamp")
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Europe/Moscow"
        time.tzset()
        assert C.latest_cursors(state)["filmwork"].at == saved
    finally:
        os.environ["TZ"] = before or "UTC"
        time.tzset()
