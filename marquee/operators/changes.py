"""Change detection: cursors, pages of changed rows and the films they reach.

A cursor is ``(cursor_at, cursor_id)``: the ``(updated_at, id)`` of the last
row synced. Rows after it, in ``(updated_at, id)`` order, are pending; a page
is the oldest ``n`` of them. The cursor rows themselves (one per entity) are
the only values brought to the driver, so the paging filters become literals
that reach the Parquet or JDBC scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import after_cursor, from_micros, in_range, packed_id, utc
from marquee.operators.links import credits, existing, likely_with_keys, links_of
from marquee.operators.ordering import sequence_number
from marquee.schemas import ENTITIES
from marquee.sources.catalog import Catalog

DEFAULT_START = "1970-01-01 00:00:00"


@dataclass(frozen=True)
class Cursor:
    """Read position of one entity: rows after ``(at, id)`` are pending."""

    entity: str
    at: datetime
    id: str | None = None


def entity_table(cat: Catalog, entity: str) -> DataFrame:
    return {"filmwork": cat.film, "person": cat.person, "genre": cat.genre}[entity]


def latest_cursors(sync_state: DataFrame, start_from=DEFAULT_START) -> dict[str, Cursor]:
    """The current cursor of each entity: its sync_state row with the latest
    saved_at, else ``(start_from, NULL)``.

    Ties on saved_at are broken by the later cursor. At most one row per
    entity reaches the driver.
    """
    order = F.struct("saved_at", "cursor_at", "cursor_id")
    latest = (sync_state.where(F.col("entity").isin(*ENTITIES))
              .groupBy("entity")
              .agg(F.max_by(F.struct(F.unix_micros("cursor_at").alias("at"), "cursor_id"), order).alias("c")))
    found = {r["entity"]: Cursor(r["entity"], from_micros(r["c"]["at"]), r["c"]["cursor_id"])
             for r in latest.collect()}
    return {e: found.get(e, Cursor(e, utc(start_from), None)) for e in ENTITIES}


def pending(table: DataFrame, cursor: Cursor) -> DataFrame:
    """Rows of an entity table after its cursor."""
    return table.where(after_cursor(cursor.at, cursor.id))


def page(table: DataFrame, cursor: Cursor, page_size: int | None) -> DataFrame:
    """The ``page_size`` oldest rows after the cursor (all of them when None).

    Planned as a per-partition top-n merged once, so only ``page_size`` rows
    per partition move.
    """
    rows = pending(table, cursor)
    if page_size is None:
        return rows
    return rows.orderBy(F.col("updated_at").asc(), F.col("id").asc()).limit(page_size)


def with_page_rank(page_df: DataFrame) -> DataFrame:
    """Add ``page_rank``, 1 for the oldest row of a (bounded) page."""
    w = Window.orderBy(F.col("updated_at").asc(), F.col("id").asc())
    return page_df.withColumn("page_rank", F.row_number().over(w))


def page_ids(cat: Catalog, cursors: dict[str, Cursor], page_size: int | None) -> dict[str, DataFrame]:
    """``(id, updated_at)`` of each entity's page."""
    return {e: page(entity_table(cat, e), cursors[e], page_size).select("id", "updated_at")
            for e in ENTITIES}


def union_pages(pages: dict[str, DataFrame]) -> DataFrame:
    """The pages of all entities as one ``(entity, id, updated_at)`` table."""
    parts = [p.select(F.lit(e).alias("entity"), "id", "updated_at") for e, p in pages.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def numbered_pages(cat: Catalog, cursors: dict[str, Cursor], page_size: int | None, scratch=None) -> DataFrame:
    """``(entity, id, updated_at, page)``: every pending row with the number, from 1, of the page that carries it.

    Ranks come from a range-partitioned sequence, not a single-task window.
    """
    rows = union_pages(page_ids(cat, cursors, None))
    if page_size is None:
        return rows.withColumn("page", F.lit(1).cast("bigint"))
    ranked = sequence_number(rows, ["entity"], [F.col("updated_at"), F.col("id")], "rank", scratch=scratch)
    return ranked.select("entity", "id", "updated_at", F.ceil(F.col("rank") / F.lit(page_size)).cast("bigint").alias("page"))


def page_last_rows(pages: dict[str, DataFrame]) -> DataFrame:
    """``(entity, cursor_at, cursor_id)``: the last row of every non-empty page."""
    parts = [
        p.agg(F.max(F.struct("updated_at", "id")).alias("last"))
        .where(F.col("last").isNotNull())
        .select(F.lit(e).alias("entity"), F.col("last.updated_at").alias("cursor_at"),
                F.col("last.id").alias("cursor_id"))
        for e, p in pages.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def changed_since(cat: Catalog, lo, hi=None) -> DataFrame:
    """``(entity, id, updated_at)`` of every catalogue row changed in ``(lo, hi]``."""
    parts = [entity_table(cat, e).where(in_range("updated_at", lo, hi))
             .select(F.lit(e).alias("entity"), "id", "updated_at") for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def films_of_persons(cat: Catalog, person_ids: DataFrame) -> DataFrame:
    """Distinct ids of existing films crediting any of the persons (any kind)."""
    linked = links_of(cat, "credits", "person_id", person_ids)
    return existing(linked.select(F.col("filmwork_id").alias("id")).distinct(), "id", cat.film)


def films_of_genres(cat: Catalog, genre_ids: DataFrame) -> DataFrame:
    """Distinct ids of existing films tagged with any of the genres."""
    linked = links_of(cat, "film_genres", "genre_id", genre_ids)
    return existing(linked.select(F.col("filmwork_id").alias("id")).distinct(), "id", cat.film)


def changed_ids(table: DataFrame, lo, hi=None) -> DataFrame:
    return table.where(in_range("updated_at", lo, hi)).select("id")


def refresh_set(cat: Catalog, pages: dict[str, DataFrame]) -> DataFrame:
    """``(id, via)``: films a cycle rewrites and the entities reaching each.

    via is the sorted list of filmwork (on the film page), person (credits a
    person on the person page) and genre (tagged with a genre on the genre
    page); only existing films count.
    """
    reached = (
        existing(pages["filmwork"].select("id"), "id", cat.film).select("id", F.lit("filmwork").alias("via"))
        .unionByName(films_of_persons(cat, pages["person"].select("id")).select("id", F.lit("person").alias("via")))
        .unionByName(films_of_genres(cat, pages["genre"].select("id")).select("id", F.lit("genre").alias("via")))
    )
    return reached.groupBy("id").agg(F.sort_array(F.collect_set("via")).alias("via"))


def fanout(cat: Catalog, lo, hi=None) -> DataFrame:
    """``(entity, id, films)``: distinct existing films per changed person or genre.

    Links are shuffled by film, which spreads those of a person on very many
    films, and are counted in each task before they meet the changed rows.
    Most links of unchanged rows are dropped before that.
    """
    persons, genres = changed_ids(cat.person, lo, hi), changed_ids(cat.genre, lo, hi)

    def film_links(links: DataFrame, key: str, ids: DataFrame) -> DataFrame:
        likely = likely_with_keys(links, ids.withColumnRenamed("id", key))
        packed = likely.select(packed_id(key).alias("ref"), packed_id("filmwork_id").alias("film"))
        return existing(packed, "film", cat.film.select(packed_id("id").alias("id"))).distinct()

    def count(ids: DataFrame, links: DataFrame, entity: str) -> DataFrame:
        n = links.groupBy("ref").agg(F.count(F.lit(1)).alias("films"))
        return (ids.join(n, packed_id(ids["id"]) == n["ref"], "left")
                .select(F.lit(entity).alias("entity"), ids["id"], F.coalesce("films", F.lit(0)).cast("bigint").alias("films")))

    return count(persons, film_links(credits(cat), "person_id", persons), "person").unionByName(
        count(genres, film_links(cat.film_genres, "genre_id", genres), "genre"))


def dedup_feed(feed: DataFrame) -> DataFrame:
    """The change feed with repeated deliveries (same event_id) counted once."""
    return feed.dropDuplicates(["event_id"])


def reached_films(cat: Catalog, feed: DataFrame) -> DataFrame:
    """``(entity, film_id)``: films reached by feed rows naming existing rows.

    A named film reaches itself, a named person every film crediting them,
    a named genre every film tagged with it; only existing films count.
    Repeats are not removed.
    """
    def named(entity: str) -> DataFrame:
        rows = feed.where(F.col("entity") == entity).select("id").distinct()
        return existing(rows, "id", entity_table(cat, entity))

    film_rows = named("filmwork").select(F.lit("filmwork").alias("entity"), F.col("id").alias("film_id"))
    person_rows = (existing(credits(cat), "person_id", named("person"))
                   .select(F.lit("person").alias("entity"), F.col("filmwork_id").alias("film_id")))
    genre_rows = (existing(cat.film_genres, "genre_id", named("genre"))
                  .select(F.lit("genre").alias("entity"), F.col("filmwork_id").alias("film_id")))
    out = film_rows.unionByName(person_rows).unionByName(genre_rows)
    return existing(out, "film_id", cat.film)
