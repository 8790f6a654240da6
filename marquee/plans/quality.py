"""Catalogue quality jobs: broken links, repeated links, orphans, counts and ingest checks.

The catalogue is exported as is, so link tables may name rows that do not
exist and may repeat pairs. These jobs measure that, and
`catalog_ingest_validation` quarantines such rows and publishes a clean
snapshot. Every check is an anti-join or a grouped count: no row reaches
the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import full_name
from marquee.operators.links import broadcast_if_small, credits, existing
from marquee.schemas import CATALOG_SCHEMAS, ENTITY_TABLES, LINK_TABLES
from marquee.session import TABLE_OPTIONS, ScratchTables, job_folder
from marquee.sources.catalog import Catalog, read_catalog

TOP_PERSONS = 100
ENTITY_ID_TABLES = ("movies_filmwork", "movies_person", "movies_genre", "movies_role")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _missing(df: DataFrame, column: str, cat: Catalog, ref_table: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` matches no id of ``ref_table`` (exact match)."""
    ids = cat.table(ref_table).select(F.col("id").alias("__ref"))
    return df.join(ids, df[column] == ids["__ref"], "left_anti")


def dangling_links(cat: Catalog) -> DataFrame:
    """One row per link table and referencing column with its dangling rows and ids."""
    parts = []
    for table, refs in LINK_TABLES.items():
        for column, ref_table in refs:
            missing = _missing(cat.table(table).select(column), column, cat, ref_table)
            parts.append(missing.agg(
                F.count(F.lit(1)).alias("dangling_rows"),
                F.countDistinct(column).alias("dangling_ids"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     "dangling_rows", "dangling_ids"))
    return _union(parts)


def dangling_link_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Link rows whose referenced film, person, genre or role does not exist."""
    return dangling_links(read_catalog(spark, catalog_dir))


def duplicate_links(cat: Catalog) -> DataFrame:
    """``(table_name, left_id, right_id, copies)`` for every pair seen more than once."""
    parts = []
    for table, ((left, _), (right, _)) in LINK_TABLES.items():
        counted = cat.table(table).groupBy(left, right).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(counted.where(F.col("copies") > 1).select(
            F.lit(table).alias("table_name"), F.col(left).alias("left_id"),
            F.col(right).alias("right_id"), "copies"))
    return _union(parts)


def duplicate_link_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Link rows that occur more than once in their link table."""
    return duplicate_links(read_catalog(spark, catalog_dir))


def orphan_entities(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Persons credited on nothing, genres on no film, films with neither genre nor credit."""
    cat = read_catalog(spark, catalog_dir)
    creds = credits(cat)
    persons = cat.person.join(creds.select(F.col("person_id").alias("id")), "id", "left_anti")
    genres = cat.genre.join(cat.film_genres.select(F.col("genre_id").alias("id")), "id", "left_anti")
    film_links = (cat.film_genres.select(F.col("filmwork_id").alias("id"))
                  .unionByName(creds.select(F.col("filmwork_id").alias("id"))))
    films = cat.film.join(film_links, "id", "left_anti")
    return _union([persons.select(F.lit("person").alias("entity"), "id"),
                   genres.select(F.lit("genre").alias("entity"), "id"),
                   films.select(F.lit("filmwork").alias("entity"), "id")])


def genre_film_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The number of distinct existing films in every genre (zero when none)."""
    cat = read_catalog(spark, catalog_dir)
    links = existing(cat.film_genres, "filmwork_id", cat.film).select("genre_id", "filmwork_id").distinct()
    counts = links.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"))
    return (cat.genre.join(counts, cat.genre["id"] == counts["genre_id"], "left")
            .select("id", "title", F.coalesce("films", F.lit(0)).cast("bigint").alias("films")))


def top_credited_persons(spark: SparkSession, catalog_dir: str, top: int = TOP_PERSONS) -> DataFrame:
    """The persons credited on the most distinct existing films, ranked 1..top.

    Credits are deduplicated per (person, film) before counting, so the
    placeholder person on a tenth of all credits is counted in many tasks;
    the ranking keeps only ``top`` rows per partition before one final merge.
    """
    cat = read_catalog(spark, catalog_dir)
    pairs = existing(credits(cat), "filmwork_id", cat.film).select("person_id", "filmwork_id").distinct()
    counts = pairs.groupBy("person_id").agg(F.count(F.lit(1)).alias("films"))
    persons = cat.person.join(counts, cat.person["id"] == counts["person_id"], "left").select(
        F.col("id").alias("person_id"), full_name("first_name", "last_name").alias("full_name"),
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films"))
    best = persons.orderBy(F.col("films").desc(), F.col("person_id").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("films").desc(), F.col("person_id").asc())))
    return ranked.select("rank", "person_id", "full_name", "films")


def link_pairs(cat: Catalog, table: str) -> DataFrame:
    """Every different row of a link table with its ``occurrences`` and how many rows each of its ids names.

    ``left_rows`` and ``right_rows`` are NULL for an id without a row. All rules
    on links follow from these columns. The links are shuffled once for each key.
    """
    (left, left_ref), (right, right_ref) = LINK_TABLES[table]

    def named(ref: str, key: str, rows: str) -> DataFrame:
        return cat.table(ref).groupBy(F.col("id").alias(key)).agg(F.count(F.lit(1)).alias(rows))

    counted = cat.table(table).join(named(left_ref, left, "left_rows"), left, "left").groupBy(left, right).agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("left_rows").alias("left_rows"))
    return counted.join(named(right_ref, right, "right_rows"), right, "left")


def quarantine(cat: Catalog, pairs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows breaking key or reference rules, as ``(table_name, key1, key2, reason, occurrences)``.

    ``pairs`` has the ``link_pairs`` of every link table, if they are stored already.
    """
    pairs = pairs or {table: link_pairs(cat, table) for table in LINK_TABLES}
    parts = []
    for table in ENTITY_ID_TABLES:
        counted = cat.table(table).groupBy("id").agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(counted.where(F.col("occurrences") > 1).select(
            F.lit(table).alias("table_name"), F.col("id").alias("key1"),
            F.lit(None).cast("string").alias("key2"), F.lit("duplicate_id").alias("reason"), "occurrences"))
    for table in ENTITY_TABLES.values():
        nulls = cat.table(table).where(F.col("updated_at").isNull())
        parts.append(nulls.groupBy("id").agg(F.count(F.lit(1)).alias("occurrences")).select(
            F.lit(table).alias("table_name"), F.col("id").alias("key1"),
            F.lit(None).cast("string").alias("key2"), F.lit("null_updated_at").alias("reason"), "occurrences"))
    for table, ((left, _), (right, _)) in LINK_TABLES.items():
        for reason, broken in (("duplicate_link", F.col("occurrences") > 1),
                               ("dangling_reference", F.col("left_rows").isNull() | F.col("right_rows").isNull())):
            parts.append(pairs[table].where(broken).select(
                F.lit(table).alias("table_name"), F.col(left).alias("key1"), F.col(right).alias("key2"),
                F.lit(reason).alias("reason"), "occurrences"))
    return _union(parts)


def clean_snapshot(cat: Catalog, pairs: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The catalogue without duplicate ids, with one copy of each link and no dangling link."""
    pairs = pairs or {table: link_pairs(cat, table) for table in LINK_TABLES}
    out = {}
    for table in ENTITY_ID_TABLES:
        df = cat.table(table)
        dup = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
        out[table] = df.join(broadcast_if_small(dup), "id", "left_anti").select(*CATALOG_SCHEMAS[table].fieldNames())
    # A link to a removed row would dangle, so both ids must name exactly one row.
    for table in LINK_TABLES:
        out[table] = pairs[table].where("left_rows = 1 AND right_rows = 1").select(*CATALOG_SCHEMAS[table].fieldNames())
    return out


def catalog_ingest_validation(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rows breaking key or reference rules and publish a clean snapshot.

    Writes ``quarantine/`` and one folder per clean table under the job
    folder, then returns the quarantine table as written.
    """
    cat = read_catalog(spark, catalog_dir)
    folder = job_folder(spark, "catalog_ingest_validation", out_dir)
    with ScratchTables(spark, "ingest-validation") as scratch:
        pairs = {table: scratch.materialize(link_pairs(cat, table), table) for table in LINK_TABLES}
        quarantine(cat, pairs).write.options(**TABLE_OPTIONS).mode("overwrite").parquet(os.path.join(folder, "quarantine"))
        for table, df in clean_snapshot(cat, pairs).items():
            df.write.options(**TABLE_OPTIONS).mode("overwrite").parquet(os.path.join(folder, "clean", table))
    return spark.read.parquet(os.path.join(folder, "quarantine"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _dangling_sql(table: str, column: str, ref: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS dangling_rows, "
            f"count(DISTINCT {column}) AS dangling_ids FROM {table} "
            f"WHERE {column} NOT IN (SELECT id FROM {ref} WHERE id IS NOT NULL)")


DANGLING_LINK_REPORT_SQL = "\nUNION ALL ".join(
    _dangling_sql(t, c, r) for t, refs in LINK_TABLES.items() for c, r in refs)

DUPLICATE_LINK_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {l} AS left_id, {r} AS right_id, count(*) AS copies "
    f"FROM {t} GROUP BY {l}, {r} HAVING count(*) > 1"
    for t, ((l, _), (r, _)) in LINK_TABLES.items())

ORPHAN_ENTITIES_SQL = """
SELECT 'person' AS entity, id FROM movies_person WHERE id NOT IN (
    SELECT person_id FROM movies_filmwork_actors UNION SELECT person_id FROM movies_filmwork_writers
    UNION SELECT person_id FROM movies_filmwork_directors)
UNION ALL
SELECT 'genre', id FROM movies_genre WHERE id NOT IN (SELECT genre_id FROM movies_filmwork_genres)
UNION ALL
SELECT 'filmwork', id FROM movies_filmwork WHERE id NOT IN (
    SELECT filmwork_id FROM movies_filmwork_genres UNION SELECT filmwork_id FROM movies_filmwork_actors
    UNION SELECT filmwork_id FROM movies_filmwork_writers
    UNION SELECT filmwork_id FROM movies_filmwork_directors)"""

GENRE_FILM_COUNTS_SQL = """
SELECT g.id, g.title, count(DISTINCT f.id) AS films
FROM movies_genre g
LEFT JOIN movies_filmwork_genres fg ON fg.genre_id = g.id
LEFT JOIN movies_filmwork f ON f.id = fg.filmwork_id
GROUP BY g.id, g.title"""

TOP_CREDITED_PERSONS_SQL = f"""
WITH c AS (
    SELECT person_id, filmwork_id FROM movies_filmwork_actors
    UNION ALL SELECT person_id, filmwork_id FROM movies_filmwork_writers
    UNION ALL SELECT person_id, filmwork_id FROM movies_filmwork_directors),
n AS (
    SELECT p.id, p.first_name || ' ' || p.last_name AS full_name, count(DISTINCT f.id) AS films
    FROM movies_person p
    LEFT JOIN c ON c.person_id = p.id
    LEFT JOIN movies_filmwork f ON f.id = c.filmwork_id
    GROUP BY p.id, p.first_name, p.last_name)
SELECT CAST(row_number() OVER (ORDER BY films DESC, id) AS INTEGER) AS rank, id AS person_id,
    full_name, films
FROM n ORDER BY films DESC, id LIMIT {TOP_PERSONS}"""


def _quarantine_sql() -> str:
    parts = []
    for t in ENTITY_ID_TABLES:
        parts.append(f"SELECT '{t}' AS table_name, id AS key1, NULL::VARCHAR AS key2, 'duplicate_id' AS reason, "
                     f"count(*) AS occurrences FROM {t} GROUP BY id HAVING count(*) > 1")
    for t in ENTITY_TABLES.values():
        parts.append(f"SELECT '{t}', id, NULL::VARCHAR, 'null_updated_at', count(*) FROM {t} "
                     f"WHERE updated_at IS NULL GROUP BY id")
    for t, ((l, lr), (r, rr)) in LINK_TABLES.items():
        parts.append(f"SELECT '{t}', {l}, {r}, 'duplicate_link', count(*) FROM {t} "
                     f"GROUP BY {l}, {r} HAVING count(*) > 1")
        parts.append(f"SELECT '{t}', {l}, {r}, 'dangling_reference', count(*) FROM {t} "
                     f"WHERE {l} NOT IN (SELECT id FROM {lr} WHERE id IS NOT NULL) "
                     f"OR {r} NOT IN (SELECT id FROM {rr} WHERE id IS NOT NULL) GROUP BY {l}, {r}")
    return "\nUNION ALL ".join(parts)


CATALOG_INGEST_VALIDATION_SQL = _quarantine_sql()
