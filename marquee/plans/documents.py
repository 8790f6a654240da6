"""Document jobs: search documents, their wide inputs, lists and links.

Each job takes a session and the folder of a catalogue snapshot and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the catalogue tables (as views under their table names); tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import full_name as full_name_col
from marquee.functions.columns import json_document
from marquee.operators import documents as D
from marquee.operators import links as L
from marquee.schemas import DOCUMENT_SCHEMAS, FILM_DOCUMENT
from marquee.sources.catalog import read_catalog, read_change_feed


def film_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One nested search document per film (genres and credited persons embedded)."""
    return D.film_documents(read_catalog(spark, catalog_dir))


def person_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One search document per person: full name, roles, film ids, birth date."""
    return D.person_documents(read_catalog(spark, catalog_dir))


def genre_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One search document per genre: id, title as name, description."""
    return D.genre_documents(read_catalog(spark, catalog_dir))


def film_wide(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Film documents plus updated_at: the input of paging and rebuilds."""
    return D.film_wide(read_catalog(spark, catalog_dir)).select(*D.FILM_WIDE_COLUMNS)


def person_wide(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One row per person with name, birth date, updated_at, roles and film ids per kind."""
    return D.person_wide(read_catalog(spark, catalog_dir)).select(*D.PERSON_WIDE_COLUMNS)


def credits_per_film(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every film with its actors, writers and directors as sorted ``{id, name}`` lists."""
    wide = D.film_wide(read_catalog(spark, catalog_dir), lists=("actors", "writers", "directors"))
    return wide.select("id", "actors", "writers", "directors")


def genres_per_film(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every film with its genres as a sorted ``{id, name}`` list."""
    return D.film_wide(read_catalog(spark, catalog_dir), lists=("genres",)).select("id", "genres")


def roles_per_person(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every person with the sorted titles of their recorded roles."""
    return D.person_wide(read_catalog(spark, catalog_dir), lists=("roles",)).select("id", "roles")


def films_per_person(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every person with the film ids of their credits, per credit kind."""
    films = tuple(D.PERSON_LISTS.values())
    return D.person_wide(read_catalog(spark, catalog_dir), lists=films).select("id", *films)


def person_film_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every person with the distinct ids of all films they are credited on."""
    return D.person_wide(read_catalog(spark, catalog_dir), lists=("film_ids",)).select("id", "film_ids")


def full_name(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The display name of every person: first name, one space, last name."""
    person = read_catalog(spark, catalog_dir).person
    return person.select("id", full_name_col("first_name", "last_name").alias("full_name"))


def film_person_links(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every credit of every existing film, resolved to the person's name."""
    return L.film_person_links(read_catalog(spark, catalog_dir))


def film_genre_links(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every film-genre link of an existing film, resolved to the genre title."""
    return L.film_genre_links(read_catalog(spark, catalog_dir))


def person_role_links(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every person-role link of an existing person, resolved to the role title."""
    return L.person_role_links(read_catalog(spark, catalog_dir))


def person_film_links(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every credit of an existing person, with its kind; films are not consulted."""
    return L.person_film_links(read_catalog(spark, catalog_dir))


def films_by_ids(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Film documents for the film ids named by the change feed.

    The ids prune the link tables before aggregation, so only the named
    films' links are shuffled.
    """
    feed = read_change_feed(spark, catalog_dir)
    ids = feed.where(F.col("entity") == "filmwork").select("id").distinct()
    return D.film_documents(read_catalog(spark, catalog_dir), film_ids=ids)


def documents_as_json(docs: DataFrame, index_name: str) -> DataFrame:
    """``(index_name, id, document)`` with each document as one JSON object."""
    columns = DOCUMENT_SCHEMAS[index_name].fieldNames()
    return docs.select(F.lit(index_name).alias("index_name"), "id",
                       json_document(columns).alias("document"))


def document_json(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every film document as one compact UTF-8 JSON text, NULL fields kept."""
    docs = D.film_documents(read_catalog(spark, catalog_dir))
    return docs.select("id", json_document(FILM_DOCUMENT.fieldNames()).alias("json"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the catalogue tables.

CREDITS_CTE = """credits AS (
    SELECT filmwork_id, person_id, 'actor' AS kind FROM movies_filmwork_actors
    UNION ALL SELECT filmwork_id, person_id, 'writer' FROM movies_filmwork_writers
    UNION ALL SELECT filmwork_id, person_id, 'director' FROM movies_filmwork_directors
)"""

FILM_LISTS_CTE = CREDITS_CTE + """,
film_links AS (
    SELECT c.filmwork_id, c.kind, c.person_id AS id, p.first_name || ' ' || p.last_name AS name
    FROM credits c JOIN movies_person p ON p.id = c.person_id
    UNION ALL
    SELECT fg.filmwork_id, 'genre', fg.genre_id, g.title
    FROM movies_filmwork_genres fg JOIN movies_genre g ON g.id = fg.genre_id
),
film_lists AS (
    SELECT filmwork_id,
        list_sort(list({'id': id, 'name': name}) FILTER (WHERE kind = 'genre')) AS genres,
        list_sort(list({'id': id, 'name': name}) FILTER (WHERE kind = 'actor')) AS actors,
        list_sort(list({'id': id, 'name': name}) FILTER (WHERE kind = 'writer')) AS writers,
        list_sort(list({'id': id, 'name': name}) FILTER (WHERE kind = 'director')) AS directors
    FROM film_links GROUP BY filmwork_id
),
film_wide AS (
    SELECT f.id, f.title, f.description, f.type, f.rating,
        coalesce(l.genres, []) AS genres, coalesce(l.actors, []) AS actors,
        coalesce(l.writers, []) AS writers, coalesce(l.directors, []) AS directors,
        f.updated_at
    FROM movies_filmwork f LEFT JOIN film_lists l ON l.filmwork_id = f.id
),
film_documents AS (
    SELECT id, title, description, type, rating, genres, actors, writers, directors,
        list_filter(list_transform(genres, lambda x: x.name), lambda n: n IS NOT NULL) AS genres_names,
        list_filter(list_transform(actors, lambda x: x.name), lambda n: n IS NOT NULL) AS actors_names,
        list_filter(list_transform(writers, lambda x: x.name), lambda n: n IS NOT NULL) AS writers_names,
        list_filter(list_transform(directors, lambda x: x.name), lambda n: n IS NOT NULL) AS directors_names,
        updated_at
    FROM film_wide
)"""

FILM_DOCUMENTS_SQL = "WITH " + FILM_LISTS_CTE + """
SELECT id, title, description, type, rating, genres, actors, writers, directors,
    genres_names, actors_names, writers_names, directors_names
FROM film_documents"""

FILM_WIDE_SQL = "WITH " + FILM_LISTS_CTE + """
SELECT id, title, description, type, rating, genres, actors, writers, directors,
    genres_names, actors_names, writers_names, directors_names, updated_at
FROM film_documents"""

CREDITS_PER_FILM_SQL = "WITH " + FILM_LISTS_CTE + """
SELECT id, actors, writers, directors FROM film_wide"""

GENRES_PER_FILM_SQL = "WITH " + FILM_LISTS_CTE + """
SELECT id, genres FROM film_wide"""

PERSON_BODY = """person_lists AS (
    SELECT person_id,
        list_sort(list(title)) AS roles
    FROM movies_person_roles pr JOIN movies_role r ON r.id = pr.role_id
    GROUP BY person_id
),
person_credits AS (
    SELECT person_id,
        list_sort(list(filmwork_id) FILTER (WHERE kind = 'actor')) AS films_as_actor,
        list_sort(list(filmwork_id) FILTER (WHERE kind = 'writer')) AS films_as_writer,
        list_sort(list(filmwork_id) FILTER (WHERE kind = 'director')) AS films_as_director
    FROM credits GROUP BY person_id
),
person_wide AS (
    SELECT p.id, p.first_name || ' ' || p.last_name AS full_name, p.birth_day, p.updated_at,
        coalesce(r.roles, []) AS roles,
        coalesce(c.films_as_actor, []) AS films_as_actor,
        coalesce(c.films_as_writer, []) AS films_as_writer,
        coalesce(c.films_as_director, []) AS films_as_director
    FROM movies_person p
    LEFT JOIN person_lists r ON r.person_id = p.id
    LEFT JOIN person_credits c ON c.person_id = p.id
)"""

PERSON_LISTS_CTE = CREDITS_CTE + ",\n" + PERSON_BODY

PERSON_WIDE_SQL = "WITH " + PERSON_LISTS_CTE + """
SELECT id, full_name, birth_day, updated_at, roles, films_as_actor, films_as_writer,
    films_as_director
FROM person_wide"""

PERSON_DOCUMENTS_SQL = "WITH " + PERSON_LISTS_CTE + """
SELECT id, full_name, roles,
    list_sort(list_distinct(list_concat(films_as_actor, films_as_writer, films_as_director))) AS film_ids,
    strftime(birth_day, '%Y-%m-%d') AS birth_day
FROM person_wide"""

ROLES_PER_PERSON_SQL = "WITH " + PERSON_LISTS_CTE + """
SELECT id, roles FROM person_wide"""

FILMS_PER_PERSON_SQL = "WITH " + PERSON_LISTS_CTE + """
SELECT id, films_as_actor, films_as_writer, films_as_director FROM person_wide"""

PERSON_FILM_IDS_SQL = "WITH " + PERSON_LISTS_CTE + """
SELECT id,
    list_sort(list_distinct(list_concat(films_as_actor, films_as_writer, films_as_director))) AS film_ids
FROM person_wide"""

GENRE_DOCUMENTS_SQL = "SELECT id, title AS name, description FROM movies_genre"

FULL_NAME_SQL = "SELECT id, first_name || ' ' || last_name AS full_name FROM movies_person"

FILM_PERSON_LINKS_SQL = "WITH " + CREDITS_CTE + """
SELECT c.filmwork_id, c.kind, c.person_id, p.first_name || ' ' || p.last_name AS person_name
FROM credits c
JOIN movies_filmwork f ON f.id = c.filmwork_id
LEFT JOIN movies_person p ON p.id = c.person_id"""

FILM_GENRE_LINKS_SQL = """
SELECT fg.filmwork_id, fg.genre_id, g.title AS genre_name
FROM movies_filmwork_genres fg
JOIN movies_filmwork f ON f.id = fg.filmwork_id
LEFT JOIN movies_genre g ON g.id = fg.genre_id"""

PERSON_ROLE_LINKS_SQL = """
SELECT pr.person_id, pr.role_id, r.title AS role_title
FROM movies_person_roles pr
JOIN movies_person p ON p.id = pr.person_id
LEFT JOIN movies_role r ON r.id = pr.role_id"""

PERSON_FILM_LINKS_SQL = "WITH " + CREDITS_CTE + """
SELECT c.person_id, c.kind, c.filmwork_id
FROM credits c JOIN movies_person p ON p.id = c.person_id"""

FILMS_BY_IDS_SQL = "WITH " + FILM_LISTS_CTE + """
SELECT id, title, description, type, rating, genres, actors, writers, directors,
    genres_names, actors_names, writers_names, directors_names
FROM film_documents
WHERE id IN (SELECT id FROM change_feed WHERE entity = 'filmwork')"""

DOCS_CTE = FILM_LISTS_CTE + ",\n" + PERSON_BODY + """,
person_documents AS (
    SELECT id, full_name, roles,
        list_sort(list_distinct(list_concat(films_as_actor, films_as_writer, films_as_director))) AS film_ids,
        strftime(birth_day, '%Y-%m-%d') AS birth_day
    FROM person_wide
),
routed AS (
    SELECT 'filmwork' AS index_name, id, to_json({'id': id, 'title': title, 'description': description,
        'type': type, 'rating': rating, 'genres': genres, 'actors': actors, 'writers': writers,
        'directors': directors, 'genres_names': genres_names, 'actors_names': actors_names,
        'writers_names': writers_names, 'directors_names': directors_names}) AS document
    FROM film_documents
    UNION ALL
    SELECT 'person', id, to_json({'id': id, 'full_name': full_name, 'roles': roles, 'film_ids': film_ids,
        'birth_day': birth_day}) FROM person_documents
    UNION ALL
    SELECT 'genre', id, to_json({'id': id, 'name': title, 'description': description}) FROM movies_genre
)"""

ROUTE_DOCUMENTS_SQL = "WITH " + DOCS_CTE + "\nSELECT index_name, id, document FROM routed"

DOCUMENT_JSON_SQL = "WITH " + DOCS_CTE + """
SELECT id, document AS json FROM routed WHERE index_name = 'filmwork'"""
