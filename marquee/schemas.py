"""Declared schemas of the catalogue, its side tables and the search documents.

Every source table is read with one of these schemas rather than an inferred
one, so a column that changes type upstream fails the read instead of
silently flowing into documents. Ids are text everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
TS = T.TimestampType()

# An embedded reference inside a document: {"id": ..., "name": ...}.
REF = T.StructType([T.StructField("id", STRING), T.StructField("name", STRING)])
REFS = T.ArrayType(REF)
STRINGS = T.ArrayType(STRING)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Catalogue tables, keyed by their table (and file) name.
CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "movies_filmwork": _struct(
        ("id", STRING),
        ("title", STRING),
        ("description", STRING),
        ("creation_date", T.DateType()),
        ("rating", T.DoubleType()),
        ("type", STRING),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "movies_person": _struct(
        ("id", STRING),
        ("first_name", STRING),
        ("last_name", STRING),
        ("birth_day", T.DateType()),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "movies_genre": _struct(
        ("id", STRING),
        ("title", STRING),
        ("description", STRING),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "movies_role": _struct(("id", STRING), ("title", STRING)),
    "movies_person_roles": _struct(("person_id", STRING), ("role_id", STRING)),
    "movies_filmwork_genres": _struct(("filmwork_id", STRING), ("genre_id", STRING)),
    "movies_filmwork_actors": _struct(("filmwork_id", STRING), ("person_id", STRING)),
    "movies_filmwork_writers": _struct(("filmwork_id", STRING), ("person_id", STRING)),
    "movies_filmwork_directors": _struct(("filmwork_id", STRING), ("person_id", STRING)),
}

# Tables written around the catalogue by the sync job and the search index.
CHANGE_FEED_SCHEMA = _struct(
    ("event_id", T.LongType()),
    ("entity", STRING),
    ("id", STRING),
    ("updated_at", TS),
    ("committed_at", TS),
)
BULK_RESPONSES_SCHEMA = _struct(
    ("batch_id", T.LongType()),
    ("index_name", STRING),
    ("sent_at", TS),
    ("body", STRING),
)
SYNC_STATE_SCHEMA = _struct(
    ("entity", STRING),
    ("cursor_at", TS),
    ("cursor_id", STRING),
    ("saved_at", TS),
)

# Entity tables with an updated_at column, by the entity (and index) name.
ENTITY_TABLES: dict[str, str] = {
    "filmwork": "movies_filmwork",
    "person": "movies_person",
    "genre": "movies_genre",
}
ENTITIES = ("filmwork", "person", "genre")

# Credit tables by the credit kind they hold.
CREDIT_TABLES: dict[str, str] = {
    "actor": "movies_filmwork_actors",
    "writer": "movies_filmwork_writers",
    "director": "movies_filmwork_directors",
}
CREDIT_KINDS = ("actor", "writer", "director")

# Link tables and the tables their two columns refer to.
LINK_TABLES: dict[str, tuple[tuple[str, str], tuple[str, str]]] = {
    "movies_person_roles": (("person_id", "movies_person"), ("role_id", "movies_role")),
    "movies_filmwork_genres": (("filmwork_id", "movies_filmwork"), ("genre_id", "movies_genre")),
    "movies_filmwork_actors": (("filmwork_id", "movies_filmwork"), ("person_id", "movies_person")),
    "movies_filmwork_writers": (("filmwork_id", "movies_filmwork"), ("person_id", "movies_person")),
    "movies_filmwork_directors": (("filmwork_id", "movies_filmwork"), ("person_id", "movies_person")),
}

# Search documents, in field order.
FILM_DOCUMENT = _struct(
    ("id", STRING),
    ("title", STRING),
    ("description", STRING),
    ("type", STRING),
    ("rating", T.DoubleType()),
    ("genres", REFS),
    ("actors", REFS),
    ("writers", REFS),
    ("directors", REFS),
    ("genres_names", STRINGS),
    ("actors_names", STRINGS),
    ("writers_names", STRINGS),
    ("directors_names", STRINGS),
)
PERSON_DOCUMENT = _struct(
    ("id", STRING),
    ("full_name", STRING),
    ("roles", STRINGS),
    ("film_ids", STRINGS),
    ("birth_day", STRING),
)
GENRE_DOCUMENT = _struct(("id", STRING), ("name", STRING), ("description", STRING))

DOCUMENT_SCHEMAS = {
    "filmwork": FILM_DOCUMENT,
    "person": PERSON_DOCUMENT,
    "genre": GENRE_DOCUMENT,
}

# Strict index mappings: the declared field types of each index. "nested"
# fields hold lists of objects with their own strict properties. These are
# the search index's type names, kept as declared.
_REF_MAPPING = {"id": "keyword", "name": "text"}
INDEX_MAPPINGS: dict[str, dict[str, object]] = {
    "filmwork": {
        "id": "keyword",
        "rating": "float",
        "type": "text",
        "title": "text",
        "description": "text",
        "genres": _REF_MAPPING,
        "actors": _REF_MAPPING,
        "writers": _REF_MAPPING,
        "directors": _REF_MAPPING,
        "genres_names": "text",
        "actors_names": "text",
        "writers_names": "text",
        "directors_names": "text",
    },
    "person": {
        "id": "keyword",
        "full_name": "text",
        "roles": "text",
        "film_ids": "keyword",
        "birth_day": "text",
    },
    "genre": {"id": "keyword", "name": "text", "description": "text"},
}

# How each document field is analyzed for search: "ru_en" is the
# English-Russian analysis chain, "standard" only tokenizes and lower-cases,
# "keyword" indexes the exact value. Nested fields name their sub-fields.
FIELD_ANALYSIS: dict[str, dict[str, str]] = {
    "filmwork": {
        "id": "keyword",
        "rating": "number",
        "type": "standard",
        "title": "ru_en",
        "title.raw": "keyword",
        "description": "ru_en",
        "genres.id": "keyword",
        "genres.name": "ru_en",
        "actors.id": "keyword",
        "actors.name": "ru_en",
        "writers.id": "keyword",
        "writers.name": "ru_en",
        "directors.id": "keyword",
        "directors.name": "ru_en",
        "genres_names": "ru_en",
        "actors_names": "ru_en",
        "writers_names": "ru_en",
        "directors_names": "ru_en",
    },
    "person": {
        "id": "keyword",
        "full_name": "ru_en",
        "roles": "ru_en",
        "film_ids": "keyword",
        "birth_day": "standard",
    },
    "genre": {"id": "keyword", "name": "ru_en", "description": "ru_en"},
}
