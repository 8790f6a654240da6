"""Nested search documents built from the catalogue.

Each document type is one aggregation and one join:

* all link rows of a kind of parent (films or persons) are unioned into one
  long table of ``(parent, kind, element)``;
* a single ``groupBy(parent)`` turns it into one sorted list per kind
  (partial aggregation runs before the shuffle);
* the parent table is left-joined to the lists, with missing lists
  becoming empty lists.

Links are aggregated before the join, so no parent row is multiplied by its
links, and an optional id set prunes the links before they are shuffled, so
an incremental rebuild only touches the rows it needs. Ids are shuffled as
bytes, since links are little else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import (
    empty_refs,
    empty_strings,
    full_name,
    names_of,
    or_empty,
    packed_id,
    ref,
    split_list,
    unpacked_id,
    zip_refs,
)
from marquee.operators.links import (
    broadcast_if_small,
    genre_names,
    links_of,
    person_names,
    role_titles,
)
from marquee.schemas import CREDIT_KINDS, FILM_DOCUMENT, GENRE_DOCUMENT, PERSON_DOCUMENT
from marquee.sources.catalog import Catalog

FILM_LIST_KINDS = ("genre",) + CREDIT_KINDS
FILM_LISTS = {"genre": "genres", "actor": "actors", "writer": "writers", "director": "directors"}
PERSON_LISTS = {"actor": "films_as_actor", "writer": "films_as_writer", "director": "films_as_director"}

FILM_WIDE_COLUMNS = FILM_DOCUMENT.fieldNames() + ["updated_at"]
PERSON_WIDE_COLUMNS = ["id", "full_name", "birth_day", "updated_at", "roles",
                       "films_as_actor", "films_as_writer", "films_as_director"]


def _restrict(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Rows whose id is in the id set (a DataFrame with column ``id``), shuffled by packed id as the joins that follow."""
    if ids is None:
        return df
    wanted = ids.select(packed_id("id").alias("wanted"))
    return df.join(wanted, packed_id(df["id"]) == wanted["wanted"], "left_semi")


def _pruning(ids: DataFrame | None, table: DataFrame) -> DataFrame | None:
    """The id set to prune links with: none if it names most rows, when finding their links costs more than it spares."""
    return None if ids is None or 2 * ids.count() > table.count() else ids


def film_link_rows(cat: Catalog, film_ids: DataFrame | None = None,
                   kinds: tuple[str, ...] = FILM_LIST_KINDS) -> DataFrame:
    """Matched links of films as ``(film_key, kind, id, name)`` with packed ids.

    kind is genre, actor, writer or director; only the tables of the wanted
    kinds are read. Links whose genre or person is missing are dropped;
    repeated link rows stay repeated.
    """
    parts = []
    if "genre" in kinds:
        parts.append(links_of(cat, "film_genres", "filmwork_id", film_ids)
                     .join(broadcast_if_small(genre_names(cat)), "genre_id", "inner")
                     .select(packed_id("filmwork_id").alias("film_key"), F.lit("genre").alias("kind"),
                             packed_id("genre_id").alias("id"), "name"))
    credit_kinds = tuple(kind for kind in CREDIT_KINDS if kind in kinds)
    if credit_kinds:
        names = person_names(cat).select(packed_id("person_id").alias("id"), "name")
        parts.append(links_of(cat, "credits", "filmwork_id", film_ids, credit_kinds)
                     .select(packed_id("filmwork_id").alias("film_key"), "kind", packed_id("person_id").alias("id"))
                     .join(names, "id", "inner").select("film_key", "kind", "id", "name"))
    return reduce(DataFrame.unionByName, parts)


def film_lists(cat: Catalog, film_ids: DataFrame | None = None,
               kinds: tuple[str, ...] = FILM_LIST_KINDS) -> DataFrame:
    """One row per linked film id with a sorted ``{id, name}`` list for each kind."""
    lists = _keyed_film_lists(cat, film_ids, kinds)
    return lists.select(unpacked_id("film_key").alias("filmwork_id"), *[FILM_LISTS[kind] for kind in kinds])


def _keyed_film_lists(cat: Catalog, film_ids: DataFrame | None, kinds: tuple[str, ...]) -> DataFrame:
    """``film_lists`` by packed film id."""
    collected = [F.collect_list(F.when(F.col("kind") == kind, ref("id", "name"))).alias(FILM_LISTS[kind]) for kind in kinds]
    lists = film_link_rows(cat, film_ids, kinds).repartition("film_key").groupBy("film_key").agg(*collected)
    return lists.select("film_key", *[
        F.sort_array(F.transform(FILM_LISTS[kind], lambda r: ref(unpacked_id(r["id"]), r["name"]))).alias(FILM_LISTS[kind])
        for kind in kinds])


def film_wide(cat: Catalog, film_ids: DataFrame | None = None,
              lists: tuple[str, ...] = tuple(FILM_LISTS.values())) -> DataFrame:
    """One row per film: its own columns, updated_at and its embedded lists.

    Lists hold matched links only, repeats kept, sorted by id then name
    (bytes), empty when none; ``*_names`` follow the list order without NULL
    names. ``lists`` may name a subset of the four lists.
    """
    films = _restrict(cat.film, film_ids)
    agg = _keyed_film_lists(cat, _pruning(film_ids, cat.film), tuple(kind for kind, name in FILM_LISTS.items() if name in lists))
    joined = films.join(agg, packed_id(films["id"]) == agg["film_key"], "left")
    cols = [films[c] for c in ("id", "title", "description", "type", "rating")]
    cols += [or_empty(name, empty_refs()).alias(name) for name in FILM_LISTS.values() if name in lists]
    out = joined.select(*cols, films["updated_at"])
    for name in FILM_LISTS.values():
        if name in lists:
            out = out.withColumn(f"{name}_names", names_of(name))
    return out


def film_documents(cat: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    """The 13-field nested film document, one per film."""
    return film_wide(cat, film_ids).select(*FILM_DOCUMENT.fieldNames())


def person_link_rows(cat: Catalog, person_ids: DataFrame | None = None,
                     roles: bool = True, films: bool = True) -> DataFrame:
    """Roles and credits of persons as ``(person_key, kind, role, film)`` with packed ids.

    kind is role (with the role's title, unmatched role ids dropped) or a credit
    kind (with the film id, whether or not the film exists). Tables of links
    that are not wanted are not read.
    """
    parts = []
    if roles:
        parts.append(links_of(cat, "person_roles", "person_id", person_ids)
                     .join(broadcast_if_small(role_titles(cat)), "role_id", "inner")
                     .select(packed_id("person_id").alias("person_key"), F.lit("role").alias("kind"),
                             F.col("role_title").alias("role"), F.lit(None).cast("binary").alias("film")))
    if films:
        parts.append(links_of(cat, "credits", "person_id", person_ids)
                     .select(packed_id("person_id").alias("person_key"), "kind", F.lit(None).cast("string").alias("role"),
                             packed_id("filmwork_id").alias("film")))
    return reduce(DataFrame.unionByName, parts)


def person_lists(cat: Catalog, person_ids: DataFrame | None = None,
                 lists: tuple[str, ...] = ("roles", *PERSON_LISTS.values())) -> DataFrame:
    """One row per linked person, by packed id as ``person_key``, with the wanted sorted lists.

    ``roles`` and the film ids of each credit kind keep repeats; ``film_ids``
    holds the distinct films of all kinds, and repeats are dropped before the
    shuffle.
    """
    collected = {"roles": F.collect_list("role"), "film_ids": F.collect_set("film")}
    collected |= {name: F.collect_list(F.when(F.col("kind") == kind, F.col("film"))) for kind, name in PERSON_LISTS.items()}
    links = person_link_rows(cat, person_ids, roles="roles" in lists, films=any(name != "roles" for name in lists))
    grouped = links.repartition("person_key").groupBy("person_key").agg(*[collected[name].alias(name) for name in lists])
    return grouped.select("person_key", *[
        F.sort_array(name if name == "roles" else F.transform(name, unpacked_id)).alias(name) for name in lists])


def person_wide(cat: Catalog, person_ids: DataFrame | None = None,
                lists: tuple[str, ...] = ("roles", *PERSON_LISTS.values())) -> DataFrame:
    """One row per person: name, birth date, updated_at and the wanted lists of ``person_lists``."""
    persons = _restrict(cat.person, person_ids)
    agg = person_lists(cat, _pruning(person_ids, cat.person), lists)
    joined = persons.join(agg, packed_id(persons["id"]) == agg["person_key"], "left")
    return joined.select(
        persons["id"],
        full_name(persons["first_name"], persons["last_name"]).alias("full_name"),
        persons["birth_day"],
        persons["updated_at"],
        *[or_empty(name, empty_strings()).alias(name) for name in lists],
    )


def person_documents(cat: Catalog, person_ids: DataFrame | None = None) -> DataFrame:
    """Person document: full name, roles, distinct film ids and ISO birth date."""
    wide = person_wide(cat, person_ids, lists=("roles", "film_ids"))
    return wide.select(
        "id",
        "full_name",
        "roles",
        "film_ids",
        F.date_format("birth_day", "yyyy-MM-dd").alias("birth_day"),
    ).select(*PERSON_DOCUMENT.fieldNames())


def genre_documents(cat: Catalog, genre_ids: DataFrame | None = None) -> DataFrame:
    """Genre document: id, title as name, description, copied unchanged."""
    genres = _restrict(cat.genre, genre_ids)
    return genres.select("id", F.col("title").alias("name"), "description").select(
        *GENRE_DOCUMENT.fieldNames())


# Column names of film rows whose lists arrive comma-joined: (list, ids, names).
DELIMITED_FILM_LISTS = (
    ("genres", "genres_ids", "genres_titles"),
    ("actors", "actors_ids", "actors_names"),
    ("writers", "writers_ids", "writers_names"),
    ("directors", "directors_ids", "directors_names"),
)
DELIMITED_PERSON_LISTS = ("films_as_actor", "films_as_writer", "films_as_director")


def film_documents_from_delimited(rows: DataFrame) -> DataFrame:
    """Film documents from film rows whose lists arrive as comma-joined texts.

    A database view that aggregates links with ``string_agg`` delivers each
    list as an id text and a name text (columns of ``DELIMITED_FILM_LISTS``
    beside id, title, description, type and rating). The texts are split at
    every comma and paired by position, ending with the shorter list; a NULL
    text is an empty list. A comma inside a name therefore shifts the later
    names of that list onto the wrong ids and leaves an extra name, which is
    why the catalogue builders above aggregate structs instead. Lists keep
    the order of the texts.
    """
    cols = [F.col(c) for c in ("id", "title", "description", "type")]
    cols.append(F.col("rating").try_cast("double").alias("rating"))
    for name, ids, names in DELIMITED_FILM_LISTS:
        cols.append(or_empty(zip_refs(split_list(ids), split_list(names)), empty_refs()).alias(name))
    for name, _, names in DELIMITED_FILM_LISTS:
        cols.append(or_empty(split_list(names), empty_strings()).alias(f"{name}_names"))
    return rows.select(*cols).select(*FILM_DOCUMENT.fieldNames())


def person_documents_from_delimited(rows: DataFrame) -> DataFrame:
    """Person documents from person rows whose lists arrive as comma-joined texts.

    Columns: id, full_name, birth (a date), roles and the three credit lists
    of ``DELIMITED_PERSON_LISTS``. Roles are split at every comma; the film
    ids are the distinct union of the three split lists, a NULL text adding
    nothing.
    """
    film_ids = F.array_sort(F.array_distinct(F.concat(
        *[or_empty(split_list(c), empty_strings()) for c in DELIMITED_PERSON_LISTS])))
    return rows.select(
        "id",
        "full_name",
        or_empty(split_list("roles"), empty_strings()).alias("roles"),
        film_ids.alias("film_ids"),
        F.date_format("birth", "yyyy-MM-dd").alias("birth_day"),
    ).select(*PERSON_DOCUMENT.fieldNames())


DOCUMENT_BUILDERS = {
    "filmwork": film_documents,
    "person": person_documents,
    "genre": genre_documents,
}
