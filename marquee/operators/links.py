"""Link resolution: many-to-many tables joined to the rows they point at.

The catalogue keeps credits, genres and roles in link tables. These
operators resolve them with equi-joins. Small dimension tables (genres,
roles) are broadcast only after a bounded row count proves they are small;
large sides (persons, films) are shuffled on their key, and adaptive query
execution splits a skewed key such as a placeholder person credited on a
tenth of all films.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import full_name
from marquee.schemas import CREDIT_KINDS
from marquee.session import list_names
from marquee.sources.catalog import Catalog

# Dimension tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000

# Up to so many 8-byte hashes of keys are sent to every task.
BROADCAST_HASHES = 2_000_000

# Buckets of a stored link table, and the keys that each table is looked up by.
LINK_BUCKETS = 64
LINK_KEYS = {
    "credits": ("person_id", "filmwork_id"),
    "film_genres": ("genre_id", "filmwork_id"),
    "person_roles": ("person_id",),
}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it small.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    on a large table, which is then joined by shuffle instead.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def credits(cat: Catalog, kinds: tuple[str, ...] = CREDIT_KINDS) -> DataFrame:
    """Credits of the given kinds (actor, writer, director) as ``(filmwork_id, person_id, kind)``."""
    tables = {"actor": cat.film_actors, "writer": cat.film_writers, "director": cat.film_directors}
    parts = [
        tables[kind].select("filmwork_id", "person_id", F.lit(kind).alias("kind"))
        for kind in kinds
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def person_names(cat: Catalog) -> DataFrame:
    """``(person_id, name)``: every person with its display name."""
    return cat.person.select(F.col("id").alias("person_id"),
                             full_name("first_name", "last_name").alias("name"))


def genre_names(cat: Catalog) -> DataFrame:
    return cat.genre.select(F.col("id").alias("genre_id"), F.col("title").alias("name"))


def role_titles(cat: Catalog) -> DataFrame:
    return cat.role.select(F.col("id").alias("role_id"), F.col("title").alias("role_title"))


def existing(df: DataFrame, key: str, table: DataFrame, table_key: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``key`` matches a row of ``table`` (a semi-join)."""
    ids = table.select(F.col(table_key).alias("__key"))
    return df.join(ids, df[key] == ids["__key"], "left_semi")


def likely_with_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """``df`` without most rows whose values in the columns of ``keys`` are not among them.

    Hashes of the keys are sent to every task, so nothing is shuffled; if
    there are too many, all rows stay. No row with such a key is lost.
    """
    hashes = keys.select(F.xxhash64(*keys.columns).alias("__hash")).distinct()
    if hashes.limit(BROADCAST_HASHES + 1).count() > BROADCAST_HASHES:
        return df
    return df.join(F.broadcast(hashes), F.xxhash64(*[df[name] for name in keys.columns]) == hashes["__hash"], "left_semi")


def rows_with_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose values in the columns of ``keys`` are among them; others are dropped before the shuffle."""
    return likely_with_keys(df, keys).join(keys, keys.columns, "left_semi")


def link_table(cat: Catalog, name: str, kinds: tuple[str, ...] = CREDIT_KINDS) -> DataFrame:
    """A link table by its name in ``LINK_KEYS``; ``credits`` holds the credits of all wanted kinds."""
    return credits(cat, kinds) if name == "credits" else getattr(cat, name)


def links_of(cat: Catalog, name: str, key: str, ids: DataFrame | None,
             kinds: tuple[str, ...] = CREDIT_KINDS) -> DataFrame:
    """The rows of a link table whose ``key`` is in the id set (all rows when it is None).

    A snapshot with link buckets opens only the buckets that the ids fall
    into, and sends a small id set to every task, so no link is shuffled.
    """
    if ids is None or cat.link_buckets is None:
        table = link_table(cat, name, kinds)
        return table if ids is None else existing(table, key, ids)
    spark, path = ids.sparkSession, link_bucket_path(cat.link_buckets, name, key)
    wanted = {f"bucket={row[0]}" for row in ids.select(bucket_of("id")).distinct().collect()}  # LINK_BUCKETS rows at most
    folders = [os.path.join(path, bucket) for bucket in sorted(wanted.intersection(list_names(spark, path)))]
    schema = link_table(cat, name).schema
    table = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    if name == "credits":
        table = table.where(F.col("kind").isin(*kinds))
    return existing(table, key, broadcast_if_small(ids.select("id")))


def write_link_buckets(cat: Catalog, folder: str) -> None:
    """Store every link table once for each key that it is looked up by, in buckets of that key."""
    for name, keys in LINK_KEYS.items():
        for key in keys:
            (link_table(cat, name).withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(link_bucket_path(folder, name, key)))


def link_bucket_path(folder: str, name: str, key: str) -> str:
    return os.path.join(folder, f"{name}_by_{key}")


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(LINK_BUCKETS)).cast("int")


def film_person_links(cat: Catalog) -> DataFrame:
    """Every credit of an existing film with the credited person's name.

    Credits naming a missing person are kept with a NULL name; repeated link
    rows stay repeated.
    """
    links = existing(credits(cat), "filmwork_id", cat.film)
    return (links.join(person_names(cat), "person_id", "left")
            .select("filmwork_id", "kind", "person_id", F.col("name").alias("person_name")))


def film_genre_links(cat: Catalog) -> DataFrame:
    """Every film-genre link of an existing film with the genre title (NULL if missing)."""
    links = existing(cat.film_genres, "filmwork_id", cat.film)
    genres = broadcast_if_small(genre_names(cat))
    return (links.join(genres, "genre_id", "left")
            .select("filmwork_id", "genre_id", F.col("name").alias("genre_name")))


def person_role_links(cat: Catalog) -> DataFrame:
    """Every person-role link of an existing person with the role title (NULL if missing)."""
    links = existing(cat.person_roles, "person_id", cat.person)
    roles = broadcast_if_small(role_titles(cat))
    return links.join(roles, "role_id", "left").select("person_id", "role_id", "role_title")


def person_film_links(cat: Catalog) -> DataFrame:
    """Every credit of an existing person; the film table is not consulted."""
    links = existing(credits(cat), "person_id", cat.person)
    return links.select("person_id", "kind", "filmwork_id")
