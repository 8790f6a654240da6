"""Readers for the film catalogue and the tables around it.

The catalogue is nine relational tables. `read_catalog` reads a snapshot of
them from a folder of Parquet (or any file format Spark reads) with the
declared schemas; `read_catalog_jdbc` reads them straight from the database
in parallel. Both return a `Catalog`, the lazy DataFrames every job starts
from. Nothing is collected: filters and column pruning reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import (
    BULK_RESPONSES_SCHEMA,
    CATALOG_SCHEMAS,
    CHANGE_FEED_SCHEMA,
    SYNC_STATE_SCHEMA,
)
from marquee.session import path_exists


#: Parallel readers of a database table, and sampled keys for each; so many
#: keep a range from holding twice its share.
READERS = 64
KEYS_PER_RANGE = 200


@dataclass(frozen=True)
class Catalog:
    """The nine catalogue tables as DataFrames, named after their role."""

    film: DataFrame
    person: DataFrame
    genre: DataFrame
    role: DataFrame
    person_roles: DataFrame
    film_genres: DataFrame
    film_actors: DataFrame
    film_writers: DataFrame
    film_directors: DataFrame
    #: Folder of the link tables in buckets of their keys, if the snapshot has them.
    link_buckets: str | None = None

    def table(self, name: str) -> DataFrame:
        """Return a table by its relational name, e.g. ``movies_person``."""
        return getattr(self, TABLE_FIELDS[name])

    def replace(self, **tables: DataFrame) -> "Catalog":
        """Return a copy with some tables swapped, e.g. a filtered film table."""
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        if LINK_FIELDS & tables.keys():
            current["link_buckets"] = None  # they hold the links before the change
        return Catalog(**current)


# Relational table name -> Catalog field.
TABLE_FIELDS: dict[str, str] = {
    "movies_filmwork": "film",
    "movies_person": "person",
    "movies_genre": "genre",
    "movies_role": "role",
    "movies_person_roles": "person_roles",
    "movies_filmwork_genres": "film_genres",
    "movies_filmwork_actors": "film_actors",
    "movies_filmwork_writers": "film_writers",
    "movies_filmwork_directors": "film_directors",
}


LINK_FIELDS = {"person_roles", "film_genres", "film_actors", "film_writers", "film_directors"}
LINK_BUCKET_FOLDER = "link_buckets"


def table_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """Path of one table under a snapshot folder: ``<root>/<name>.<fmt>``.

    A folder named after the table (a partitioned snapshot) is used when the
    ``<name>.<fmt>`` form does not exist on the cluster's file system.
    """
    single = os.path.join(root, f"{name}.{fmt}")
    if path_exists(spark, single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one catalogue table with its declared schema."""
    return spark.read.schema(CATALOG_SCHEMAS[name]).format(fmt).load(table_path(spark, root, name, fmt))


def read_catalog(spark: SparkSession, root: str, fmt: str = "parquet") -> Catalog:
    """Read the nine catalogue tables of a snapshot folder with declared schemas."""
    buckets = os.path.join(root, LINK_BUCKET_FOLDER)
    return Catalog(**{field: read_table(spark, root, name, fmt) for name, field in TABLE_FIELDS.items()},
                   link_buckets=buckets if path_exists(spark, buckets) else None)


def sampled_keys(table: DataFrame, key: str, n: int) -> list[str]:
    """About ``n * KEYS_PER_RANGE`` keys of randomly chosen rows; all keys of a smaller table."""
    share = min(1.0, n * KEYS_PER_RANGE / max(1, table.count()))
    keys = table.select(key) if share == 1.0 else table.select(key).sample(share, seed=1)
    return [row[0] for row in keys.collect()]


def split_points(keys: list[str], n: int) -> list[str]:
    """``n - 1`` keys that cut the rows behind sampled ``keys`` into ``n`` similar parts.

    Without keys, all points are the empty text and every part is empty.
    """
    ordered = sorted(keys) or [""]
    return [ordered[i * len(ordered) // n] for i in range(1, n)]


def range_predicates(key: str, points: list[str]) -> list[str]:
    """One SQL condition for each range; together they hold every key once.

    The key column stands alone on its side, so the database finds a range in
    the key's index.
    """
    quoted = ["'" + point.replace("'", "''") + "'" for point in points]
    lower = [None, *(f"{key} >= {point}" for point in quoted)]
    upper = [*(f"{key} < {point}" for point in quoted), None]
    return [" AND ".join(filter(None, bounds)) or "TRUE" for bounds in zip(lower, upper)]


def read_catalog_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    num_partitions: int = READERS,
    fetch_size: int = 10_000,
) -> Catalog:
    """Read the catalogue straight from a relational database over JDBC.

    Every table is cut at sampled keys into ``num_partitions`` ranges that are
    read in parallel, each through the index of its key. Ids are cast to text
    on the database side (as uuid columns or text in byte order, they sort
    alike). Columns keep the declared schema's names and types.
    """
    def read(name: str) -> DataFrame:
        schema = CATALOG_SCHEMAS[name]
        key = schema.fieldNames()[0]
        options = dict(properties, fetchsize=str(fetch_size))
        sample = spark.read.jdbc(url, sample_query(name, key, num_partitions * KEYS_PER_RANGE), properties=options)
        keys = [row[0] for row in sample.collect()]
        points = split_points(keys, num_partitions) if keys else []
        df = spark.read.jdbc(url, name, predicates=range_predicates(key, points), properties=options)
        # try_cast: a value the declared type cannot hold (e.g. a rating
        # typed as free text) becomes NULL instead of failing the whole read.
        return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])

    return Catalog(**{field: read(name) for name, field in TABLE_FIELDS.items()})


def sample_query(table: str, key: str, rows: int) -> str:
    """A subquery for the keys of some random rows of a database table."""
    return f"(SELECT CAST({key} AS TEXT) AS key FROM {table} ORDER BY random() LIMIT {rows}) AS sample"


def read_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The change feed: one row per committed change of a film, person or genre."""
    return spark.read.schema(CHANGE_FEED_SCHEMA).parquet(table_path(spark, root, "change_feed"))


def read_bulk_responses(spark: SparkSession, root: str) -> DataFrame:
    """Raw responses of the search index's bulk endpoint, one row per request."""
    return spark.read.schema(BULK_RESPONSES_SCHEMA).parquet(table_path(spark, root, "bulk_responses"))


def read_sync_state(spark: SparkSession, root: str) -> DataFrame:
    """Saved cursors of the sync job (several rows per entity; latest wins)."""
    return spark.read.schema(SYNC_STATE_SCHEMA).parquet(table_path(spark, root, "sync_state"))
