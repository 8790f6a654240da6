"""The index store's buckets and deletes, snapshot sync, repair by acknowledgements, and delays."""

import os

import pytest
from pyspark.sql import functions as F
from marquee.session import materialize
from marquee.sources.catalog import read_catalog

ROUTED = "index_name string, id string, document string"


def changed_catalog(cat):
    """A later state of the catalogue: rows gone, links gone, a role and a genre renamed."""
    return cat.replace(
        film=cat.film.where(F.crc32("id") % 50 > 0), person=cat.person.where(F.crc32("id") % 70 > 0),
        film_genres=cat.film_genres.where(F.crc32("filmwork_id") % 30 > 0),
        role=cat.role.withColumn("title", F.when(F.col("title") == "writer", "author").otherwise(F.col("title"))),
        genre=cat.genre.withColumn("title", F.when(F.col("title") == "Comedy", "Funny").otherwise(F.col("title"))))


def rows(df):
    return {(r["index_name"], r["id"]): r["document"] for r in df.collect()}


def test_written_tables_store_ids_in_little_more_than_their_digits(spark):
    files = materialize(spark.range(20_000).select(F.expr("uuid()").alias("id"))).inputFiles()
    assert sum(os.path.getsize(name.removeprefix("file://")) for name in files) < 28 * 20_000
