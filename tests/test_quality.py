"""Quality reports against their reference SQL, and the clean snapshot's rules."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marquee.plans import quality as P
from marquee.sources.catalog import read_catalog
from oracle import assert_same

CASES = [
    ("dangling_link_report", P.dangling_link_report, P.DANGLING_LINK_REPORT_SQL, ["table_name", "column_name"]),
    ("duplicate_link_report", P.duplicate_link_report, P.DUPLICATE_LINK_REPORT_SQL,
     ["table_name", "left_id", "right_id"]),
    ("orphan_entities", P.orphan_entities, P.ORPHAN_ENTITIES_SQL, ["entity", "id"]),
    ("genre_film_counts", P.genre_film_counts, P.GENRE_FILM_COUNTS_SQL, ["id"]),
    ("top_credited_persons", P.top_credited_persons, P.TOP_CREDITED_PERSONS_SQL, ["rank"]),
    ("catalog_ingest_validation", P.catalog_ingest_validation, P.CATALOG_INGEST_VALIDATION_SQL,
     ["table_name", "key1", "key2", "reason"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, sql, key):
    from oracle import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder, key)


def test_clean_snapshot_has_no_broken_rows(spark, odd, tmp_path):
    out = str(tmp_path / "validated")
    P.catalog_ingest_validation(spark, odd, out_dir=out)
    clean = {name: spark.read.parquet(os.path.join(out, "clean", name))
             for name in os.listdir(os.path.join(out, "clean"))}
    assert len(clean) == 9
    film = clean["movies_filmwork"]
    assert film.groupBy("id").count().where(F.col("count") > 1).count() == 0
    links = clean["movies_filmwork_actors"]
    assert links.count() == links.distinct().count()
    assert links.join(clean["movies_person"], links.person_id == clean["movies_person"].id, "left_anti").count() == 0


def test_links_to_removed_rows_go_too(spark, sf001):
    cat = read_catalog(spark, sf001)
    film = cat.film_actors.join(cat.film, cat.film.id == cat.film_actors.filmwork_id, "left_semi").first()["filmwork_id"]
    repeated = replace(cat, film=cat.film.unionByName(cat.film.where(F.col("id") == film)))
    assert P.clean_snapshot(repeated)["movies_filmwork_actors"].where(F.col("filmwork_id") == film).count() == 0


def test_link_rows_are_judged_by_the_rows_that_both_ids_name(spark, sf001):
    cat = read_catalog(spark, sf001)
    persons = spark.createDataFrame([("p",), ("twice",), ("twice",)], "id string")
    films = spark.createDataFrame([("f",)], "id string")
    links = spark.createDataFrame([("f", "p"), ("f", "p"), ("f", "twice"), ("gone", "p"), ("f", "gone")],
                                  "filmwork_id string, person_id string")
    pairs = P.link_pairs(replace(cat, film=films, person=persons, film_actors=links), "movies_filmwork_actors")
    found = {(r["filmwork_id"], r["person_id"]): (r["occurrences"], r["left_rows"], r["right_rows"]) for r in pairs.collect()}
    assert found == {("f", "p"): (2, 1, 1), ("f", "twice"): (1, 1, 2), ("gone", "p"): (1, None, 1), ("f", "gone"): (1, 1, None)}
