"""Document jobs against their reference SQL, on a regular and an odd catalogue."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.columns import packed_id, unpacked_id
from marquee.plans import documents as P
from oracle import assert_same

CASES = [
    ("film_documents", P.film_documents, P.FILM_DOCUMENTS_SQL, ["id"]),
    ("film_wide", P.film_wide, P.FILM_WIDE_SQL, ["id"]),
    ("person_documents", P.person_documents, P.PERSON_DOCUMENTS_SQL, ["id"]),
    ("person_wide", P.person_wide, P.PERSON_WIDE_SQL, ["id"]),
    ("genre_documents", P.genre_documents, P.GENRE_DOCUMENTS_SQL, ["id"]),
    ("credits_per_film", P.credits_per_film, P.CREDITS_PER_FILM_SQL, ["id"]),
    ("genres_per_film", P.genres_per_film, P.GENRES_PER_FILM_SQL, ["id"]),
    ("roles_per_person", P.roles_per_person, P.ROLES_PER_PERSON_SQL, ["id"]),
    ("films_per_person", P.films_per_person, P.FILMS_PER_PERSON_SQL, ["id"]),
    ("person_film_ids", P.person_film_ids, P.PERSON_FILM_IDS_SQL, ["id"]),
    ("full_name", P.full_name, P.FULL_NAME_SQL, ["id"]),
    ("film_person_links", P.film_person_links, P.FILM_PERSON_LINKS_SQL, None),
    ("film_genre_links", P.film_genre_links, P.FILM_GENRE_LINKS_SQL, None),
    ("person_role_links", P.person_role_links, P.PERSON_ROLE_LINKS_SQL, None),
    ("person_film_links", P.person_film_links, P.PERSON_FILM_LINKS_SQL, None),
    ("films_by_ids", P.films_by_ids, P.FILMS_BY_IDS_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, sql, key):
    from oracle import data_dir

    folder = data_dir(scale)
    assert assert_same(job(spark, folder), sql, folder, key) > 0


@pytest.mark.parametrize("job,tables", [
    (P.genres_per_film, {"movies_filmwork", "movies_filmwork_genres", "movies_genre"}),
    (P.roles_per_person, {"movies_person", "movies_person_roles", "movies_role"}),
    (P.person_film_ids, {"movies_person", "movies_filmwork_actors", "movies_filmwork_writers", "movies_filmwork_directors"}),
])
def test_list_jobs_read_only_their_tables(spark, odd, job, tables):
    assert {path.split("/")[-1].removesuffix(".parquet") for path in job(spark, odd).inputFiles()} == tables


def test_split_list_and_zip_refs(spark):
    from pyspark.sql import functions as F

    from marquee.functions.columns import split_list, zip_refs

    rows = [("r1", "a,b,c", "x,y"), ("r2", "a,,b", "x, y,z"), ("r3", None, "x"), ("r4", "", ""),
            ("r5", "a", "x,y,z")]
    df = spark.createDataFrame(rows, "k string, ids string, names string")
    got = {r["k"]: (r["ids"], r["refs"]) for r in df.select(
        "k", split_list("ids").alias("ids"), zip_refs(split_list("ids"), split_list("names")).alias("refs")).collect()}
    pairs = {k: (ids, None if refs is None else [(x["id"], x["name"]) for x in refs]) for k, (ids, refs) in got.items()}
    assert pairs == {
        "r1": (["a", "b", "c"], [("a", "x"), ("b", "y")]),
        "r2": (["a", "", "b"], [("a", "x"), ("", " y"), ("b", "z")]),
        "r3": (None, None),
        "r4": ([""], [("", "")]),
        "r5": (["a"], [("a", "x")]),
    }
    assert df.select(F.size(split_list(F.lit("a,")))).first()[0] == 2


def test_ids_are_shuffled_as_bytes_and_come_back_as_they_were(spark):
    uuid = "0d2a56cb-5f78-4777-9619-1000000000ff"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "x" * 16, "né\0", "", None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    rows = packed.select("id", unpacked_id("packed").alias("back"), F.octet_length("packed").alias("size")).collect()
    assert [r["back"] for r in rows] == ids
    assert [r["id"] for r in rows if r["size"] == 16] == [uuid]
