"""Link buckets of a catalogue snapshot: same results, and only the needed buckets are opened."""

import re

import pytest

from marquee.operators import changes as C
from marquee.operators.indexing import routed_documents
from marquee.operators.links import LINK_BUCKETS, links_of
from marquee.plans import indexes as PI
from marquee.sources.catalog import read_catalog


@pytest.fixture(scope="module")
def snapshot(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("snapshot"))
    PI.catalog_snapshot_extract(spark, odd, out_dir=folder)
    return read_catalog(spark, folder)


def rows(df):
    return sorted(map(str, df.collect()))


def test_few_persons_open_only_their_buckets(spark, odd, snapshot):
    persons = spark.createDataFrame(snapshot.person.select("id").orderBy("id").limit(10).collect(), "id string")
    linked = links_of(snapshot, "credits", "person_id", persons)
    opened = {re.search(r"bucket=(\d+)", path)[1] for path in linked.inputFiles() if "bucket=" in path}
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert snapshot.link_buckets
    assert 0 < len(opened) <= 10 < LINK_BUCKETS
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert rows(C.films_of_persons(snapshot, persons)) == rows(C.films_of_persons(read_catalog(spark, odd), persons))


def test_documents_of_few_ids_are_the_same_with_and_without_buckets(spark, odd, snapshot):
    plain = read_catalog(spark, odd)
    assert plain.link_buckets is None
    ids = [spark.createDataFrame(table.select("id").orderBy("id").limit(25).collect(), "id string")
           for table in (plain.film, plain.person, plain.genre)]
    assert rows(routed_documents(snapshot, *ids)) == rows(routed_documents(plain, *ids))
    assert rows(C.films_of_genres(snapshot, ids[2])) == rows(C.films_of_genres(plain, ids[2]))
    nobody = ids[1].where("false")
    assert C.films_of_persons(snapshot, nobody).count() == 0


def test_edited_links_do_not_use_the_old_buckets(snapshot):
    edited = snapshot.replace(film_genres=snapshot.film_genres.where("false"))
    assert edited.link_buckets is None
    assert C.films_of_genres(edited, edited.genre.select("id")).count() == 0
    assert snapshot.replace(film=snapshot.film).link_buckets == snapshot.link_buckets
