"""Physical plans: filters reach the scan, columns are pruned, no Cartesian
products, and the document builders stay free of Python UDFs."""

import pytest

from marquee.operators.links import rows_with_keys
from marquee.plans import changes as PC
from marquee.plans import documents as PD
from marquee.plans import quality as PQ
from marquee.plans import text as PT


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [PD.film_documents, PD.person_documents, PD.film_wide, PD.credits_per_film,
                                 PC.films_affected_by_persons, PC.fanout_per_change, PQ.orphan_entities,
                                 PQ.dangling_link_report])
def test_no_cartesian_product_or_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fanout_never_gathers_the_links_of_one_person(spark, sf001, large_tables):
    text = plan(PC.fanout_per_change(spark, sf001))
    assert "hashpartitioning(film" in text and "hashpartitioning(person_id" not in text


def test_links_are_shuffled_before_they_become_lists(spark, sf001, large_tables):
    for job, key in ((PD.film_documents, "film_key"), (PD.person_documents, "person_key")):
        shuffles = [line for line in plan(job(spark, sf001)).split("\n") if f"Exchange hashpartitioning({key}" in line]
        assert len(shuffles) == 1 and "REPARTITION_BY_COL" in shuffles[0]


def test_wide_rows_without_a_wanted_key_are_dropped_before_the_shuffle(spark, large_tables):
    rows = spark.createDataFrame([("a", "1", "x"), ("a", "2", "y"), ("b", "1", "z"), (None, "1", "n")], "name string, id string, text string")
    found = rows_with_keys(rows, spark.createDataFrame([("a", "2"), ("b", "1"), ("b", "1"), (None, "1")], "name string, id string"))
    assert sorted(r["text"] for r in found.collect()) == ["y", "z"]
    lines = plan(found).split("\n")
    joins = [i for i, line in enumerate(lines) if "BroadcastHashJoin" in line and "LeftSemi" in line]
    assert joins and any("Exchange hashpartitioning(name" in line for line in lines[: joins[0]])


def test_document_scans_read_only_needed_columns(spark, sf001):
    text = plan(PD.film_documents(spark, sf001))
    assert "ReadSchema: struct<id:string,title:string,description:string,rating:double,type:string>" in text
    assert "creation_date" not in text and "created_at" not in text


def test_change_filters_reach_the_scan(spark, sf001):
    text = plan(PC.changed_since(spark, sf001))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in text


def test_pages_are_top_n(spark, sf001):
    text = plan(PC.change_page_genres(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_stemming_is_the_only_python(spark, sf001):
    text = plan(PT.film_description_terms(spark, sf001))
    assert "ArrowEvalPython" in text
    assert "BatchEvalPython" not in text


def test_term_table_builds_documents_once(spark, sf001):
    text = plan(PT.document_terms(spark, sf001))
    # The documents were built once into the token counts; the term table
    # only reads those counts (terms as they are, vocabulary, join).
    assert text.count("FileScan parquet") <= 3
    assert "first_name" not in text and "movies_filmwork" not in text
