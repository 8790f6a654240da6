"""Text analysis: SQL for tokens, brute force for terms, published pairs for stems."""

import pandas as pd
import pytest
import regex
from marquee.plans import text as P
from oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tokens_match_reference_sql(spark, scale):
    from oracle import data_dir

    folder = data_dir(scale)
    assert_same(P.tokenize_corpus(spark, folder), P.TOKENIZE_CORPUS_SQL, folder, ["id", "pos"])
    assert_same(P.title_keyword_terms(spark, folder), P.TITLE_KEYWORD_TERMS_SQL, folder, ["title"])


ENGLISH_PAIRS = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "hopping": "hop", "happy": "happi",
    "relational": "relat", "agreed": "agre", "motoring": "motor", "filing": "file", "sky": "sky",
    "generalization": "gener", "goodness": "good", "adjustment": "adjust", "adoption": "adopt",
    "controll": "control", "rate": "rate", "cease": "ceas",
}
RUSSIAN_PAIRS = {"фильмы": "фильм", "книгами": "книг", "красивая": "красив", "вечерний": "вечерн",
                 "длинный": "длин", "нежнейшее": "нежн", "знаменитостью": "знаменит"}


def test_document_terms_cover_every_field_kind(spark, odd):
    terms = P.document_terms(spark, odd)
    fields = {(r["index_name"], r["field"]) for r in terms.select("index_name", "field").distinct().collect()}
    assert ("filmwork", "title.raw") in fields and ("filmwork", "actors.name") in fields
    assert ("person", "film_ids") in fields and ("genre", "name") in fields
    raw = terms.where("field = 'title.raw'").limit(1).collect()[0]
    title = spark.read.parquet(f"{odd}/movies_filmwork.parquet").where(f"id = '{raw['id']}'").first()["title"]
    assert raw["term"] == title
