"""Text jobs: tokens, stop words, stems and term statistics of the catalogue.

Descriptions, names and titles are analysed the way the search indexes
declare: the English-Russian chain for analysed text, lower-cased tokens for
default text, exact values for keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import OUTER_SPACE, full_name, search_text
from marquee.operators import documents as D
from marquee.operators import text as X
from marquee.operators.links import existing
from marquee.operators.ordering import top_per_group
from marquee.functions.text import TOKEN_PATTERN
from marquee.session import materialize
from marquee.sources.catalog import read_catalog

TOP_TERMS = 10
SUGGESTIONS = 10
LONGEST_PREFIX = 20
FREQUENT_DF = 1000
# Relative error of the document-frequency sketch (5% is the target).
DF_SKETCH_RSD = 0.01


def _descriptions(spark, catalog_dir):
    return read_catalog(spark, catalog_dir).film.select("id", "description")


def tokenize_corpus(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every film description split into lower-case tokens with positions."""
    return X.tokenize(_descriptions(spark, catalog_dir), "id", "description")


def remove_stop_words(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Description tokens without English and Russian stop words, positions kept."""
    return X.drop_stop_words(tokenize_corpus(spark, catalog_dir))


def stem_english(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every distinct non-stop description token with its English stem."""
    return X.stems(remove_stop_words(spark, catalog_dir), "en")


def stem_russian(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every distinct non-stop description token with its Russian stem."""
    return X.stems(remove_stop_words(spark, catalog_dir), "ru")


def film_description_terms(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Analysed search terms of each film description with their counts."""
    return X.term_frequencies(_descriptions(spark, catalog_dir), "id", "description")


def term_document_frequency(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """For every description term: films containing it (df) and total occurrences (cf)."""
    terms = film_description_terms(spark, catalog_dir)
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def approx_term_document_frequency(spark: SparkSession, catalog_dir: str, min_df: int = FREQUENT_DF,
                                   rsd: float = DF_SKETCH_RSD) -> DataFrame:
    """Estimated document frequency of frequent description terms.

    A HyperLogLog sketch per term replaces the exact (film, term)
    deduplication shuffle. Terms whose estimate could still be ``min_df`` or
    more are kept.
    """
    terms = film_description_terms(spark, catalog_dir)
    estimates = terms.groupBy("term").agg(F.approx_count_distinct("id", rsd).cast("double").alias("df_estimate"))
    return estimates.where(F.col("df_estimate") >= F.lit(min_df * (1 - 5 * rsd)))


def top_terms_per_genre(spark: SparkSession, catalog_dir: str, top: int = TOP_TERMS) -> DataFrame:
    """The description terms shared by the most films of each genre, ranked 1..top."""
    cat = read_catalog(spark, catalog_dir)
    film_terms = X.term_frequencies(cat.film.select("id", "description"), "id", "description").select(
        F.col("id").alias("filmwork_id"), "term")
    links = existing(existing(cat.film_genres, "filmwork_id", cat.film), "genre_id", cat.genre).select(
        "filmwork_id", "genre_id").distinct()
    counts = film_terms.join(links, "filmwork_id").groupBy("genre_id", "term").agg(
        F.count(F.lit(1)).alias("films"))
    ranked = top_per_group(counts, "genre_id", [F.col("films").desc(), F.col("term").asc()], top,
                           salt_col="term")
    return ranked.select("genre_id", F.col("rank").cast("int").alias("rank"), "term", "films")


def person_name_terms(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Analysed terms of person full names, with the persons holding each."""
    person = read_catalog(spark, catalog_dir).person
    names = person.select("id", full_name("first_name", "last_name").alias("name"))
    per_person = X.term_frequencies(names, "id", "name")
    return per_person.groupBy("term").agg(F.count(F.lit(1)).alias("persons"), F.sum("tf").alias("occurrences"))


def title_keyword_terms(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Films per exact title, as the unanalysed raw title field indexes them."""
    film = read_catalog(spark, catalog_dir).film
    return film.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("films"))


def title_autocomplete(spark: SparkSession, catalog_dir: str, longest: int = LONGEST_PREFIX,
                       top: int = SUGGESTIONS) -> DataFrame:
    """The best rated films for every beginning of a title, to suggest while it is typed.

    Titles are compared in lower case without white space at either end.
    ``(prefix, rank, id, title)`` for prefixes of up to ``longest`` characters.
    """
    film = read_catalog(spark, catalog_dir).film
    films = film.select("id", "title", "rating", search_text("title").alias("search")).where("search <> ''")
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("search")))
    prefixes = films.select("id", "title", F.nanvl("rating", F.lit(None)).alias("rating"), "search", F.explode(lengths).alias("n"))
    prefixes = prefixes.select(F.substring("search", F.lit(1), F.col("n")).alias("prefix"), "id", "title", "rating")
    ranked = top_per_group(prefixes, "prefix", [F.col("rating").desc_nulls_last(), F.col("id").asc()], top, salt_col="id")
    return ranked.select("prefix", F.col("rank").cast("int").alias("rank"), "id", "title")


def document_terms(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The term table of all three indexes, each field analysed as declared:
    ``(index_name, id, field, term, tf)``. It is written once, so that reading it again builds no document."""
    cat = read_catalog(spark, catalog_dir)
    return materialize(X.field_terms(D.film_documents(cat), "filmwork")
                       .unionByName(X.field_terms(D.person_documents(cat), "person"))
                       .unionByName(X.field_terms(D.genre_documents(cat), "genre")), "terms")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_DUCK_PATTERN = TOKEN_PATTERN.replace("'", "''")

TOKENIZE_CORPUS_SQL = f"""
WITH t AS (
    SELECT id, regexp_extract_all(lower(description), '{_DUCK_PATTERN}') AS tokens
    FROM movies_filmwork WHERE description IS NOT NULL)
SELECT id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token FROM t"""

TITLE_KEYWORD_TERMS_SQL = """
SELECT title, count(*) AS films FROM movies_filmwork WHERE title IS NOT NULL GROUP BY title"""

TITLE_AUTOCOMPLETE_SQL = f"""
WITH films AS (
    SELECT id, title, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
        lower(regexp_replace(title, '{OUTER_SPACE}', '', 'g')) AS search
    FROM movies_filmwork
),
prefixes AS (
    SELECT DISTINCT id, title, rating, substring(search, 1, n) AS prefix
    FROM films, (SELECT unnest(range(1, {LONGEST_PREFIX + 1})) AS n) WHERE n <= length(search)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY prefix ORDER BY rating DESC NULLS LAST, id) AS INTEGER) AS rank
    FROM prefixes
)
SELECT prefix, rank, id, title FROM ranked WHERE rank <= {SUGGESTIONS}"""
