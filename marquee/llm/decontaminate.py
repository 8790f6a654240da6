"""Benchmark decontamination by winnowing.

Test sets leak into training text as copied passages. Every benchmark item is
reduced to fingerprints: in each sliding window of ``SPAN`` words, only the
least word is kept, in an order that puts long words first, since those are
rare, and breaks ties by hash. Whatever window a document copies, it copies
its fingerprint too, so looking up each document word among the fingerprints
misses no shared span, and most words meet none.

Each hit is then extended to both sides, word by word, against the benchmark
words that the fingerprint carries, and counts if the run of equal words spans
a whole window. Items shorter than a window have to occur as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labels import free_name, read_documents

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and letters separate words; only A-Z are folded to lower case.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

SPAN = 13

#: Fingerprints (about 300 bytes each) broadcast at once; larger benchmarks are looked up in several blocks.
BLOCK_ROWS = 200_000


def split_words(text: str | Column) -> Column:
    """Lower-case words. Splitting at a single character is much faster than at a pattern."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


#: The words next to place ``at``, at most one window's reach; those before it run backwards.
BEFORE = f"reverse(slice(words, greatest(at - {SPAN - 2}, 1), least(at, {SPAN - 1})))"
AFTER = f"slice(words, at + 2, {SPAN - 1})"


def fingerprints(benchmark: DataFrame) -> DataFrame:
    """``item_id, word, before, after, need``: the kept words of each item with their surroundings.

    ``before`` runs backwards from the word. ``need`` is the length of the run
    of equal words that makes a hit. Items without words have none.
    """
    words = benchmark.select("item_id", split_words("text").alias("words")).where(F.size("words") > 0)
    kept = F.array_distinct(F.expr(f"""transform(sequence(0, greatest(size(words) - {SPAN}, 0)), first ->
        array_min(transform(slice(words, first + 1, {SPAN}),
                            (w, i) -> struct(-char_length(w) AS width, xxhash64(w) AS hash, first + i AS at))).at)"""))
    placed = words.withColumn("at", F.explode(kept))
    return placed.select(
        "item_id", F.expr("words[at]").alias("word"),
        F.expr(BEFORE).alias("before"), F.expr(AFTER).alias("after"),
        F.least(F.size("words"), F.lit(SPAN)).alias("need"))


def _run(mine: str, side: str) -> str:
    """Equal words in a row from the hit to one side."""
    same = f"array_position(transform({side}, (w, i) -> coalesce(get({mine}, i) = w, false)), false)"
    return f"if({same} = 0, size({side}), int({same}) - 1)"


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_hit, items`` of the documents that hold a window of a benchmark item.

    ``n_hit`` counts the words inside such windows, ``items`` lists the ids of
    the items as sorted text. Rows with the same id and text are one.
    """
    prints = fingerprints(benchmark)
    blocks = max(1, -(-prints.count() // BLOCK_ROWS))
    # The array of words stays where it is while its words are looked up; hits copy a window's reach of it.
    # (A plain posexplode would first test for empty arrays, and split every text twice for that.)
    words = (documents.select("doc_id", F.xxhash64("text").alias("text_key"), split_words("text").alias("words"))
             .select("*", F.posexplode_outer("words").alias("at", "probe")))
    # The join only asks for one equal neighbour, which keeps its code short and fast.
    neighbour = "get(words, at + 1) = get(after, 0) OR get(words, at - 1) = get(before, 0) OR need = 1"
    hits = None
    for block in range(blocks):
        part = prints.where(F.pmod(F.xxhash64("word", "item_id"), F.lit(blocks)) == block)
        found = words.join(F.broadcast(part), F.expr(f"probe = word AND ({neighbour})")).select(
            "doc_id", "text_key", F.col("item_id").cast("string").alias("item"), "at", "need",
            "before", "after", F.expr(BEFORE).alias("words_before"), F.expr(AFTER).alias("words_after"))
        found = found.select("doc_id", "text_key", "item", "at", "need", F.expr(_run("words_before", "before")).alias("left"),
                             F.expr(_run("words_after", "after")).alias("right"))
        hits = found if hits is None else hits.unionByName(found)
    spanned = F.col("left") + 1 + F.col("right") >= F.col("need")
    span = F.struct((F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last"))
    spans = hits.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.when(spanned, span))).alias("spans"),
        F.sort_array(F.collect_set(F.when(spanned, F.col("item")))).alias("items")).where(F.size("spans") > 0)
    covered = F.expr("""aggregate(spans, struct(0L AS n, -1 AS last), (s, x) -> struct(
        s.n + greatest(0, x.last - greatest(s.last, x.first - 1)), greatest(s.last, x.last)), s -> s.n)""")
    return spans.select("doc_id", "text_key", covered.alias("n_hit"), "items")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hits of every document: ``doc_id, n_words, n_hit, items, contaminated``.

    A document is contaminated if a twentieth of its words or more are hit.
    Null and empty texts have no words and no hits.
    """
    sizes = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                             F.size(split_words("text")).cast("bigint").alias("n_words"))
    hits = benchmark_hits(documents, benchmark).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    joined = sizes.join(hits, sizes.doc_id.eqNullSafe(hits.hit_id) & (sizes.text_key == hits.hit_key), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return joined.select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def contamination_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and the verdict."""
    found = contamination(read_documents(spark, table_dir), spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents that are not contaminated, with all their columns."""
    found = contamination(documents, spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    bad = found.where("contaminated").select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    key = free_name(documents, "text_key")
    keyed = documents.withColumn(key, F.xxhash64("text"))
    return keyed.join(bad, keyed.doc_id.eqNullSafe(bad.bad_id) & (keyed[key] == bad.bad_key), "left_anti").drop(key)
