"""Quality rules combined by weak supervision.

Single rules are unreliable: demanding that a text pass them all throws away
good texts, and one bad mark is rarely proof. Here every rule votes good, bad
or abstains. Expectation-maximisation then estimates, from agreements alone
and without labels, how often each rule votes each way on good and on bad
texts, and a text is kept if it is more likely good than bad given its votes.

Texts meet only built-in functions, once. The votes of all rules form a few
hundred patterns at most, however large the corpus; only their counts reach
the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labels import read_documents
from marquee.session import materialize

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Signs of junk: doubled marks, shouting, and table cells.
DOUBLED = ("!!", "??", "##", "**", "$$", "%%", "&&")
SHOUTS = ("!", "?")
CELLS = (" | ",)


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules judge; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))

    def count(parts) -> Column:
        rest = F.col("text")
        for part in parts:
            rest = F.replace(rest, F.lit(part), F.lit(""))
        return F.octet_length("text") - F.octet_length(rest)

    words = documents.select("doc_id", text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "")
    # Three-word windows: the hash, shifted to make room for the window's place in the text.
    counted = words.select(
        "doc_id", lines.alias("lines"), count(SYMBOLS).alias("n_symbols"), count(DOUBLED).alias("n_doubled"),
        count(SHOUTS).alias("n_shouts"), count(CELLS).alias("n_cells"), count(".,").alias("n_stops"),
        F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.bin(F.size("words"))).alias("room"),
        F.when(F.size("words") >= 3, F.expr("""sort_array(transform(sequence(0, size(words) - 3),
            i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), length(bin(size(words)))) | i))"""
        )).alias("windows"))
    # Once sorted, equal windows are neighbours: keep the places of both, packed into one number.
    neighbours = counted.select(
        "*", F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr("""array_remove(zip_with(slice(windows, 1, size(windows) - 1), slice(windows, 2, size(windows)),
            (a, b) -> if(shiftright(a ^ b, room) = 0,
                         shiftleft(a & (shiftleft(1L, room) - 1), 31) | (b & (shiftleft(1L, room) - 1)), -1L)), -1L)
            """).alias("pairs")).drop("lines", "windows", "room")
    repeated = neighbours.withColumn("places", F.expr(
        "sort_array(array_distinct(flatten(transform(pairs, p -> array(shiftright(p, 31), p & 2147483647L)))))"
    )).drop("pairs")
    # Each repeated window covers three words, or as many as there are before the next one starts.
    covered = F.expr("""aggregate(places, struct(0L AS n, -3L AS last),
        (s, p) -> struct(s.n + least(3L, p - s.last), p), s -> s.n)""")
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("places")


def quality_votes() -> dict[str, Column]:
    """The rules: 1 for a good text, -1 for a bad one, 0 for no opinion."""
    words = F.greatest("n_words", F.lit(1))

    def low_is_good(value: Column, good: float, bad: float) -> Column:
        return F.when(value > bad, -1).when(value <= good, 1).otherwise(0)

    width = F.col("word_chars") / words
    return {
        "symbols": low_is_good(F.col("n_symbols") / words, 0.05, 0.3),
        "doubled": low_is_good(F.col("n_doubled") / words, 0.05, 0.3),
        "shouts": low_is_good(F.col("n_shouts") / words, 0.1, 0.4),
        "cells": low_is_good(F.col("n_cells") / words, 0.05, 0.3),
        "lines": low_is_good(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.4),
        "repeats": low_is_good(F.col("n_repeat_words") / words, 0.1, 0.35),
        "width": F.when((width < 2.5) | (width > 14), -1).when((width > 3.5) & (width < 10), 1).otherwise(0),
        "stops": F.when(F.col("n_stops") * 100 < words, -1).when(F.col("n_stops") * 25 > words, 1).otherwise(0),
        "length": F.when(F.col("n_words") < 10, -1).when(F.col("n_words") >= 100, 1).otherwise(0),
    }


def vote_evidence(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50,
                  prior: float = 0.8) -> tuple[float, list[dict[int, float]]]:
    """Fit the label model to ``(votes, number of texts)`` patterns.

    Returns the log-odds of a good text before any vote, and for each rule
    the log-odds that each vote adds. It starts from rules that reject few
    good texts and not quite half of the bad ones; ``prior`` is the share of
    good texts at the start. An abstention carries no evidence.
    """
    rules = len(patterns[0][0]) if patterns else 0
    start = math.log(prior / (1 - prior))
    first = {(1, True): 0.98, (-1, True): 0.02, (1, False): 0.6, (-1, False): 0.4}
    evidence = [{v: math.log(first[v, True] / first[v, False]) for v in (1, -1)} | {0: 0.0} for _ in range(rules)]
    for _ in range(steps):
        tally = [{key: 10 * share for key, share in first.items()} for _ in range(rules)]  # ten texts of each kind
        good_texts, texts = 8.0, 10.0
        for votes, n in patterns:
            odds = start + sum(e[v] for e, v in zip(evidence, votes, strict=True))
            good = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
            good_texts, texts = good_texts + good * n, texts + n
            for counts, vote in zip(tally, votes, strict=True):
                if vote:
                    counts[vote, True] += good * n
                    counts[vote, False] += (1 - good) * n
        start = math.log(good_texts / (texts - good_texts))
        for e, counts in zip(evidence, tally, strict=True):
            right, wrong = counts[1, True] + counts[-1, True], counts[1, False] + counts[-1, False]
            for vote in (1, -1):
                e[vote] = math.log(counts[vote, True] / right) - math.log(counts[vote, False] / wrong)
    return start, evidence


def with_quality_probability(measures: DataFrame, votes: dict[str, Column] | None = None) -> DataFrame:
    """Add ``probability``: how likely each measured text is good, given all votes.

    ``measures`` is read twice, so it should be a written table.
    """
    votes = votes or quality_votes()
    voted = measures.withColumn("votes", F.array(*votes.values()))
    patterns = [(tuple(row["votes"]), row["count"]) for row in voted.groupBy("votes").count().collect()]
    start, evidence = vote_evidence(sorted(patterns))
    odds = F.lit(start)
    for i, e in enumerate(evidence):
        vote = F.get("votes", F.lit(i))
        odds = odds + F.when(vote == 1, e[1]).when(vote == -1, e[-1]).otherwise(0.0)
    return voted.withColumn("probability", 1 / (1 + F.exp(-odds))).drop("votes")


def rule_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure every document, fail the plainly unusable ones and judge the rest by their votes."""
    measures = materialize(text_measures(read_documents(spark, table_dir)), "measures")
    judged = with_quality_probability(measures)
    counts = [F.col(c).cast("bigint").alias(c)
              for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *counts, failed.alias("base_failed"),
                         (~failed & (F.col("probability") >= 0.5)).alias("kept"), "probability")
