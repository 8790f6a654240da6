"""Groups spelling variants: words that differ by one letter added, left out or replaced.

Every word is described by how many of its letters fall into each of some letter
groups. One edit adds at most one letter (a surplus) and takes away at most one (a
deficit), so near words have almost the same counts. The counts are the levels of
a trie. A depth-first search follows every branch that a budget of one surplus and
one deficit still allows, and compares the words it reaches letter by letter.

The upper levels of the trie are dealt out by a shuffle. Each word goes to the place
of its own counts and, with one letter taken away, to those of its shorter
neighbours. Two near words then meet in exactly one place, and a task only holds
the words of one place at a time. Only distinct words are moved, so a frequent
word costs no more than a rare one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labels import read_documents
from marquee.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A near word is the right form of a word if it occurs so many times as often.
FORM_RATIO = 10

#: Letter groups of the upper trie levels (remainders of the letter's code) and of the lower ones.
UPPER_GROUPS = 8
LOWER_GROUPS = 7
ALPHABET = [chr(code) for code in (*range(0x61, 0x7B), *range(0xC0, 0x100))]
#: Words that a trie node holds before it is split by the next count.
NODE_WORDS = 24


def letter_runs(text: str | Column) -> Column:
    """Maximal runs of at least ``MIN_LETTERS`` letters, with A-Z in lower case."""
    upper, lower = ("".join(map(chr, range(start, start + 26))) for start in (0x41, 0x61))
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{MIN_LETTERS},}}"), 0)
    return F.transform(runs, lambda run: F.translate(run, upper, lower))


def with_typing_errors(words: DataFrame, every: int) -> DataFrame:
    """``(id, word)`` rows in which about one in ``every`` words of a text lacks a letter.

    Whether a word is changed, and which letter goes, follows from a checksum
    of id and word, so the same input always gets the same errors.
    """
    sum_ = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    at = (F.col("sum") % F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.withColumn("sum", sum_).select(
        "id", F.when(F.col("sum") % every == 0, shorter).otherwise(F.col("word")).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``(word, n)``: distinct words of enough letters that occur often enough."""
    return (words.where(F.length("word") >= MIN_LETTERS).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT))


def _placed(words: DataFrame) -> DataFrame:
    """A row for each place of a word: its letter counts as they are (``taken`` -1) or without one letter of a group."""
    groups = ["".join(c for c in ALPHABET if ord(c) % UPPER_GROUPS == g) for g in range(UPPER_GROUPS)]
    counts = F.array(*[F.length("word") - F.length(F.translate("word", group, "")) for group in groups])
    taken = F.explode(F.sequence(F.lit(-1), F.lit(UPPER_GROUPS - 1)))
    rows = words.withColumn("counts", counts).select("word", "n", "counts", taken.alias("taken"))
    rows = rows.where((F.col("taken") < 0) | (F.get("counts", F.col("taken")) > 0))
    place = F.transform("counts", lambda count, group: count - (group == F.col("taken")).cast("int"))
    return rows.select(F.array_join(place.cast("array<string>"), ",").alias("place"), "word", "n", "taken")


def one_edit_apart(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing exactly one letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    longer = len(b) - len(a)
    if longer > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + 1 - longer :] == b[start + 1 :]


class Entry(NamedTuple):
    """A word in a trie with its first and last letters; one edit leaves either half of a word alone."""

    word: str
    n: int
    taken: int
    counts: list[int]
    head: str
    tail: str


class CountTrie:
    """Words arranged by their counts of the lower letter groups, one group a level."""

    def __init__(self, level: int = 0):
        self.level, self.words = level, []
        self.children: dict[int, CountTrie] | None = None

    def add(self, entry: Entry) -> None:
        node = self
        while node.children is not None:
            count = entry.counts[node.level]
            if count not in node.children:
                node.children[count] = CountTrie(node.level + 1)
            node = node.children[count]
        node.words.append(entry)
        if len(node.words) > NODE_WORDS and node.level < LOWER_GROUPS:
            words, node.words, node.children = node.words, [], {}
            for known in words:
                node.add(known)

    def search(self, counts: list[int], surplus: int, deficit: int, found: list[list[Entry]]) -> None:
        """Add to ``found`` the words whose counts exceed ``counts`` by ``surplus`` at most and lack ``deficit`` at most."""
        if self.children is None:
            found.append(self.words)
            return
        count, child = counts[self.level], self.children.get
        if same := child(count):
            same.search(counts, surplus, deficit, found)
        if surplus and (more := child(count + 1)):
            more.search(counts, 0, deficit, found)
        if deficit and (less := child(count - 1)):
            less.search(counts, surplus, 0, found)


def _near_words(rows: Iterator[tuple[str, str, int, int]]) -> Iterator[tuple[str, str, int]]:
    """``(word, near word, its n)`` in both directions, from the words of one place."""
    trie = CountTrie()
    for _, word, n, taken in rows:
        counts = [0] * LOWER_GROUPS
        for code in word.encode("latin-1"):
            counts[code % LOWER_GROUPS] += 1
        half = (len(word) - (taken >= 0)) // 2  # the same for all words of a place
        head, tail, found = word[:half], word[-half:], []
        trie.search(counts, 1, 1, found)
        for other in [entry for words in found for entry in words if entry[4] == head or entry[5] == tail]:
            # Words that lack a letter of the same group here also meet where neither lacks one.
            if (taken != other.taken or taken < 0) and one_edit_apart(word, other.word):
                yield word, other.word, other.n
                yield other.word, word, n
        trie.add(Entry(word, n, taken, counts, head, tail))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two ``(word, n)`` rows that are one edit apart, both ways."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (pair for _, place in groupby(rows, itemgetter(0)) for pair in _near_words(place))
        while block := [pair for _, pair in zip(range(10_000), found)]:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*block)], ["word", "near", "near_n"])

    placed = _placed(words).repartition("place").sortWithinPartitions("place")
    return placed.mapInArrow(search, "word string, near string, near_n bigint")


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """``(word, root)``: the end of the chain that starts with each ``(word, form)`` row.

    Each form occurs ``FORM_RATIO`` times as often as the word before it, so no
    chain is longer than the largest count ``most`` allows. Each join doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    longest = math.log(max(most / MIN_COUNT, FORM_RATIO), FORM_RATIO)
    for _ in range(math.ceil(math.log2(longest + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "last-forms")
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every ``(word, n)`` row.

    ``form`` is the most frequent near word (the first in code-point order of
    equally frequent ones), if it occurs ``FORM_RATIO`` times as often as the
    word; ``root`` is where following the forms ends, the word itself without a form.
    """
    # The smallest pair has the largest count, then the first word.
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    known = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")
    most = known.agg(F.max("n")).first()[0] or 0
    roots = last_forms(known.where(F.col("form").isNotNull()), most)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, table_dir: str, error_every: int = 31) -> DataFrame:
    """Group the long words of all documents, in which about one word in ``error_every`` is misspelt on purpose.

    Null texts have no words; repeated documents count each time.
    """
    texts = read_documents(spark, table_dir).select(F.col("doc_id").alias("id"), F.explode(letter_runs("text")).alias("word"))
    return group_variants(materialize(count_words(with_typing_errors(texts, error_every)), "words"))
