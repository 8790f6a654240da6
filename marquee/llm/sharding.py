"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Every row number of the corpus is permuted by a keyed Feistel network, so the
shard and slot of any row, and the row in any slot, follow from arithmetic
alone: no random numbers are drawn, nothing is sorted by a random key, and a
restart or another cluster gives the same layout.

The network works on pairs ``(left, right)`` with ``left < a`` and
``right < b``. As ``a * b`` slightly exceeds the number of rows, results past
the end are permuted again until they fall inside (cycle walking). A walk
visits each of the excess numbers once at most, so their count bounds it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labels import read_documents
from marquee.operators.ordering import sequence_number

ROUNDS = 6
MOST_EXCESS = 8


class FeistelShuffle:
    """A keyed permutation of ``0 .. n - 1`` as column expressions."""

    def __init__(self, n: int, seed: int = 0):
        self.n, self.seed = n, seed
        self.a = max(1, math.isqrt(n))
        while self.a * -(-n // self.a) - n > MOST_EXCESS:
            self.a += 1
        self.b = max(1, -(-n // self.a))
        self.excess = self.a * self.b - n

    def forward(self, row: Column) -> Column:
        """The shuffled place of a row number."""
        return self._walk(row, range(ROUNDS), 1)

    def backward(self, place: Column) -> Column:
        """The row number at a shuffled place."""
        return self._walk(place, reversed(range(ROUNDS)), -1)

    def _walk(self, value: Column, rounds, sign: int) -> Column:
        order = F.array(*[F.lit(i) for i in rounds])

        def once(x: Column) -> Column:
            def turn(pair: Column, i: Column) -> Column:
                left, right = pair["left"], pair["right"]
                even = i % 2 == 0
                by_right = F.pmod(left + sign * F.pmod(F.xxhash64(right, i, F.lit(self.seed)), F.lit(self.a)), F.lit(self.a))
                by_left = F.pmod(right + sign * F.pmod(F.xxhash64(left, i, F.lit(self.seed)), F.lit(self.b)), F.lit(self.b))
                return F.struct(F.when(even, by_right).otherwise(left).cast("bigint").alias("left"),
                                F.when(even, right).otherwise(by_left).cast("bigint").alias("right"))

            start = F.struct(F.floor(x / self.b).cast("bigint").alias("left"), (x % self.b).cast("bigint").alias("right"))
            return F.aggregate(order, start, turn, lambda pair: pair["left"] * self.b + pair["right"])

        first = once(value.cast("bigint"))
        if not self.excess:
            return first
        return F.aggregate(F.sequence(F.lit(1), F.lit(self.excess)), first,
                           lambda x, _: F.when(x < self.n, x).otherwise(once(x)))


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Number the rows by ``order`` and add ``row``, ``shard`` and ``slot``.

    Shard sizes differ by one row at most and slots count from 0 without
    gaps. Rows that tie in ``order`` should be alike, since either may come
    first. An empty table stays empty.
    """
    shuffle = FeistelShuffle(rows.count(), seed)
    numbered = sequence_number(rows, [], [F.col(c) for c in order], "row")
    placed = numbered.withColumn("row", F.col("row") - 1).withColumn("__place", shuffle.forward(F.col("row")))
    return placed.select(*rows.columns, "row", (F.col("__place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("__place") / shards).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, table_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into equal shards in shuffled order; only ids, sizes and checksums are moved."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, table_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shuffled_shards(rows, ["doc_id", "text_crc32", "size"], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
