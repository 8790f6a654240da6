"""Similarity join of texts by n-gram Jaccard, with MinHash banding.

Texts are sets of five-word shingles; two texts are linked if they share at
least the threshold's part of all their shingles. Texts with equal sets are
one node. MinHash values are cut into bands whose number and width follow from
the wanted recall, and nodes that agree in a band meet there. In each such
bucket, nodes are only compared with a few leaders, by their MinHash
signatures, so a bucket of many near copies gives one link a node, not one a
pair. Linked nodes form neighbourhoods, within which all pairs are verified on
their full shingle sets, in blocks; what leaves a block are counts and one
link a node, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.labels import free_name, read_documents
from marquee.llm.words import RangeHasher, chunks, find_words, gram_hashes, mix
from marquee.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Nodes compared at once; larger neighbourhoods are verified block against block.
BLOCK_NODES = 1000

#: Signature similarity from which a node needs no leader of its own, and from which it is linked to one.
#: If a and b are 0.8 alike and a is 0.75 like its leader, b is at least 0.55 like that leader; the rest is margin.
LEADER_SIMILARITY, LINK_SIMILARITY = 0.75, 0.42


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = 100) -> tuple[int, int]:
    """``(bands, rows)``: the widest bands that find a pair at the threshold with the wanted probability."""
    best = (1, 1)
    for rows in range(1, 20):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, ignoring ASCII case.

    A text of fewer than five words is one shingle; one without words has none.
    """
    for chunk in chunks(texts):
        words = find_words(chunk)
        hashes = RangeHasher(chunk.data, fold_case=True)(words.start, words.end)
        edges = np.searchsorted(words.text, np.arange(len(chunk.bounds)))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield np.unique(gram_hashes(hashes[a:b], min(SHINGLE_WORDS, max(b - a, 1))))


def _set_key(shingles: np.ndarray) -> int | None:
    """One signed 64-bit number for a set of shingles."""
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _signatures(bands: int, rows: int):
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, (bands * rows, 1), dtype=np.uint64) | np.uint64(1)
    shifts = rng.integers(0, 2**63, (bands * rows, 1), dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, buckets, signs = [], [], []
            for shingles in shingle_sets(batch["text"]):
                keys.append(_set_key(shingles))
                if keys[-1] is None:
                    buckets.append(None)
                    signs.append(None)
                    continue
                least = np.full(bands * rows, 2**64 - 1, np.uint64)
                for at in range(0, len(shingles), 2000):
                    np.minimum(least, (shingles[at : at + 2000] * factors + shifts).min(1), out=least)
                least = mix(least)
                bucket = gram_hashes(least, rows)[::rows] + np.arange(bands, dtype=np.uint64)
                buckets.append(mix(bucket).view(np.int64))
                signs.append((least & np.uint64(0xFF)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "set_key": pa.array(keys, pa.int64()),
                "buckets": pa.array(buckets, pa.list_(pa.int64())), "signature": pa.array(signs, pa.binary())})

    return sign


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of nodes to the leaders of their bucket; rows come sorted by bucket.

    Only the leaders of the current bucket are held, whatever its size. What
    counts is who is connected: leaders know the group they belong to, and a
    node gets one link to each group near it, which joins those groups.
    """
    current, leaders, signatures = None, [], np.zeros((0, 0), np.uint8)
    groups = np.zeros(0, np.int64)
    for batch in batches:
        buckets, keys = batch["bucket"].to_numpy(), batch["set_key"].to_numpy()
        rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(len(buckets), -1)
        alone = np.ones(len(buckets) + 1, bool)
        alone[1:-1] = buckets[1:] != buckets[:-1]
        nodes, roots = [], []
        # Most buckets hold one node; only their neighbours in a run of equal buckets, or at a batch's edge, are looked at.
        for i in np.flatnonzero(~(alone[:-1] & alone[1:]) | (np.arange(len(buckets)) % max(len(buckets) - 1, 1) == 0)):
            if buckets[i] != current:
                current, leaders, signatures, groups = buckets[i], [keys[i]], rows[i : i + 1], np.zeros(1, np.int64)
                continue
            alike = (signatures == rows[i]).mean(1)
            near = np.flatnonzero(alike >= LINK_SIMILARITY)
            joined, first = np.unique(groups[near], return_index=True)
            nodes += [keys[i]] * len(joined)
            roots += [leaders[leader] for leader in near[first]]
            if len(joined) > 1:
                groups[np.isin(groups, joined)] = joined[0]
            if alike.max() < LEADER_SIMILARITY:
                groups = np.append(groups, joined[0] if len(joined) else len(leaders))
                leaders.append(keys[i])
                signatures = np.concatenate([signatures, rows[i : i + 1]])
        yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array(roots, pa.int64())})


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of one block with all of the other."""
    names, column = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    often = np.bincount(column) > 1
    order = np.argsort(column, kind="stable")
    order = order[often[column[order]]]
    place = (np.cumsum(often) - 1)[column[order]]
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(often.sum()), 2000):
        a, b = np.searchsorted(place, [first, first + 2000])
        table = np.zeros((len(left) + len(right), 2000), np.float32)
        table[row[order[a:b]], place[a:b] - first] = 1
        out += table[: len(left)] @ table[len(left) :].T
    return out


def _verify(threshold: float):
    def compare(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        """``node, links, least linked node`` for the nodes of one pair of blocks."""
        rows = list({row["set_key"]: row for row in rows}.values())
        low, high = rows[0]["low"], rows[0]["high"]
        left = [r for r in rows if r["block"] == low]
        right = left if low == high else [r for r in rows if r["block"] == high]
        if not left or not right:
            return
        sets = [np.frombuffer(r["shingles"], np.uint64) for r in left], [np.frombuffer(r["shingles"], np.uint64) for r in right]
        sizes = [np.array([len(s) for s in side], np.float32) for side in sets]
        shared = _shared(*sets)
        linked = shared >= threshold * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-4
        keys = [np.array([r["set_key"] for r in side]) for side in (left, right)]
        copies = [np.array([r["copies"] for r in side]) for side in (left, right)]
        if low == high:
            np.fill_diagonal(linked, False)
        for mine, other, count, mask in ((keys[0], keys[1], copies[1], linked), (keys[1], keys[0], copies[0], linked.T)):
            for i in np.flatnonzero(mask.any(1)):
                yield int(mine[i]), int(count[mask[i]].sum()), other[mask[i]]
            if low == high:
                break

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []

        def finish() -> pa.RecordBatch:
            nodes, links, near = [], [], []
            known: dict[int, int] = {}  # a spanning forest of the links: union-find within the blocks

            def root(x: int) -> int:
                while known.setdefault(x, x) != x:
                    known[x] = known[known[x]]
                    x = known[x]
                return x

            for node, count, others in compare(rows):
                nodes.append(node)
                links.append(count)
                for other in others.tolist():
                    a, b = root(node), root(other)
                    if a != b:
                        known[max(a, b)] = min(a, b)
            near = [root(node) for node in nodes]
            return pa.RecordBatch.from_pydict({"set_key": pa.array(nodes, pa.int64()), "links": pa.array(links, pa.int64()),
                                               "near": pa.array(near, pa.int64())})

        for batch in batches:
            texts = shingle_sets(batch["text"])
            for row, shingles in zip(batch.drop_columns(["text"]).to_pylist(), texts, strict=True):
                key = row["root"], row["low"], row["high"]
                if key != group and rows:
                    yield finish()
                    rows = []
                group = key
                rows.append(row | {"shingles": shingles.tobytes()})
        if rows:
            yield finish()

    return verify


def similar_texts(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id, text_key, class_id, n_links, class_key`` for every row of ``documents``.

    ``class_id`` is the least id among all documents connected by links (null
    if none has an id), ``class_key`` a key of the class that is never null, and
    ``n_links`` the number of other documents at least ``threshold`` alike,
    copies included. A text without words is alone in its class. Rows with
    equal id and text get the same result.
    """
    bands, rows = choose_bands(threshold, recall)
    keyed = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    signed = materialize(keyed.mapInArrow(
        _signatures(bands, rows),
        "doc_id bigint, text_key bigint, set_key bigint, buckets array<bigint>, signature binary"), "signatures")
    nodes = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("example"),
        F.first("buckets").alias("buckets"), F.first("signature").alias("signature"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (nodes.select("set_key", "signature", F.explode("buckets").alias("bucket"))
           .repartition(parts, "bucket").sortWithinPartitions("bucket", "set_key"))
    near = components(met.mapInArrow(_bucket_links, "a bigint, b bigint"))

    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    placed = (near.join(sizes, "root").withColumnRenamed("node", "set_key")
              .join(nodes.select("set_key", "copies", "example"), "set_key")
              .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
              .select("root", "set_key", "copies", "block", "blocks", F.col("example.doc_id").alias("example_id"),
                      F.col("example.text_key").alias("example_key")))
    texts = keyed.join(placed, keyed.doc_id.eqNullSafe(placed.example_id) & (keyed.text_key == placed.example_key))
    paired = texts.select("root", "set_key", "copies", "block", "text",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = (paired.select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           "set_key", "copies", "block", "text")
             .repartition(parts, "root", "low", "high").sortWithinPartitions("root", "low", "high"))
    verified = materialize(dealt.mapInArrow(_verify(threshold), "set_key bigint, links bigint, near bigint"), "verified")

    classes = components(verified.select("set_key", "near")).select(F.col("node").alias("set_key"), "root")
    linked = verified.groupBy("set_key").agg(F.sum("links").alias("links"))
    known = (nodes.select("set_key", "copies", F.col("example.doc_id").alias("first_id"))
             .join(classes, "set_key", "left").join(linked, "set_key", "left")
             .withColumn("root", F.coalesce("root", "set_key")))
    named = known.join(known.groupBy("root").agg(F.min("first_id").alias("class_id")), "root")
    return signed.join(named, "set_key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("root", F.xxhash64("doc_id", "text_key")).alias("class_key"))


def similarity_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return similar_texts(read_documents(spark, table_dir)).select("doc_id", "class_id", "n_links")


def drop_near_copies(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """One row of each class of near copies, with all its columns.

    The least id stays, a null id only if the class has no other. Of rows with
    equal id and text any one stays. Texts without words are not copies.
    """
    linked = materialize(similar_texts(documents).where("n_links > 0").groupBy(
        "class_key", F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key")).agg(
        F.count("*").alias("times")), "linked")
    place = F.struct(F.col("copy_id").isNull(), "copy_id", "copy_key")
    least = linked.groupBy("class_key").agg(F.min(place).alias("least"))
    judged = linked.join(least, "class_key").withColumn("stays", place == F.col("least"))
    key = free_name(documents, "text_key")
    keyed = documents.withColumn(key, F.xxhash64("text"))

    def rows_of(places: DataFrame, how: str) -> DataFrame:
        return keyed.join(places, keyed.doc_id.eqNullSafe(places.copy_id) & (keyed[key] == places.copy_key), how)

    single = rows_of(judged.where("NOT stays OR times > 1"), "left_anti")
    repeated = rows_of(judged.where("stays AND times > 1"), "left_semi").dropDuplicates(["doc_id", key])
    return single.unionByName(repeated).drop(key)
