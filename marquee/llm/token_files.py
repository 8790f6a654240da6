"""Token files with direct access to any token, stored as directly addressable codes.

Token ids are split into chunks of 8 bits. Level 0 holds the lowest chunk of
every id; a bitmap marks the ids that go on, and only those have a chunk on
level 1, and so on. Counts of set bits before every 64th position (the rank
directory) turn a position on one level into the position on the next, so any
token is read with a few lookups, without decoding its neighbours, while small
ids take one byte.

A token table is a Parquet table with one row per segment: the levels of some
consecutive documents, their ids and where each begins. Spark commits it as a
whole, on any storage it can write to.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marquee.llm.labels import read_documents
from marquee.session import materialize

#: A segment ends with the document that brings it to this many tokens.
SEGMENT_TOKENS = 500_000
#: Encoded words remembered by each Python worker.
CACHED_WORDS = 700_000
END_ID = 2

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("starts", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("levels", pa.list_(LEVEL))])
SEGMENT_DDL = ("part int, segment int, doc_ids array<bigint>, starts array<bigint>, n_tokens bigint, "
               "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), 64)))]) if len(more) else [0]
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": np.asarray(before, np.uint32).tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            break
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << 8
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], at: int) -> int:
    """The id at one position, read through the rank directories."""
    token = 0
    for depth, level in enumerate(levels):
        token |= level["chunks"][at] << (8 * depth)
        if not level["more"][at >> 3] >> (at & 7) & 1:
            break
        block = at >> 6
        word = int.from_bytes(level["more"][8 * block : 8 * block + 8], "little")
        rank = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
        at = rank + (word & ((1 << (at & 63)) - 1)).bit_count()
    return token


#: Words of ASCII and Latin-1 letters only, which normalisation leaves as they are but for case.
PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+").fullmatch
#: The tokenizer's own split pattern, for lower-case plain words.
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall


#: What a tokenizer file must declare for words to be encoded apart: lower case, white space dropped, the split above.
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "truncation": None,
    "padding": None,
}


def splits_words(tokenizer_json: str) -> bool:
    """Whether a tokenizer file declares exactly ``WORD_RULES`` and has no ordinary added tokens."""
    declared = json.loads(tokenizer_json)
    return (all(declared.get(name) == rule for name, rule in WORD_RULES.items())
            and declared["model"]["type"] == "BPE" and all(token["special"] for token in declared.get("added_tokens", [])))


class WordEncoder(dict):
    """Encodes texts with a tokenizer of the tokenizers library.

    One that follows ``WORD_RULES`` never joins anything across white space,
    so a word has the same ids in every text, and words repeat. New plain words go straight
    to the library's BPE model, piece by piece; all others take the
    tokenizer's whole way. Both memories are emptied when full. With any other
    tokenizer, the library encodes each text as a whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._merge = self._tokenizer.model.tokenize
        self._by_word = splits_words(tokenizer_json)
        self._pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return self._whole(text)
        words = text.encode().split()  # at ASCII white space
        if len(words) < 2:
            return self[words[0]] if words else b""
        return b"".join(itemgetter(*words)(self))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD(text):
            found = b"".join([self._pieces.get(piece) or self._piece(piece) for piece in PLAIN_PIECES(text.lower())])
        else:
            found = self._whole(text)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        # Byte-level tokenizers write the bytes of non-ASCII letters as characters of their own.
        spelled = piece if piece.isascii() else ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(piece)[0][0]
        if len(self._pieces) >= CACHED_WORDS:
            self._pieces.clear()
        self._pieces[piece] = found = array("I", [token.id for token in self._merge(spelled)]).tobytes()
        return found


#: One encoder for each tokenizer that a Python worker has met.
_encoders: dict[int, WordEncoder] = {}


def write_token_table(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``doc_id, text`` rows, end each with ``end_id``, and write them in order of ``doc_id``.

    Returns the table as read back. Null texts count as empty; repeated ids
    are ordered by text, null ids come first.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    shared, key = spark.sparkContext.broadcast(content), hash(content)
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value)
        encoder = _encoders[key]
        part, number = TaskContext.get().partitionId(), 0
        ids, doc_ids, starts, length = [], [], [], 0

        def finish() -> pa.RecordBatch:
            row = {"part": part, "segment": number, "doc_ids": doc_ids, "starts": starts, "n_tokens": length,
                   "levels": pack(np.frombuffer(b"".join(ids), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                starts.append(length)
                ids.append(encoder.encode(text.as_py() or "") + end)
                length += len(ids[-1]) // 4
                if length >= SEGMENT_TOKENS:
                    yield finish()
                    ids, doc_ids, starts, length, number = [], [], [], 0, number + 1
        if doc_ids:
            yield finish()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))
    return materialize(ordered.mapInArrow(segments, SEGMENT_DDL), "tokens")


def read_token_table(table: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the segments.

    ``start`` counts the tokens of all documents before it in the whole table.
    """
    sizes = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row for each written partition
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")
                                     .rowsBetween(Window.unboundedPreceding, -1))
    begins = (table.select("part", "segment", F.coalesce(in_part, F.lit(0)).alias("inside"))
              .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("inside")).alias("begin")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, starts = unpack(row["levels"]).astype("<u4"), np.array(row["starts"] + [row["n_tokens"]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(sums), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(sums), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "offset": pa.array(starts[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(starts), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    read = table.mapInArrow(documents, "part int, segment int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(begins, ["part", "segment"]).select(
        "doc_id", (F.col("begin") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_table_index(spark: SparkSession, table_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back and list where each document lies."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_table(write_token_table(read_documents(spark, table_dir), path))
