"""Byte-level BPE encoding and decoding in linear time.

Byte-pair encoding merges the pair of neighbouring tokens with the lowest rank
until none is left. The result can be found without merging: a sequence of
tokens is the encoding of its bytes exactly if every two neighbours are
*compatible*, that is, merging would never join anything across their border.
The encoder therefore takes the longest token at each position (found in an
Aho-Corasick library's trie over the bytes, mapped to Latin-1 text), steps back to a shorter one when neighbours are incompatible,
and remembers positions that cannot start a valid rest.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labels import read_documents

#: The split pattern of the rank files; each match is encoded on its own.
#: (Alternatives that cannot start alike may stand in any order; frequent ones come first.)
PATTERN = (r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Splits at white space only, much faster; every match holds whole matches of PATTERN.
COARSE_PATTERN = r" ?\S+|\s+(?!\S)|\s+"
#: White space to Python, but not to PATTERN.
SEPARATOR_CODES = "[\x1c-\x1f]"

#: Encoded pieces remembered by each Python worker.
CACHED_PIECES = 400_000


class BytePairCodec:
    """Encodes and decodes with the merge ranks of a ``.tiktoken`` file's content."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = dict.fromkeys(range(max(self.ranks.values()) + 1), b"") | {r: t for t, r in self.ranks.items()}
        self.widths = np.array([len(token) for token in tokens.values()])
        self._offsets = np.cumsum(self.widths) - self.widths
        self._table = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self._parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._longest: dict[bytes, bytes | None] = {}
        self._compatible: dict[tuple[bytes, bytes], bool] = {}
        self._pieces = _Pieces(self.encode_piece)
        self._find = regex.compile(PATTERN).findall
        self._runs = _Pieces(self._encode_run)
        self._find_runs = re.compile(COARSE_PATTERN).findall
        self._odd = re.compile(SEPARATOR_CODES).search
        self._automaton = ahocorasick.Automaton()
        self._reachable = {token for token in self.ranks if len(token) == 1 or self.parts(token)}
        self._widest = max(map(len, self._reachable), default=1)
        for token in self._reachable:
            self._automaton.add_word(token.decode("latin-1"), len(token))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as unsigned 32-bit integers."""
        if self._odd(text):
            return np.frombuffer(self._encode_run(text), np.uint32)
        runs = self._find_runs(text)
        ids = itemgetter(*runs)(self._runs) if runs else b""  # one lookup call for all runs
        return np.frombuffer(b"".join(ids) if len(runs) > 1 else ids, np.uint32)

    def _encode_run(self, run: str) -> bytes:
        pieces = self._find(run)
        return self._pieces[pieces[0]] if len(pieces) == 1 else b"".join([self._pieces[piece] for piece in pieces])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes that the ids stand for, as an array of byte values."""
        width = self.widths[ids]
        ends = np.cumsum(width)
        return self._table[np.repeat(self._offsets[ids] - (ends - width), width) + np.arange(width.sum())]

    def encode_piece(self, text: str) -> bytes:
        """Ids of one match of the split pattern, as unsigned 32-bit integers."""
        piece = text.encode()
        if piece in self.ranks:
            return array("I", (self.ranks[piece],)).tobytes()
        letters, widest, reach = piece.decode("latin-1"), self._widest, self._automaton.longest_prefix
        out: list[bytes] = []
        dead = bytearray(len(piece) + 1)
        at, token = 0, self.at_most(piece[: reach(letters[:widest])])
        while at < len(piece):
            while token and (dead[at + len(token)] or out and not self.compatible(out[-1], token)):
                token = self.shorter(token)
            if token:
                out.append(token)
                at += len(token)
                token = self.at_most(piece[at : at + reach(letters[at : at + widest])])
            elif out:
                dead[at] = 1
                last = out.pop()
                at -= len(last)
                token = self.shorter(last)
            else:
                raise ValueError("the ranks do not cover all bytes")
        return array("I", map(self.ranks.__getitem__, out)).tobytes()

    def at_most(self, start: bytes) -> bytes | None:
        """The longest reachable token that ``start`` begins with; ``start`` begins some token itself."""
        if start not in self._longest:
            self._longest[start] = next((start[:n] for n in range(len(start), 0, -1)
                                         if start[:n] in self._reachable), None)
        return self._longest[start]

    def shorter(self, token: bytes) -> bytes | None:
        """The longest reachable token that is a proper beginning of ``token``."""
        return self.at_most(token[:-1])

    def parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None if merging its bytes gives something else."""
        if token not in self._parts:
            pieces = [token[i : i + 1] for i in range(len(token))]
            while len(pieces) > 2:
                joined = [self.ranks.get(a + b, len(self.ranks) + 256) for a, b in zip(pieces, pieces[1:])]
                i = min(range(len(joined)), key=joined.__getitem__)
                if pieces[i] + pieces[i + 1] not in self.ranks:
                    break
                pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            self._parts[token] = tuple(pieces) if len(pieces) == 2 else None
        return self._parts[token]

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens gives back these two tokens.

        While merging builds ``left``, its last part is first a byte, then
        ever longer tokens, each existing until the merge that swallows it;
        so does the first part of ``right``. The border holds unless two
        parts that exist at the same time have a merge that comes before
        both of them are swallowed. Among equal ranks the leftmost is first.
        """
        known = self._compatible.get((left, right))
        if known is None:
            endings, beginnings = self._lives(left, 1), self._lives(right, 0)
            known = not any(
                born_a < gone_b and born_b < gone_a and (rank := self.ranks.get(a + b)) is not None
                and rank < gone_a and rank <= gone_b
                for a, born_a, gone_a in endings for b, born_b, gone_b in beginnings)
            if len(self._compatible) >= 4 * CACHED_PIECES:
                self._compatible.clear()
            self._compatible[left, right] = known
        return known

    def _lives(self, token: bytes, side: int) -> list[tuple[bytes, float, float]]:
        """Outer parts of a token on one side: the part, the rank that makes it, the rank that swallows it."""
        lives, gone = [], float("inf")
        while len(token) > 1:
            lives.append((token, self.ranks[token], gone))
            gone = self.ranks[token]
            token = self.parts(token)[side]
        return [*lives, (token, -1, gone)]


class _Pieces(dict):
    """Encoded pieces by text; emptied when full, so memory stays bounded."""

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


_codecs: dict[int, BytePairCodec] = {}


def _codec(rank_file) -> BytePairCodec:
    """The codec of a broadcast rank file, built once in each Python worker."""
    if rank_file.value[0] not in _codecs:
        _codecs[rank_file.value[0]] = BytePairCodec(rank_file.value[1])
    return _codecs[rank_file.value[0]]


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)))


class ByteBpe:
    """Column functions for one rank file, read here and sent to the executors once."""

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            content = file.read()
        self._file = spark.sparkContext.broadcast((hash(content), content))

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text; null counts as empty and gives no ids."""
        file = self._file

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(file)
            return _id_lists([codec.encode(text.as_py() or "") for text in texts])

        return encode(text)

    def round_trip(self, text: str | Column) -> Column:
        """``ids`` of a text and the ``bytes`` they stand for, in one pass; null counts as empty."""
        file = self._file

        @F.arrow_udf("ids array<int>, bytes binary")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = _codec(file)
            ids = [codec.encode(text.as_py() or "") for text in texts]
            decoded = pa.array([codec.decode(x).tobytes() for x in ids], pa.binary())
            return pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "bytes"])

        # Taken for deterministic, it could run again for each use of its result.
        return encode_and_decode.asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that the token ids stand for; null gives null."""
        file = self._file

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            codec = _codec(file)
            return pa.array([codec.decode(np.asarray(x.values)).tobytes() if x.is_valid else None for x in lists],
                            pa.binary())

        return decode(ids)


def byte_bpe_digests(spark: SparkSession, table_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again; token counts and digests of both."""
    bpe = ByteBpe(spark, rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = read_documents(spark, table_dir).select("doc_id", bpe.round_trip("text").alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, documents: DataFrame, table_dir: str,
                     rank_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every document, ready for training."""
    bpe = ByteBpe(spark, rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = documents.select("doc_id", bpe.encode("text").alias("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")
