"""SentencePiece encoding that knows where in the text every piece came from.

A model first rewrites a text: its compiled character map replaces the longest
entry found at each position, spaces become ``▁``, and one more ``▁`` goes in front.
The rewriting is recorded as a list that gives, for each byte of the result, the
byte of the original text it stems from. Pieces are merged on the rewritten text,
and that list projects their borders back, so each piece comes with the span of
original bytes it stands for.

The library merges the rewritten text. The lengths of its pieces add up to places
in that text, so spans cost two array lookups per piece.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as model_format

from marquee.llm.labels import read_documents

SPACE = "▁"

#: Bytes of a UTF-8 character by its first byte; 0 for a byte that continues one.
CHARACTER_WIDTHS = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10])


class CharacterMap:
    """A compiled character map: a double-array trie of entries, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self._replacements = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest entry that ``data`` holds at ``at``."""
        found, node = None, self._child(0)
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self._units[node]
            if unit & 0x800000FF != data[end]:  # the unit belongs to another parent
                break
            node = self._child(node)
            if unit & 0x100:  # an entry ends here; its value follows
                found = self._units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start = found[0]
        return self._replacements[start : self._replacements.index(0, start)], found[1]

    def _child(self, node: int) -> int:
        unit = self._units[node]
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


class PieceCodec:
    """Encodes and decodes with a SentencePiece model's content.

    Models that spell unknown characters in bytes are supported, without pieces
    defined by the user; any other model raises a ValueError.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        kinds = model_format.ModelProto.SentencePiece
        self._rules = proto.normalizer_spec
        if (not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix
                or not self._rules.escape_whitespaces or any(p.type == kinds.USER_DEFINED for p in proto.pieces)):
            raise ValueError("only models with byte fallback and without pieces defined by the user are supported")
        self._map = CharacterMap(self._rules.precompiled_charsmap)
        self._lengths = np.array([len(piece.piece.encode()) for piece in proto.pieces], np.int32)
        self._bytes = np.array([int(piece.piece[3:5], 16) if piece.type == kinds.BYTE else -1 for piece in proto.pieces])
        self._library = SentencePieceProcessor(model_proto=model)
        self._merger = self._merging_model(proto)

    @staticmethod
    def _merging_model(proto) -> SentencePieceProcessor:
        """The library's merging alone: the same pieces, but texts are taken as rewritten already."""
        plain = model_format.ModelProto()
        plain.CopyFrom(proto)
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        return SentencePieceProcessor(model_proto=plain.SerializeToString())

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The rewritten text, and the original byte offset of each of its bytes and of its end."""
        if not self._map and not self._rules.remove_extra_whitespaces:
            original = np.frombuffer(text.encode(), np.uint8)
            origins = np.repeat(np.arange(len(original), dtype=np.int32), np.where(original == 32, len(SPACE.encode()), 1))
            rewritten = text.replace(" ", SPACE)
        else:
            rewritten, origins = self._rewrite(text.encode())
        if not rewritten:
            return "", np.zeros(1, np.int32)
        first, end = origins[:1], [len(text.encode())]
        if self._rules.remove_extra_whitespaces:
            trimmed = rewritten.rstrip(SPACE)
            if not trimmed:
                return "", np.zeros(1, np.int32)
            kept = len(trimmed.encode())
            end = origins[kept : kept + 1] if kept < len(origins) else end
            rewritten, origins = trimmed, origins[:kept]
        if self._rules.add_dummy_prefix:
            rewritten, origins = SPACE + rewritten, np.concatenate([np.repeat(first, len(SPACE.encode())), origins])
        return rewritten, np.concatenate([origins, end]).astype(np.int32)

    def _rewrite(self, data: bytes) -> tuple[str, np.ndarray]:
        """Apply the character map from left to right; runs of spaces shrink to one if the model says so."""
        out, origins, at, after_space = [], [], 0, self._rules.remove_extra_whitespaces
        while at < len(data):
            width = CHARACTER_WIDTHS[data[at]]
            new, width = (self._map and self._map.longest(data, at)) or (data[at : at + width], width)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                after_space = self._rules.remove_extra_whitespaces and new.endswith(b" ")
                new = new.replace(b" ", SPACE.encode())
                out.append(new)
                origins += [at] * len(new)
            at += width
        return b"".join(out).decode(), np.array(origins, np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces, and the byte offsets in the text where each starts and ends.

        The ``▁`` put in front of a text has no bytes of its own. Of the byte
        pieces that spell one character, the last has its span and the others are empty.
        """
        rewritten, origins = self.normalize(text)
        ids = self._merger.encode(rewritten, return_type="numpy")
        lengths, spelled = self._lengths[ids], self._bytes[ids]
        if spelled.max(initial=-1) >= 0:
            lengths[spelled >= 0] = 0
            first = np.flatnonzero((spelled >= 0) & (CHARACTER_WIDTHS[spelled] > 0))
            widths = CHARACTER_WIDTHS[spelled[first]]
            lengths[first + widths - 1] = widths
        borders = origins[np.concatenate([[0], np.cumsum(lengths)])]
        return ids, borders[:-1], borders[1:]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        return self._library.decode(ids)


_codecs: dict[int, PieceCodec] = {}


def _codec(model) -> PieceCodec:
    """The codec of a broadcast model, built once in each Python worker."""
    key, content = model.value
    if key not in _codecs:
        _codecs[key] = PieceCodec(content)
    return _codecs[key]


class SentencePieces:
    """Column functions for one model file, read here and sent to the executors once."""

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as file:
            content = file.read()
        self._model = spark.sparkContext.broadcast((hash(content), content))

    def encode(self, text: str | Column, decode: bool = False) -> Column:
        """``ids``, ``starts`` and ``ends``: a text's pieces and their spans of original bytes.

        With ``decode``, also ``decoded``: the text that the ids give back. Null
        counts as empty and gives empty lists.
        """
        model = self._model

        @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * decode)
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(model)
            encoded = [codec.encode(text.as_py() or "") for text in texts]
            bounds = pa.array(np.cumsum([0] + [len(ids) for ids, _, _ in encoded], dtype=np.int32))
            parts = zip(*encoded) if encoded else [()] * 3
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int32), *part]))) for part in parts]
            if decode:
                lists.append(pa.array([codec.decode(ids) for ids, _, _ in encoded], pa.string()))
            return pa.StructArray.from_arrays(lists, ["ids", "starts", "ends", "decoded"][: len(lists)])

        # Taken for deterministic, it could run again for each use of its result.
        return encode.asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The text that piece ids stand for; null gives null."""
        model = self._model

        @F.arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            codec = _codec(model)
            return pa.array([codec.decode(np.asarray(x.values)) if x.is_valid else None for x in lists], pa.string())

        return decode(ids)


def piece_digests(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again; piece counts and digests of both."""
    pieces = SentencePieces(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = read_documents(spark, table_dir).select("doc_id", pieces.encode("text", decode=True).alias("pieces"))
    return encoded.select("doc_id", "pieces.*").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
