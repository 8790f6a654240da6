"""Quality classifier by attention-based multiple-instance learning.

Labels describe whole documents, but what makes a document bad may fill only
a part of it. Each document is therefore a bag of passages: every passage is
encoded, gated attention (tanh and sigmoid branches multiplied) learns from
the document labels how much each passage matters, and the weighted sum of
the passage encodings is scored.

A passage is described by its make-up rather than its vocabulary: shares of
letter cases, digits, symbols and punctuation, word lengths, line breaks and
repetition. That works alike in every language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labels import fold, labelled_sample, read_documents
from marquee.llm.words import RangeHasher, byte_class, chunks, find_words

PASSAGE_WORDS = 64

#: Kinds of bytes whose share of a passage is a feature.
BYTE_KINDS = (
    byte_class((65, 90)),  # upper-case letters
    byte_class((48, 57)),  # digits
    byte_class((44, 44), (46, 46), (58, 59)),  # , . : ;
    byte_class((33, 33), (63, 63)),  # ! ?
    byte_class((35, 38), (42, 42), (60, 60), (62, 62), (64, 64), (94, 94), (126, 126)),  # # $ % & * < > @ ^ ~
    byte_class((124, 124), (92, 92), (91, 91), (93, 93), (123, 123), (125, 125), (95, 95)),  # | \ [ ] { } _
    byte_class((10, 10)),  # line breaks
    byte_class((128, 255)),  # beyond ASCII
)
N_FEATURES = len(BYTE_KINDS) + 6


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    params: dict[str, np.ndarray]


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(features, text of each passage)``; a text without words has one all-zero passage."""
    rows, owners = [], []
    for chunk in chunks(texts):
        count = len(chunk.bounds) - 1
        words = find_words(chunk)
        per_text = np.bincount(words.text, minlength=count)
        passages = np.maximum(-(-per_text // PASSAGE_WORDS), 1)
        first = np.concatenate([[0], np.cumsum(passages)])
        x = np.zeros((first[-1], N_FEATURES))
        owners.append(np.repeat(np.arange(count), passages) + chunk.first)
        rows.append(x)
        if not len(words.text):
            continue
        position = np.arange(len(words.text)) - np.concatenate([[0], np.cumsum(per_text)])[words.text]
        passage = first[words.text] + position // PASSAGE_WORDS
        head = np.flatnonzero(np.diff(passage, prepend=-1))
        filled = passage[head]
        size = np.diff(np.append(head, len(passage)))
        begin, end = words.start[head], words.end[head + size - 1]
        length = np.maximum(end - begin, 1)
        for k, kind in enumerate(BYTE_KINDS):
            running = np.concatenate([[0], np.cumsum(kind[chunk.data], dtype=np.int64)])
            x[filled, k] = np.sqrt((running[end] - running[begin]) / length)
        hashes = RangeHasher(chunk.data, fold_case=True)(words.start, words.end)
        mean = lambda values: np.add.reduceat(values.astype(np.float64), head) / size
        width = words.end - words.start
        repeats = np.zeros(len(hashes), bool)
        repeats[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
        keyed = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        fresh = np.diff(keyed, prepend=keyed[:1] + np.uint64(1)) != 0
        x[filled, -6] = mean(repeats)
        x[filled, -5] = np.add.reduceat(fresh.astype(np.float64), head) / size
        x[filled, -4] = np.log(mean(width))
        x[filled, -3] = mean(width == 1)
        x[filled, -2] = np.log(size) / np.log(PASSAGE_WORDS)
        x[filled, -1] = 1  # has words
    if not rows:
        return np.zeros((0, N_FEATURES)), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(owners)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(x: np.ndarray, owner: np.ndarray, count: int, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    code = np.tanh(x @ p["encode"] + p["encode_bias"])
    content, gate = np.tanh(code @ p["content"]), _sigmoid(code @ p["gate"])
    logit = np.clip(content * gate @ p["attend"], -30, 30)
    attention = np.exp(logit)
    attention /= np.bincount(owner, attention, count)[owner]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))  # every text has a passage
    bag = np.add.reduceat(attention[:, None] * code, starts) if count else code
    return {"code": code, "content": content, "gate": gate, "attention": attention, "bag": bag,
            "score": _sigmoid(bag @ p["out"] + p["out_bias"])}


def train(texts: pa.Array, targets: np.ndarray, width: int = 16, steps: int = 300, rate: float = 0.02,
          decay: float = 1e-4, seed: int = 0) -> QualityModel:
    """Fit encoder, attention and scorer together on document labels, with Adam.

    Both classes weigh the same. Without texts of both classes the score is
    the constant share of good ones.
    """
    targets = np.asarray(targets, np.float64)
    rng = np.random.default_rng(seed)
    shapes = {"encode": (N_FEATURES, width), "encode_bias": (width,), "content": (width, width),
              "gate": (width, width), "attend": (width,), "out": (width,), "out_bias": ()}
    p = {k: rng.normal(0, 0.3, s) if not k.endswith("bias") else np.zeros(s) for k, s in shapes.items()}
    if len(np.unique(targets)) < 2:
        share = (targets.sum() + 0.5) / (len(targets) + 1)
        p |= {"out": np.zeros(width), "out_bias": np.array(np.log(share / (1 - share)))}
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), p)
    x, owner = passage_features(texts)
    mean, scale = x.mean(0), x.std(0) + 0.02
    x = (x - mean) / scale
    weight = np.where(targets > 0, 0.5 / targets.sum(), 0.5 / (1 - targets).sum())
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = _forward(x, owner, len(targets), p)
        error = weight * (f["score"] - targets)
        to_bag = error[:, None] * p["out"]
        to_code = f["attention"][:, None] * to_bag[owner]
        pull = (f["code"] * to_bag[owner]).sum(1)  # softmax: each passage against its bag's mean
        to_logit = f["attention"] * (pull - np.bincount(owner, f["attention"] * pull, len(targets))[owner])
        to_both = to_logit[:, None] * p["attend"]
        to_content = to_both * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_both * f["content"] * f["gate"] * (1 - f["gate"])
        to_code += to_content @ p["content"].T + to_gate @ p["gate"].T
        to_input = to_code * (1 - f["code"] ** 2)
        slope = {"out": f["bag"].T @ error, "out_bias": error.sum(), "attend": (f["content"] * f["gate"]).T @ to_logit,
                 "content": f["code"].T @ to_content, "gate": f["code"].T @ to_gate,
                 "encode": x.T @ to_input, "encode_bias": to_input.sum(0)}
        for k in p:
            g = slope[k] + decay * p[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, p)


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability that each text is of good quality; null and empty texts get the score of a text without words."""
    x, owner = passage_features(texts)
    return _forward((x - model.mean) / model.scale, owner, len(texts), model.params)["score"]


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000,
                max_bytes: int = 20_000, learnable: Column | None = None, **training) -> QualityModel:
    """Train on a bounded sample: ``per_class`` documents of each class, none over ``max_bytes``."""
    sample = labelled_sample(documents, labels, label, per_class, max_bytes, learnable).toArrow()
    sample = sample.sort_by([("target", "ascending"), ("text", "ascending")])
    return train(sample["text"], sample["target"].to_numpy(), **training)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Column expression: the probability that the text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document; one fold in four is held out of training."""
    documents = read_documents(spark, table_dir)
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    model = fit_quality(documents, labels, learnable=fold("doc_id", 4) != 2)
    scored = documents.select("doc_id", quality_score("text", model).alias("score"))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
