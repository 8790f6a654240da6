"""Toxicity classifier with counterfactual regularisation over identity terms.

A logistic model over the words of a text and their beginnings learns from
labelled documents. Labelled corpora mention some groups mostly in abusive
texts, and a plain classifier then condemns every mention of them. Training
therefore swaps each identity term found in a labelled text for the other
terms of its family and penalises the change of the score, so that neutral
mentions of any group score alike.

Features are presences, not counts: an insult in a long text weighs as much as
in a short one. That a feature occurs again in the same text counts once more,
since a single hit may be chance. A sparsity penalty keeps only the features
that tell the classes apart, and scoring looks up just those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labels import fold, free_name, labelled_sample, read_documents
from marquee.llm.words import RangeHasher, byte_class, chunks, find_words, mix

#: Everything but digits, letters and non-ASCII characters separates words.
SEPARATORS = ~byte_class((48, 57), (65, 90), (97, 122), (128, 255))
#: Byte lengths of the word beginnings used as features beside the whole word.
PREFIXES = (4, 5, 6, 7, 8)

#: Families of terms that may replace each other in a counterfactual.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrant", "refugee", "foreigner", "local"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted 64-bit feature hashes with their weights when present and when repeated."""

    features: np.ndarray
    weights: np.ndarray
    repeated: np.ndarray
    bias: float


def word_features(texts: pa.Array):
    """Yield ``(first text, number of texts, text of each feature, feature hash)`` by chunk."""
    for chunk in chunks(texts):
        words = find_words(chunk, SEPARATORS)
        hasher = RangeHasher(chunk.data, fold_case=True)
        of, found = [words.text], [hasher(words.start, words.end)]
        for n in PREFIXES:
            long = words.end - words.start >= n
            start = words.start[long]
            of.append(words.text[long])
            found.append(mix(hasher(start, start + n) + np.uint64(n)))
        yield chunk.first, len(chunk.bounds) - 1, np.concatenate(of), np.concatenate(found)


def _features_by_text(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text and how often each occurs."""
    out = []
    for _, count, of, found in word_features(texts):
        order = np.argsort(of, kind="stable")
        edges = np.searchsorted(of[order], np.arange(count + 1))
        out += [np.unique(found[order[a:b]], return_counts=True) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return out


def train(texts: pa.Array, targets: np.ndarray, identity_terms=IDENTITY_TERMS, fairness: float = 1.0,
          sparsity: float = 5e-4, max_features: int = 2000, steps: int = 400) -> ToxicityModel:
    """Fit the model on labelled texts.

    ``fairness`` weighs the squared score changes under identity swaps; 0
    gives the plain classifier. With one class only, or no texts, the model
    is a constant: the share of toxic texts.
    """
    targets = np.asarray(targets, np.float64)
    empty = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    share = (targets.sum() + 0.5) / (len(targets) + 1)
    if len(np.unique(targets)) < 2:
        return ToxicityModel(*empty, float(np.log(share / (1 - share))))
    bags = _features_by_text(texts)
    of = np.repeat(np.arange(len(bags)), [len(b) for b, _ in bags])
    names, index = np.unique(np.concatenate([b for b, _ in bags]), return_inverse=True)
    again = np.concatenate([n for _, n in bags]) > 1
    positive = np.bincount(index, targets[of], len(names))
    negative = np.bincount(index, 1 - targets[of], len(names))
    n1, n0 = targets.sum(), len(targets) - targets.sum()
    gap = np.abs(positive / n1 - negative / n0) / np.sqrt((positive / n1 + negative / n0) / 2 + 1 / len(targets))
    gap[positive + negative < 3] = 0
    terms = [[f for f, _ in _features_by_text(pa.array(family))] for family in identity_terms]
    term_hashes = np.concatenate([f for family in terms for f in family] or [empty[0]])
    chosen = np.sort(np.union1d(np.argsort(-gap, kind="stable")[:max_features],
                                np.flatnonzero(np.isin(names, term_hashes))))
    chosen = chosen[(positive + negative)[chosen] > 0]
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(bags), 2 * len(chosen)), np.float32)  # present, then repeated
    used = column[index] >= 0
    x[of[used], column[index[used]]] = 1
    used &= again
    x[of[used], column[index[used]] + len(chosen)] = 1

    # One row per (text with a term, other term of its family): the change of its features.
    selected = names[chosen]
    swaps, times = [], []
    for family in terms:
        rows = np.stack([np.isin(selected, f) for f in family]).astype(np.float32)
        for i, term in enumerate(family):
            has_all = np.bincount(of[np.isin(names, term)[index]], minlength=len(bags)) == len(term)
            present = int(has_all.sum())
            for j in range(len(family)):
                if present and i != j:
                    swaps.append(rows[j] - rows[i])
                    times.append(present / (len(family) - 1))
    swapped = np.zeros((len(swaps), 2 * len(chosen)), np.float32)
    if swaps:
        swapped[:, : len(chosen)] = swaps
    cost = np.array(times, np.float32) / len(bags)

    weight = np.where(targets > 0, 0.5 / n1, 0.5 / n0).astype(np.float32)
    goal = targets.astype(np.float32)
    curve = 0.25 * _largest_eigenvalue(x, weight) + 2 * fairness * _largest_eigenvalue(swapped, cost) + 0.25
    w = ahead = np.zeros(x.shape[1], np.float32)
    bias, t = 0.0, 1.0
    last_bias = bias_ahead = 0.0
    for _ in range(steps):  # accelerated proximal gradient
        error = weight * (_sigmoid(x @ ahead + np.float32(bias_ahead)) - goal)
        slope = x.T @ error
        if len(swaps):
            slope = slope + 2 * fairness * swapped.T @ (cost * (swapped @ ahead))
        new = ahead - slope / np.float32(curve)
        new = np.sign(new) * np.maximum(np.abs(new) - np.float32(sparsity / curve), 0)
        bias = bias_ahead - error.sum() / curve
        t, momentum = (1 + np.sqrt(1 + 4 * t * t)) / 2, (t - 1) / ((1 + np.sqrt(1 + 4 * t * t)) / 2)
        ahead, bias_ahead = new + np.float32(momentum) * (new - w), bias + momentum * (bias - last_bias)
        w, last_bias = new, bias
    once, repeated = w[: len(chosen)], w[len(chosen) :]
    kept = (once != 0) | (repeated != 0)
    return ToxicityModel(selected[kept], once[kept], repeated[kept], float(bias))


def _largest_eigenvalue(x: np.ndarray, weight: np.ndarray) -> float:
    """Of ``x.T @ diag(weight) @ x``, by power iteration, with some margin."""
    if not x.size:
        return 0.0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        size = np.linalg.norm(v)
        if size == 0:
            return 0.0
        v /= size
    return 1.1 * float(size)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; null and empty texts get the model's base rate."""
    logits = np.full(len(texts), model.bias)
    if len(model.features) == 0:
        return _sigmoid(logits)
    low = np.uint64(0xFFFFF)
    seen = np.zeros(int(low) + 1, bool)
    seen[(model.features & low).astype(np.int64)] = True
    for first, count, of, found in word_features(texts):
        maybe = seen[(found & low).astype(np.int64)]
        of, found = of[maybe], found[maybe]
        at = np.minimum(np.searchsorted(model.features, found), len(model.features) - 1)
        hit = model.features[at] == found
        pairs, times = np.unique(of[hit] * len(model.features) + at[hit], return_counts=True)
        feature = pairs % len(model.features)
        logits[first : first + count] += np.bincount(
            pairs // len(model.features),
            model.weights[feature] + np.where(times > 1, model.repeated[feature], 0), count)
    return _sigmoid(logits)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2000,
                 max_bytes: int = 20_000, learnable: Column | None = None, **training) -> ToxicityModel:
    """Train on a bounded sample: ``per_class`` documents of each class, none over ``max_bytes``."""
    sample = labelled_sample(documents, labels, label, per_class, max_bytes, learnable).toArrow()
    sample = sample.sort_by([("target", "ascending"), ("text", "ascending")])
    return train(sample["text"], sample["target"].to_numpy(), **training)


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Column expression: the probability that the text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document; one fold in three is held out of training."""
    documents = read_documents(spark, table_dir)
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    model = fit_toxicity(documents, labels, learnable=fold("doc_id", 3) != 1)
    scored = documents.select("doc_id", toxicity_score("text", model).alias("score"))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, documents: DataFrame, table_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents scoring under ``threshold``, with all their columns.

    The model learns from all labels of ``table_dir`` that belong to ``documents``.
    """
    model = fit_toxicity(documents, spark.read.parquet(f"{table_dir}/labels.parquet"))
    score = free_name(documents, "toxicity")
    return documents.withColumn(score, toxicity_score("text", model)).where(F.col(score) < threshold).drop(score)
