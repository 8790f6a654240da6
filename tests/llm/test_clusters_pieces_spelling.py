"""Clustering, piece encoding and spelling variants against brute force and the library.

All rows are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from marquee.llm import centroids, pieces, spelling

DOCUMENTS = "doc_id bigint, text string, word string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, cluster string"


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


# Clustering.


def brute_force_clusters(rows, k, rounds, seed):
    points = np.floor(np.array([v for _, v in rows], float) * centroids.SCALE).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest())
    middle = points[order[:k]].copy()

    def nearest():
        distances = ((points[:, None] - middle[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)  # argmin takes the first of equal ones

    for _ in range(rounds):
        cluster, _ = nearest()
        for j in set(cluster):
            middle[j] = points[cluster == j].sum(axis=0) // (cluster == j).sum()
    return nearest(), middle


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_equal_brute_force(spark, tmp_path, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-1.5, -0.01, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(count)]  # many ties
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    folder = write_table(spark, tmp_path, "embeddings", [(i, v, "clash") for i, v in rows + odd], EMBEDDINGS)
    got = {r["vec_id"]: r for r in centroids.embedding_clusters(spark, folder, k=8, dimensions=4).collect()}
    (cluster, distance), middle = brute_force_clusters(rows, 8, 3, 1)
    assert {i: (r["cluster"], r["distance"]) for i, r in got.items()} == {
        i: (cluster[n], distance[n]) for n, (i, _) in enumerate(rows)}
    for r in got.values():
        assert r["inertia"] == distance.sum() and r["cluster_inertia"] == distance[cluster == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middle[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_repeated_null_and_no_ids(spark, tmp_path):
    rows = [(None, [0.5] * 4, ""), (1, [0.5] * 4, ""), (1, [0.5] * 4, ""), (2, [-3.0e30] * 4, "")]
    found = centroids.embedding_clusters(spark, write_table(spark, tmp_path / "a", "embeddings", rows, EMBEDDINGS), dimensions=4)
    assert Counter(r["vec_id"] for r in found.collect()) == Counter({1: 2, 2: 1, None: 1})
    empty = write_table(spark, tmp_path / "b", "embeddings", [], EMBEDDINGS)
    assert centroids.embedding_clusters(spark, empty, dimensions=4).count() == 0


# Pieces.


def model_content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def random_texts(count):
    rng = random.Random(5)
    signs = list("ab cd  ▁▁eé日本\n\t.,'12 \x00́ß👍🏽thingＡ①ﬁ　 ½カﾞ") + ["ation", "<s>"]
    return ["".join(rng.choices(signs, k=rng.choice([0, 1, 2, 5, 20, 90]))) for _ in range(count)]


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "identity"])
@pytest.mark.parametrize("shrink", [False, True])
def test_pieces_and_spans_equal_the_library(rule, shrink):
    model = model_format.ModelProto.FromString(model_content())
    if rule:
        compiled = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        model.normalizer_spec.CopyFrom(model_format.NormalizerSpec.FromString(compiled))
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = shrink
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    codec = pieces.PieceCodec(model.SerializeToString())
    for text in random_texts(1500):
        expected = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(*(part.tolist() for part in codec.encode(text)))) == expected, repr(text)


def test_models_with_other_rules_are_refused():
    model = model_format.ModelProto.FromString(model_content())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError):
        pieces.PieceCodec(model.SerializeToString())


def test_piece_digests_of_odd_texts(spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_proto=model_content())
    texts = [None, "", " ", "\n", "word " * 20_000, "x" * 50_000, "same", "same", *random_texts(100)]
    folder = write_table(spark, tmp_path, "documents", [(i, text, "clash") for i, text in enumerate(texts)], DOCUMENTS)
    found = pieces.piece_digests(spark, folder)
    assert found._jdf.queryExecution().executedPlan().toString().count("encode(") <= 2  # one node, named twice
    for row in found.collect():
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


# Spelling variants.


def brute_force_variants(documents, every):
    counts = Counter()
    for i, text in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            at = zlib.crc32(f"{i}:{run}".encode())
            if at % every == 0:
                run = run[: at % len(run)] + run[at % len(run) + 1 :]
            counts[run] += 1
    n = {word: count for word, count in counts.items() if len(word) >= 7 and count >= 2}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    partners = {word: [other for other in n if near(word, other)] for word in n}
    best = {word: min(others, key=lambda o: (-n[o], o)) for word, others in partners.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= 10 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), count, len(partners[word]), n.get(form.get(word))) for word, count in n.items()}


@pytest.mark.parametrize("every", [3, 31])
def test_variants_equal_brute_force(spark, tmp_path, every):
    rng = random.Random(2)
    words = ["committee", "comittee", "committees", "Éclairage", "éclairage", "naïvety", "separate", "seperate", "short",
             "aaaaaaa", "aaaaaaaa", "aaaaaab", "baaaaaa", "abababa", "bababab", "ÿÿÿÿÿÿÿ", "straße×÷x"]
    weights = [400, 20, 9, 30, 3, 30, 300, 12, 50, 300, 20, 2, 30, 9, 9, 4, 9]
    documents = [(i, " ".join(rng.choices(words, weights, k=60)) + rng.choice([".", "_x", "1"])) for i in range(60)]
    documents += [(70, None), (71, ""), (72, "committee" * 4000), (73, "committee" * 4000), (74, "seperate " * 3000)]
    folder = write_table(spark, tmp_path, "documents", [(i, t, "clash") for i, t in documents], DOCUMENTS)
    found = spelling.spelling_variants(spark, folder, error_every=every).collect()
    assert {tuple(row) for row in found} == brute_force_variants(documents, every)
    assert len({row["word"] for row in found}) == len(found)


def test_forms_are_followed_to_the_last(spark):
    counts = [("abcdefg", 2), ("abcdefh", 20), ("abcdeih", 200), ("abcdjih", 2000), ("abckjih", 20_000), ("ablkjih", 200_000)]
    found = {r["word"]: r for r in spelling.group_variants(spark.createDataFrame(counts, "word string, n bigint")).collect()}
    assert {r["root"] for r in found.values()} == {"ablkjih"}
    assert found["abcdefg"]["form"] == "abcdefh" and found["ablkjih"]["form"] is None


def test_no_words_give_no_variants(spark, tmp_path):
    assert spelling.spelling_variants(spark, write_table(spark, tmp_path, "documents", [], DOCUMENTS)).count() == 0


def test_crowded_trie_finds_all_near_words():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abch", k=8)) for _ in range(700)})
    trie = spelling.CountTrie()
    found = set()
    for word in words:
        counts = [sum(ord(c) % spelling.LOWER_GROUPS == g for c in word) for g in range(spelling.LOWER_GROUPS)]
        leaves = []
        trie.search(counts, 1, 1, leaves)
        found |= {(entry.word, word) for leaf in leaves for entry in leaf if spelling.one_edit_apart(entry.word, word)}
        trie.add(spelling.Entry(word, 2, -1, counts, "", ""))
    assert trie.children
    assert found == {(a, b) for a in words for b in words if a < b and sum(x != y for x, y in zip(a, b)) == 1}
