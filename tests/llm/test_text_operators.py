"""Text operators on small tables built here, against brute force and exact round trips.

All texts are made up for the tests; odd rows hold nulls, empty texts, repeats and a clashing column name.
"""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import byte_bpe, decontaminate, jaccard, lines, quality, rules, sharding, token_files, toxicity

SCHEMA = "doc_id bigint, text string, text_key string"
WORDS = np.random.default_rng(1).choice(["river", "stone", "Ärger", "lamp", "of", "the", "quiet", "moss", "x9", "déjà"], 4000)


def prose(start, n):
    return " ".join(f"{w}{(start + i) % 97 if i % 3 == 0 else ''}" for i, w in enumerate(WORDS[start : start + n]))


ROWS = [
    (1, prose(0, 120)), (2, prose(0, 120)), (3, prose(0, 119) + " changed"), (4, prose(500, 200)), (5, None), (6, ""),
    (7, "   \n\t"), (None, prose(900, 80)), (8, prose(1200, 60)), (8, prose(1200, 60)), (9, "one two"),
    (10, "Intro line.\n" + prose(2000, 15) + "\nshort\nTail."), (11, "Other start.\n" + prose(2000, 15) + "\nshort\nEnd."),
    (12, "the same words again and the same words again"), (13, prose(3000, 30) + " " + prose(500, 90)),
    (14, "word " * 30000), (15, "a'S b’s 12345 !!?? 日本語 <|endoftext|>   x\r\n\r\n  y"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_equals_tiktoken_and_decodes_back(spark, documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(spark, path)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(path, "rb") as file:
        ranks = byte_bpe.BytePairCodec(file.read()).ranks
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = documents.select("text", bpe.encode("text").alias("ids")).select("*", bpe.decode("ids").alias("bytes")).collect()
    for row in found:
        assert row["ids"] == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]).decode() == (row["text"] or "")
    assert empty.select(bpe.encode("text")).count() == 0


def test_token_table_gives_back_every_document(spark, documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = token_files.read_token_table(token_files.write_token_table(documents, path)).orderBy("start").collect()
    at = 0
    for row, (_, text) in zip(rows, sorted(ROWS, key=lambda r: (r[0] or 0, r[1] or "")), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (at, len(ids))
        at += len(ids)
    assert token_files.read_token_table(token_files.write_token_table(empty, path)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000])
def test_packed_ids_are_read_whole_and_one_by_one(n):
    ids = np.random.default_rng(n).choice([3, 255, 256, 40_000, 2**25], n).astype(np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_at(levels, i) for i in range(n)] == ids.tolist()


@pytest.mark.parametrize("n", [0, 1, 2, 3, 17, 1000, 1009])
def test_feistel_shuffle_is_a_permutation_with_an_inverse(spark, n):
    shuffle = sharding.FeistelShuffle(n, seed=5)
    rows = spark.range(n).select("id", shuffle.forward(sharding.F.col("id")).alias("place"))
    rows = rows.select("*", shuffle.backward(sharding.F.col("place")).alias("back")).collect()
    assert sorted(r["place"] for r in rows) == list(range(n))
    assert all(r["back"] == r["id"] for r in rows)


def test_shards_are_even_and_slots_have_no_gaps(documents, empty):
    rows = sharding.shuffled_shards(documents.select("doc_id", "text"), ["doc_id", "text"], 4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(rows) == len(ROWS)
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.shuffled_shards(empty, ["doc_id"], 4).count() == 0


def test_text_measures_match_brute_force(documents, empty):
    expected = []
    for doc_id, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        expected.append((doc_id or 0, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(covered)))
    measures = rules.text_measures(documents).collect()
    found = [(r["doc_id"] or 0, r["n_words"], r["word_chars"], r["n_symbols"], r["n_repeat_words"]) for r in measures]
    assert sorted(found) == sorted(expected)
    assert rules.with_quality_probability(rules.text_measures(empty)).count() == 0


def test_label_model_finds_the_rules_that_agree():
    _, evidence = rules.vote_evidence([((1, 1, 1), 800), ((-1, -1, 1), 150), ((-1, -1, -1), 50)])
    assert evidence[0][-1] < -1 and evidence[1][-1] < -1 and evidence[0][0] == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_brute_force(spark, documents, empty):
    items = [(1, prose(505, 40).upper().replace("Ä", "Ä")), (2, "one two"), (3, None), (4, ""), (5, prose(0, 13)), (6, "word"), (7, prose(3500, 50))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in decontaminate.contamination(documents, benchmark).collect())
    expected = Counter()
    for doc_id, text in ROWS:
        words, hit, of = words_of(text), set(), set()
        for item, item_text in items:
            item_words = words_of(item_text)
            n = min(13, len(item_words))
            windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    of.add(str(item))
        expected[doc_id, len(words), len(hit), tuple(sorted(of))] += 1
    assert found == expected
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_similarity_join_links_near_copies_only(documents, empty):
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard.similar_texts(documents).collect()}
    assert found[1] == found[2] == found[3] == (1, 2)
    assert found[8] == (8, 1)
    assert all(found[i] == (i, 0) for i in (4, 5, 6, 7, 9, 13, 14))
    assert jaccard.similar_texts(empty).count() == 0


def test_copied_runs_go_and_first_occurrences_stay(documents, empty):
    found = {r["doc_id"]: r for r in lines.without_copied_lines(documents).collect()}
    texts = dict(ROWS)
    assert found[1]["text"] == texts[1] and found[2]["text"] == ""
    assert found[10]["text"] == texts[10] and found[11]["text"] == "Other start.\nEnd."
    assert found[5]["text"] is None and found[6]["text"] == "" and found[1]["text_key"] == "clash"
    assert lines.without_copied_lines(empty).count() == 0


def test_quality_model_tells_junk_from_prose():
    good, bad = [prose(i * 30, 70) for i in range(60)], [prose(i * 30, 70).replace(" ", "*** ") for i in range(60)]
    model = quality.train(pa.array(good[:40] + bad[:40]), [1] * 40 + [0] * 40, steps=100)
    scores = quality.score_texts(pa.array(good[40:] + bad[40:] + ["", None]), model)
    assert (scores[:20] > 0.7).all() and (scores[20:40] < 0.3).all() and ((scores >= 0) & (scores <= 1)).all()


def test_identity_swaps_hardly_change_a_regularised_score():
    """Made-up sentences in which one group is mentioned mostly in abusive ones."""
    toxic = [f"{prose(i * 20, 8)} {'muslim' if i % 4 else 'christian'} {'idiot' if i % 3 else ''}" for i in range(60)]
    clean = [f"{prose(i * 20 + 7, 8)} {'christian' if i % 4 else 'muslim'} friend" for i in range(60)]
    texts, targets = pa.array(toxic + clean), np.array([1] * 60 + [0] * 60)

    def gap(fairness):
        model = toxicity.train(texts, targets, fairness=fairness, sparsity=1e-4)
        a, b = toxicity.score_texts(pa.array(["a muslim neighbour", "a christian neighbour"]), model)
        assert (toxicity.score_texts(pa.array(["you idiot"]), model) > 0.5).all()
        return abs(a - b)

    assert gap(20.0) < 0.5 * gap(0.0)
    assert hashlib.sha256(toxicity.score_texts(pa.array(["", None]), toxicity.train(texts, targets)).tobytes())


def copied_by_brute_force(rows, min_bytes):
    """Lines of every run of ``min_bytes`` that has an equal one earlier, apart from it."""
    seen, copied = {}, {}
    texts = {i: t.split("\n") for i, t in rows}
    for doc_id in sorted(texts):
        held = texts[doc_id]
        for start in range(len(held)):
            for end in range(start + 1, len(held) + 1):
                run = tuple(held[start:end])
                if len("\n".join(run).encode()) + 1 < min_bytes:
                    continue
                first = seen.setdefault(run, (doc_id, start))
                if first[0] != doc_id or first[1] + len(run) <= start:
                    copied.setdefault(doc_id, set()).update(range(start, end))
    return copied


def test_copied_runs_of_every_length_match_brute_force(spark):
    random = np.random.default_rng(11)
    pool = ["", "é", "ab", "twelve bytes", "a line of twenty byt", "this line has exactly thirty b", "x" * 49, "y" * 60]
    rows = [(i, "\n".join(random.choice(pool + [f"own {i}"] * 3, random.integers(1, 14)))) for i in range(250)]
    rows += [(900, "\n".join(["this line has exactly thirty b"] * 3)), (901, "\n" * 200)]  # runs that overlap themselves
    found = lines.copied_lines(spark.createDataFrame(rows + rows[:20], "doc_id bigint, text string").repartition(5)).collect()
    assert all(len(r["copied"]) == len(set(r["copied"])) for r in found)
    assert {r["doc_id"]: set(r["copied"]) for r in found} == copied_by_brute_force(rows, lines.MIN_BYTES)


def test_one_row_of_each_class_of_near_copies_stays(spark, documents, empty):
    rows = [(None, prose(100, 90)), (None, prose(100, 90)), (3, prose(300, 90)), (3, prose(300, 90)), (None, prose(300, 90)),
            (4, prose(300, 89)), (5, prose(700, 90)), (6, ""), (6, ""), (7, None), (None, prose(1500, 70))]
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(4)
    kept = [(r["doc_id"], r["text"]) for r in jaccard.drop_near_copies(spark, table, "").collect()]
    expected = [rows[0], rows[2], rows[6], rows[7], rows[8], rows[9], rows[10]]
    assert sorted(kept, key=repr) == sorted(expected, key=repr)
    assert jaccard.drop_near_copies(spark, empty, "").count() == 0


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_the_library_for_every_kind_of_tokenizer(name, by_word):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    encoder = token_files.WordEncoder(content)
    assert token_files.splits_words(content) == by_word
    for text in [t or "" for _, t in ROWS] + [" Two  Words ", "It's\tHERE now"]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
