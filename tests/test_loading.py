"""Item-level retries against a scripted index, and key ranges for parallel database reads."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from marquee.operators.loading import load_documents, through_transport
from marquee.plans import indexes as PI
from marquee.sources import catalog as SC
from oracle import data_dir


def scripted_transport(folder):
    """A made-up index: each id names its answers, one for each sending; requests are logged in ``folder``."""
    class Scripted:  # defined here so that it is sent to the workers by value
        def send(self, body):
            import uuid

            lines = body.rstrip("\n").split("\n")
            assert [json.loads(line)["id"] for line in lines[1::2]] == [json.loads(line)["index"]["_id"] for line in lines[0::2]]
            items = []
            for line in lines[0::2]:
                target = json.loads(line)["index"]
                seen = sum(target["_id"] in open(os.path.join(folder, name)).read().split("\n") for name in os.listdir(folder))
                status = (target["_id"].split("_")[1:] + ["201"] * 9)[seen]
                error = None if status in ("200", "201") else {"type": f"refused_{status}", "reason": "scripted"}
                if status != "lost":
                    items.append({"index": {**target, "status": int(status), "error": error}})
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as log:
                log.write("\n".join(json.loads(line)["index"]["_id"] for line in lines[0::2]))
            return json.dumps({"items": items})

    return Scripted()


def test_only_documents_refused_for_now_are_sent_again(spark, tmp_path):
    ids = ["a", "b_429", "c_503_429", "d_400", "e_429_404", "f_500_500_500_500", "g_429_429_429", "h_lost", "i_200"] + [
        f"x{i}" for i in range(40)]
    documents = spark.createDataFrame([("genre", i, json.dumps({"id": i})) for i in ids], "index_name string, id string, document string")
    requests = tmp_path / "requests"
    requests.mkdir()
    send = through_transport(scripted_transport(str(requests)), str(tmp_path / "responses"), max_docs=7)
    found = {r["id"]: tuple(r)[2:] for r in load_documents(documents, send, str(tmp_path / "load"), max_rounds=3).collect()}
    assert {i: found[i] for i in ids[:9]} == {
        "a": (1, 201, None, True), "b_429": (2, 201, None, True), "c_503_429": (3, 201, None, True),
        "d_400": (1, 400, "refused_400", False), "e_429_404": (2, 404, "refused_404", False),
        "f_500_500_500_500": (3, 500, "refused_500", False), "g_429_429_429": (3, 429, "refused_429", False),
        "h_lost": (1, None, None, False), "i_200": (1, 200, None, True)}
    sent = Counter(i for log in requests.iterdir() for i in log.read_text().split("\n"))
    assert sent == {i: outcome[0] for i, outcome in found.items()} and set(sent) == set(ids)
    assert all(len(log.read_text().split("\n")) <= 7 for log in requests.iterdir())
    rejects = {r["id"]: r for r in spark.read.parquet(str(tmp_path / "load" / "rejects")).collect()}
    assert set(rejects) == {i for i, outcome in found.items() if not outcome[3]}
    assert json.loads(rejects["d_400"]["document"]) == {"id": "d_400"} and rejects["d_400"]["error_type"] == "refused_400"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_ranges_hold_every_row_once_and_are_of_similar_size(spark, scale):
    cat = SC.read_catalog(spark, data_dir(scale))
    ranges = {}
    for r in PI.extract_key_ranges(spark, data_dir(scale), n=16).collect():
        ranges.setdefault(r["table_name"], []).append((r["range_no"], r["lower"], r["upper"]))
    for name in SC.TABLE_FIELDS:
        keys = [row[0] for row in cat.table(name).select(cat.table(name).columns[0]).collect()]
        numbers, lower, upper = zip(*sorted(ranges[name]))
        assert numbers == tuple(range(1, 17)) and lower[0] is None and upper[-1] is None
        assert lower[1:] == upper[:-1] and None not in lower[1:]
        held = Counter(i for key in keys for i in range(16)
                       if (lower[i] is None or key >= lower[i]) and (upper[i] is None or key < upper[i]))
        assert sum(held.values()) == len(keys)
        assert max(held.values(), default=0) <= 2 * len(keys) / 16 + max(Counter(keys).values(), default=0)


def test_database_tables_are_read_by_key_range(spark, odd, monkeypatch):
    cat = SC.read_catalog(spark, odd)
    cat = cat.replace(role=cat.role.where("false"))
    asked = []

    def answer(reader, url, table, predicates=None, properties=None):
        """Stands in for the database: answers the sample query, then each condition on its own."""
        asked.append((table, predicates))
        if predicates is None:
            name = table.split(" FROM ")[1].split(" ")[0]
            source = cat.table(name)
            return source.select(F.col(source.columns[0]).alias("key"))
        parts = [cat.table(table).where(condition) for condition in predicates]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    monkeypatch.setattr(DataFrameReader, "jdbc", answer)
    read = SC.read_catalog_jdbc(spark, "jdbc:none", {}, num_partitions=4)
    for name in SC.TABLE_FIELDS:
        expected = Counter(map(str, cat.table(name).collect()))
        assert Counter(map(str, read.table(name).collect())) == expected
    conditions = dict(a for a in asked if a[1])
    assert len(conditions["movies_filmwork"]) == 4 and conditions["movies_role"] == ["TRUE"]
    assert conditions["movies_person"][0].startswith("id < '")


def test_quotes_in_keys_stay_inside_the_condition():
    assert SC.range_predicates("id", ["a'b"]) == ["id < 'a''b'", "id >= 'a''b'"]
