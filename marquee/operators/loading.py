"""Load documents into a search index that may refuse some of them for a while.

One bulk request carries many documents, and each gets its own answer. Only those
refused for a passing reason (an overloaded or failing node) are sent again; the
documents around them are not. Whatever else is refused is set aside with its error.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.bulk import SUCCESS_STATUSES, bulk_items, bulk_payloads, send_bulk
from marquee.operators.links import rows_with_keys
from marquee.session import TABLE_OPTIONS, ScratchTables

MAX_ROUNDS = 5
#: Takes the documents still to be sent and the number of the round; returns
#: ``(index_name, id, status, error_type)`` for those that got an answer.
Sender = Callable[[DataFrame, int], DataFrame]


def through_transport(transport, folder: str, max_docs: int = 500) -> Sender:
    """A sender that posts bulk requests and keeps the raw responses of each round under ``folder``."""
    def send(documents: DataFrame, round_no: int) -> DataFrame:
        path = os.path.join(folder, f"round={round_no}")
        # Written once, since every action on the result would send again.
        send_bulk(bulk_payloads(documents), transport, max_docs=max_docs).write.options(**TABLE_OPTIONS).mode("overwrite").parquet(path)
        responses = documents.sparkSession.read.parquet(path).select(
            F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("string").alias("index_name"),
            F.lit(None).cast("timestamp").alias("sent_at"), "body")
        return bulk_items(responses).select("index_name", F.col("doc_id").alias("id"), "status", "error_type")

    return send


def load_documents(documents: DataFrame, send: Sender, folder: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Send ``(index_name, id, document)`` rows until each is loaded or rejected, once.

    Status 200 or 201 loads a document. After 429, or 500 and above, it is sent
    again in the next round. Any other status, no answer, or a failure in the
    last round rejects it. Rejected documents are written to ``folder/rejects``
    with their last error before ``folder/outcomes``, whose presence tells that
    the load is complete. Returns the outcomes:
    ``(index_name, id, sendings, status, error_type, loaded)``.
    """
    status = F.col("status")
    refused_for_now = F.coalesce((status == 429) | (status >= 500), F.lit(False))
    with ScratchTables(documents.sparkSession, "load") as scratch:
        pending = everything = scratch.materialize(documents.select("index_name", "id", "document"), "documents")
        settled = []
        for round_no in range(1, max_rounds + 1):
            answers = scratch.materialize(pending.select("index_name", "id").join(
                send(pending, round_no), ["index_name", "id"], "left"), "answers")
            again = refused_for_now & F.lit(round_no < max_rounds)
            settled.append(answers.where(~again).select(
                "index_name", "id", F.lit(round_no).alias("sendings"), "status", "error_type",
                F.coalesce(status.isin(*SUCCESS_STATUSES), F.lit(False)).alias("loaded")))
            refused = answers.where(again).select("index_name", "id")
            if refused.isEmpty():
                break
            pending = scratch.materialize(rows_with_keys(pending, refused), "refused")
        outcomes = reduce(DataFrame.unionByName, settled)
        rejected = outcomes.where(~F.col("loaded")).drop("loaded")
        rows_with_keys(everything, rejected.select("index_name", "id")).join(rejected, ["index_name", "id"]).write.options(
            **TABLE_OPTIONS).mode("overwrite").parquet(os.path.join(folder, "rejects"))
        outcomes.write.options(**TABLE_OPTIONS).mode("overwrite").parquet(os.path.join(folder, "outcomes"))
    return documents.sparkSession.read.parquet(os.path.join(folder, "outcomes"))
