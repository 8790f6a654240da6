"""Connected components of a link table, by repeated contraction to the least neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; ``root`` is the least node of its component.

    ``links`` has two columns of one sortable type. In every round each node
    passes its least known neighbour on to all its neighbours, so paths
    shorten quickly until each component is a star around its root. Rounds
    are written to the shared checkpoint folder, which cuts the lineage.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = materialize(stars.distinct(), "links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        passed = both.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        own = least.select("node", F.col("least").alias("root"))
        stars = materialize(passed.unionByName(own).where("node != root").distinct(), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if state == before:
            roots = stars.select("root").distinct().select(F.col("root").alias("node"), "root")
            return stars.unionByName(roots)
        before = state
