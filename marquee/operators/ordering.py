"""Order-dependent operators that stay distributed.

A window without (or with a coarse) ``partitionBy`` sends a whole group to
one task. These operators range-partition the rows on the full ordering
instead, so every task holds a contiguous, similar-sized slice; a small
per-slice summary (slices x groups rows, a proven bound) then carries
counts or maxima across slice edges. Equal ordering keys always land in the
same slice.

These operators run one job when called, to write the slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root, materialize

PART = "__slice"


def _slices(df: DataFrame, keys: list[Column], slices: int | None, scratch=None) -> DataFrame:
    """Range-partition on ``keys`` and tag each row with its slice number.

    The result is written once to the shared checkpoint folder: the slice
    summary and the rows are read by two branches, and each would otherwise
    sample its own range bounds. Writing it also cuts the lineage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    write = scratch.materialize if scratch is not None else materialize
    return write(df.repartitionByRange(n, *keys).withColumn(PART, F.spark_partition_id()), "slices")


def sequence_number(df: DataFrame, group_cols: list[str], order: list[Column], name: str,
                    slices: int | None = None, scratch=None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its group.

    Ties in ``order`` must be broken by the caller (e.g. by a key), as with
    ``row_number``. The group columns must have few distinct values: the
    per-slice counts (slices x groups rows) are broadcast. With a
    ``ScratchTables`` scope, the slices are removed when the scope ends.
    """
    group = [F.col(c) for c in group_cols]
    ranged = _slices(df, group + order, slices, scratch)
    counts = ranged.groupBy(PART, *group_cols).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(PART, *group_cols,
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy(PART, *group_cols).orderBy(*order)))
    joined = local.join(F.broadcast(offsets), [PART, *group_cols], "inner")
    return joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        PART, "__offset", "__local")


def max_before(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, name: str,
               slices: int | None = None, scratch=None) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` among rows of the same group whose
    ``order_col`` (a timestamp) is strictly smaller. NULL when there is none.

    Rows sharing an ``order_col`` value never see each other. With a
    ``ScratchTables`` scope, the slices are removed when the scope ends.
    """
    group = [F.col(c) for c in group_cols]
    ranged = _slices(df, group + [F.col(order_col)], slices, scratch)
    slice_max = ranged.groupBy(PART, *group_cols).agg(F.max(value_col).alias("__m"))
    earlier_slices = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_max.select(PART, *group_cols, F.max("__m").over(earlier_slices).alias("__carried"))
    earlier_rows = (Window.partitionBy(PART, *group_cols)
                    .orderBy(F.unix_micros(F.col(order_col)))
                    .rangeBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__local", F.max(value_col).over(earlier_rows))
    joined = local.join(F.broadcast(carried), [PART, *group_cols], "left")
    return joined.withColumn(name, F.greatest("__local", "__carried")).drop(PART, "__local", "__carried")


def top_per_group(df: DataFrame, group_col: str, order: list[Column], k: int, name: str = "rank",
                  salt_col: str | None = None, salts: int = 32) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    Two phases keep a hot group from landing in one task: rows are first cut
    to the top ``k`` within ``(group, salt)`` sub-groups, where the salt is a
    hash of ``salt_col``, and only those ``k x salts`` candidates per group
    meet in the final ranking. The overall top ``k`` is always among them, so
    the result is exact.
    """
    out = df
    if salt_col is not None:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_col), F.lit(salts)))
        pre = Window.partitionBy(group_col, "__salt").orderBy(*order)
        out = (salted.withColumn("__pre", F.row_number().over(pre))
               .where(F.col("__pre") <= k).drop("__salt", "__pre"))
    final = Window.partitionBy(group_col).orderBy(*order)
    return out.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k)
