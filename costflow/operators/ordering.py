"""Distributed numbering of rows in a global order.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted by Spark, the sorted rows are written to
the shared checkpoint folder (so positions survive executor loss), and each row's
rank is its partition's offset plus its place inside the partition. Only one count
per partition reaches a join, a table whose size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costflow.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` (which must be total).

    The broadcast join streams the sorted rows in place, so the result keeps the order.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1
    )
    return ranked.drop("_pid", "_mid", "_off")


def numbered_from(new: DataFrame, stored: DataFrame, order: list[Column]) -> DataFrame:
    """``new`` rows with ids that go on from the largest ``stored.id``, in ``order``."""
    largest = stored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    ranked = global_rank(new.drop("id"), order, "_n")
    return ranked.crossJoin(F.broadcast(largest)).withColumn("id", F.col("_base") + F.col("_n")).drop("_base", "_n")


def with_ids(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ids for the rows that have none, numbered in ``order`` from the largest id on."""
    return df.where("id IS NOT NULL").unionByName(numbered_from(df.where("id IS NULL"), df, order))


def sum_before(df: DataFrame, key: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` that come earlier in ``order``.

    A window over each key would put all rows of a frequent key into one task. Here the rows are
    range-sorted by key and order, summed within each part, and each part starts from the sums of
    the key's earlier parts. ``key`` must not be null.
    """
    checkpoint_root(df.sparkSession)
    parts = df.orderBy(key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(before.partitionBy("_pid", key).orderBy(*order)), F.lit(0.0))
    totals = parts.groupBy(key, "_pid").agg(F.sum(value).alias("_sum"))
    earlier = F.coalesce(F.sum("_sum").over(before.partitionBy(key).orderBy("_pid")), F.lit(0.0))
    starts = totals.select(key, "_pid", earlier.alias("_start"))
    return parts.withColumn(name, within).join(starts, [key, "_pid"]).withColumn(name, F.col(name) + F.col("_start")).drop("_pid", "_start")


def next_values(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``next_{v}`` for each of ``values``: the one of the first later row of the same ``key`` where it is not null.

    As in :func:`sum_before`, a frequent key spreads over several parts. Rows without such a row in their own part
    take it from the key's next part that has one. ``key`` must not be null.
    """
    checkpoint_root(df.sparkSession)
    parts = df.orderBy(key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    back = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = back.partitionBy("_pid", key).orderBy(*[F.desc(c) for c in order])
    firsts = parts.groupBy(key, "_pid").agg(*[F.min(F.when(F.col(v).isNotNull(), F.struct(*order, v))).alias(v) for v in values])
    across = back.partitionBy(key).orderBy(F.desc("_pid"))
    later = firsts.select(key, "_pid", *[F.last(f"{v}.{v}", ignorenulls=True).over(across).alias(f"_later_{v}") for v in values])
    found = parts.withColumns({f"next_{v}": F.last(v, ignorenulls=True).over(within) for v in values}).join(later, [key, "_pid"])
    found = found.withColumns({f"next_{v}": F.coalesce(f"next_{v}", f"_later_{v}") for v in values})
    return found.drop("_pid", *[f"_later_{v}" for v in values])
