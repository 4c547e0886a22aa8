"""Stock, low-stock alerts and the ledger, kept up to date while movements arrive.

A micro-batch is applied with the same distributed operators as a whole feed: new movements are put in order
of arrival, running sums give the stock before each of them, and the stock, price and value that the batch
leaves are the state that the next one starts from. State and output of a batch are published together under
its number (see :mod:`costflow.versions`). A restarted job that gets a published batch again skips it, so
stopping at any point neither repeats nor loses a movement.

Copies of a movement are recognised by the ids applied so far, however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow import versions
from costflow.operators import stock
from costflow.operators.ordering import global_rank, sum_before

MOVEMENT_SCHEMA = (
    "movement_id long, seq long, item_code string, kind string, quantity double, unit_price double, "
    "other_fees double, reference string, moved_at timestamp_ntz, recorded_at timestamp_ntz"
)
ARRIVAL = ("recorded_at", "seq", "movement_id")

#: Makes a batch's tables from its new movements and the tables of the batch before (None for the first).
Step = Callable[[DataFrame, Callable[[str], DataFrame | None]], dict[str, DataFrame]]


def slices(movements: DataFrame, n: int) -> Iterator[DataFrame]:
    """The feed in ``n`` parts as they arrive one after another, about equally large; rows without a time come first."""
    timed = movements.withColumn("_t", F.coalesce(F.unix_micros(F.col("recorded_at").cast("timestamp")), F.lit(0)))
    cuts = sorted(set(timed.approxQuantile("_t", [i / n for i in range(1, n)], 0.001))) if n > 1 else []
    for lo, hi in zip([float("-inf"), *cuts], [*cuts, float("inf")]):
        yield timed.where((F.col("_t") > lo) & (F.col("_t") <= hi)).drop("_t")


def _unseen(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The batch's movements that no earlier batch has applied, each once."""
    new = batch.where(F.col("movement_id").isNotNull()).dropDuplicates(["movement_id"])
    if seen is None:
        return new
    # Ids grow with time, so the range leaves most of the stored ones unread.
    lo, hi = batch.agg(F.min("movement_id"), F.max("movement_id")).first()
    return new.join(seen.where(F.col("movement_id").between(lo, hi)), "movement_id", "left_anti") if lo is not None else new


def run(spark: SparkSession, feed: str, folder: str, checkpoint: str, step: Step, files_per_trigger: int | None = None) -> None:
    """Apply everything that has arrived in ``feed`` since the last run, and stop.

    ``folder`` gets one published version for each micro-batch. By default a run is one micro-batch. With a
    limit of files there are several, and files have to be complete and in order of arrival.
    """

    def apply(batch: DataFrame, number: int) -> None:
        last = versions.newest(spark, folder)
        if last is not None and last >= number:
            return
        new = _unseen(batch, versions.read_all(spark, folder, "applied")).checkpoint()
        results = step(new, lambda name: None if last is None else versions.read(spark, folder, name, last))
        versions.publish({"applied": new.select("movement_id").sortWithinPartitions("movement_id"), **results}, folder, number)

    source = spark.readStream.schema(MOVEMENT_SCHEMA)
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    query = source.parquet(feed).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def keep_state(items: DataFrame) -> Step:
    """Stock, moving-average price, value and number of applied movements of each item, as table ``state``."""

    def step(new: DataFrame, before) -> dict[str, DataFrame]:
        known = before("state")
        if known is None:
            known = items.select("item_code", "current_stock", "weighted_avg_price", "total_value", F.lit(0).cast("long").alias("movements"))
        arrived = global_rank(new.drop("_place"), [F.col(c) for c in ARRIVAL], "_place").withColumn("seq", F.col("_place"))
        after = stock.replay(arrived, known)
        earlier = known.select("item_code", F.col("movements").alias("_earlier"))
        return {"state": after.join(earlier, "item_code").withColumn("movements", F.col("movements") + F.col("_earlier")).drop("_earlier")}

    return step


def watch_low_stock(items: DataFrame) -> Step:
    """Each movement that takes an item below its threshold, as ``alerts``, and the stock so far, as ``stock``.

    A movement gives an alert if the stock was at or above the threshold before it and is below after it, both
    rounded to 6 decimals. So an item that starts low gives none until it has recovered.
    """
    threshold = F.coalesce("low_stock_threshold", F.lit(100)).cast("int").alias("threshold")

    def step(new: DataFrame, before) -> dict[str, DataFrame]:
        known = before("stock")
        if known is None:
            known = items.select("item_code", threshold, F.coalesce("current_stock", F.lit(0.0)).alias("stock"))
        moved = stock.applicable(new).join(known.select("item_code"), "item_code", "left_semi").select(
            "item_code", *ARRIVAL, stock.signed_quantity(F.col("kind"), F.col("quantity")).alias("change")
        )
        running = sum_before(moved, "item_code", [F.col(c) for c in ARRIVAL], "change", "sum").join(known, "item_code")
        alerts = running.select(
            "movement_id", "item_code",
            F.round(F.col("stock") + F.col("sum"), 6).alias("stock_before"),
            F.round(F.col("stock") + F.col("sum") + F.col("change"), 6).alias("stock_after"),
            "threshold", "recorded_at",
        ).where((F.col("stock_before") >= F.col("threshold")) & (F.col("stock_after") < F.col("threshold")))
        total = moved.groupBy("item_code").agg(F.sum("change").alias("change"))
        after = known.join(total, "item_code", "left").select(
            "item_code", "threshold", (F.col("stock") + F.coalesce("change", F.lit(0.0))).alias("stock")
        )
        return {"stock": after, "alerts": alerts}

    return step


def write_ledger(new: DataFrame, before) -> dict[str, DataFrame]:
    """One ledger row for each receipt, sales issue or production issue, as ``ledger``; purchases write none."""
    return {"ledger": stock.stock_ledger_rows(new).drop("seq")}
