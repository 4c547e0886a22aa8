"""Where used stock came from and how old the rest is: first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costflow.operators import stock
from costflow.operators.ordering import next_values, sum_before

#: Shared amounts up to this are remains of adding up decimals.
NOTHING = 1e-6


def _entries(movements: DataFrame, items: DataFrame) -> DataFrame:
    """What came in and went out of each item, opening stock included, each with its place ``start`` to ``end``.

    Places count an item's units in the order in which they came, or went. The last entry on either side has no end:
    units that never came, and units not used.
    """
    moved = stock.applicable(movements).dropDuplicates(["movement_id"]).join(items.select("item_code"), "item_code", "left_semi").select(
        "item_code", F.col("kind").isin(stock.PURCHASE, stock.RECEIPT).alias("incoming"), "kind",
        F.col("movement_id").alias("id"), "seq", F.col("quantity").cast("double").alias("quantity"), F.col("moved_at").alias("at"), "reference",
    )
    none = lambda like: F.lit(None).cast(moved.schema[like].dataType).alias(like)
    opening = items.where("current_stock <> 0").select(
        "item_code", (F.col("current_stock") > 0).alias("incoming"), F.lit("opening").alias("kind"),
        none("id"), none("seq"), F.abs("current_stock").alias("quantity"), none("at"), none("reference"),
    )
    entries = moved.where("quantity > 0").unionByName(opening).withColumn("side", F.struct("item_code", "incoming"))
    placed = sum_before(entries, "side", [F.asc_nulls_first("seq"), F.asc_nulls_first("id")], "quantity", "start")
    placed = placed.withColumn("end", F.col("start") + F.col("quantity"))

    totals = placed.groupBy("item_code", "incoming").agg(F.max("end").alias("total"))
    sides = items.select("item_code", F.explode(F.array(F.lit(True), F.lit(False))).alias("incoming"))
    open_ended = sides.join(totals, ["item_code", "incoming"], "left").select(
        "item_code", "incoming", F.when(F.col("incoming"), "missing").otherwise("in_stock").alias("kind"), none("id"), none("at"), none("reference"),
        F.coalesce("total", F.lit(0.0)).alias("start"), F.lit(float("inf")).alias("end"),
    )
    return placed.select(open_ended.columns).unionByName(open_ended)


def stock_origins(movements: DataFrame, items: DataFrame) -> DataFrame:
    """Each pair of an incoming and an outgoing entry of an item that share units, and how many.

    The n-th unit out is the n-th unit in, so units issued before they came are matched with the next to arrive.
    ``source`` is opening, purchase, receipt or missing (never came); ``use`` is opening (a negative opening stock),
    issue, production or in_stock (not used).

    Of two entries that share units, the one that ends first is followed by the other one among the entries of its
    side. So each entry looks up one other, and no entries are compared with each other.
    """
    entry = F.struct("kind", "id", "at", "reference", "start", "end")
    sides = _entries(movements, items).select(
        "item_code", "end", (~F.col("incoming")).alias("out"), F.coalesce("id", F.lit(-1)).alias("place"),
        F.when(F.col("incoming"), entry).alias("source"), F.when(~F.col("incoming"), entry).alias("use"),
    )
    pairs = next_values(sides, "item_code", ["end", "out", "place"], ["source", "use"])
    pairs = pairs.select("item_code", F.coalesce("source", "next_source").alias("source"), F.coalesce("use", "next_use").alias("use"))
    shared = F.least("source.end", "use.end") - F.greatest("source.start", "use.start")
    pairs = pairs.where("source IS NOT NULL AND use IS NOT NULL AND NOT (source.kind = 'missing' AND use.kind = 'in_stock')")
    return pairs.withColumn("quantity", shared).where(F.col("quantity") > NOTHING).select(
        "item_code", F.col("source.kind").alias("source"), F.col("source.id").alias("source_id"), F.col("use.kind").alias("use"),
        F.col("use.id").alias("use_id"), "quantity", F.col("source.at").alias("came_at"), F.col("use.reference").alias("reference"),
    )
