"""Streaming jobs run to completion over the tables: the feed is written as files first."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow import tables, versions
from costflow.session import run_folder
from costflow.streaming import sales_stream, stock_stream


#: A table's feed arrives in so many parts; the job is stopped and started again between them.
PARTS = 4


def _stream(spark: SparkSession, root: str, step: stock_stream.Step) -> str:
    """Let the movements arrive part by part, apply each, and return the folder of the published tables."""
    folder = run_folder(spark, "movement-stream")
    feed, out, progress = (f"{folder}/{x}" for x in ("feed", "out", "progress"))
    for part in stock_stream.slices(tables.read(spark, root, "stock_movements"), PARTS):
        part.write.mode("append").parquet(feed)
        stock_stream.run(spark, feed, out, progress, step)
    return out


def stock_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stock, moving-average price and value per item after streaming the whole feed."""
    out = _stream(spark, root, stock_stream.keep_state(tables.read(spark, root, "inventory_items")))
    return versions.read(spark, out, "state", versions.newest(spark, out))


def low_stock_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Alert log: each movement that took an item below its low-stock threshold."""
    out = _stream(spark, root, stock_stream.watch_low_stock(tables.read(spark, root, "inventory_items")))
    return versions.read_all(spark, out, "alerts")


def low_stock_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Items below their low-stock threshold after streaming the whole feed; the alerts on the way are published too."""
    items = tables.read(spark, root, "inventory_items")
    out = _stream(spark, root, stock_stream.watch_low_stock(items))
    now = versions.read(spark, out, "stock", versions.newest(spark, out)).where(F.round("stock", 6) < F.col("threshold"))
    return now.join(items.select("item_code", "item_name"), "item_code").select(
        "item_code", "item_name", F.col("stock").alias("current_stock"), F.col("threshold").alias("low_stock_threshold")
    )


def ledger_append_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ledger appended by the streaming job over the whole feed."""
    return versions.read_all(spark, _stream(spark, root, stock_stream.write_ledger), "ledger")


def sales_import_stream(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per upload file of the streaming sales import over all uploads."""
    folder = run_folder(spark, "sales-uploads")
    uploads = os.path.join(folder, "uploads")
    orders, items, bom, rules = tables.read_many(spark, root, "sales_orders", "inventory_items", "bom_items", "cost_config_items")
    out, progress = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    for part in sales_stream.slices(tables.read(spark, root, "sales_upload_rows"), PARTS):
        part.write.mode("append").parquet(uploads)
        sales_stream.run_sales_import_stream(spark, uploads, out, progress, orders, items, bom, rules)
    return sales_stream.file_outcomes(spark, out)
