"""Streaming sales import: each arriving upload file is imported all or nothing.

Upload rows arrive as Parquet files. All rows of an upload file (``batch_id``) have to be
there before the job runs on them; over how many Parquet files they lie doesn't matter. Each
micro-batch is gated like the batch import, against the stored orders plus the orders
that earlier micro-batches imported, which the job keeps as its own Parquet
table. Outputs of micro-batch ``n`` go under ``batch=n`` folders and are overwritten
when a restarted query replays ``n``, so no file is applied twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.plans import imports

UPLOAD_SCHEMA = (
    "batch_id string, row_no int, seq long, order_id string, customer_name string, order_date string, "
    "product_code string, product_name string, quantity string, unit_price string, uploaded_at timestamp_ntz"
)


def slices(rows: DataFrame, n: int) -> Iterator[DataFrame]:
    """Upload rows in ``n`` parts of whole upload files, in order of their first seq, about equally many files each."""
    first = rows.groupBy("batch_id").agg(F.min("seq").alias("_first"))
    cuts = sorted(set(first.approxQuantile("_first", [i / n for i in range(1, n)], 0.001))) if n > 1 else []
    for lo, hi in zip([float("-inf"), *cuts], [*cuts, float("inf")]):
        yield rows.join(first.where((F.col("_first") > lo) & (F.col("_first") <= hi)).select("batch_id"), "batch_id")


def _importer(spark: SparkSession, out_dir: str, orders: DataFrame, items: DataFrame, bom: DataFrame, rules: DataFrame):
    accepted_dir = os.path.join(out_dir, "accepted_ids")
    files_dir = os.path.join(out_dir, "files")
    orders_dir = os.path.join(out_dir, "orders")
    id_schema = "order_id string, batch int"
    # There is always something to read, so a failed read of earlier ids stops the import.
    spark.createDataFrame([], "order_id string").write.mode("ignore").parquet(os.path.join(accepted_dir, "batch=-1"))

    def run(df: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(id_schema).parquet(accepted_dir).where(F.col("batch") < batch_id).select("order_id")
        known = orders.select("order_id").unionByName(earlier)
        result = imports.import_sales(df, known, items, bom, rules)
        files = result["files"].persist()
        files.write.mode("overwrite").parquet(os.path.join(files_dir, f"batch={batch_id}"))
        # Only valid rows of accepted files block later files.
        result["new_orders"].select("order_id").write.mode("overwrite").parquet(os.path.join(accepted_dir, f"batch={batch_id}"))
        result["new_orders"].write.mode("overwrite").parquet(os.path.join(orders_dir, f"batch={batch_id}"))
        files.unpersist()

    return run


def run_sales_import_stream(spark: SparkSession, upload_dir: str, out_dir: str, checkpoint: str, orders: DataFrame,
                            items: DataFrame, bom: DataFrame, rules: DataFrame, files_per_trigger: int | None = None) -> str:
    """Import everything that is new in ``upload_dir`` and stop; restart with the same checkpoint resumes.

    By default a run is one micro-batch. With a limit of Parquet files there are several, and each of these files
    has to hold whole upload files.
    """
    source = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    stream = source.parquet(upload_dir)
    q = (
        stream.writeStream.foreachBatch(_importer(spark, out_dir, orders, items, bom, rules))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return out_dir


def file_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "files")).drop("batch")
