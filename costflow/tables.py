"""Stored tables and upload tables, read from a folder of Parquet files (one per table)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from costflow.session import checkpoint_root

STORED = (
    "inventory_items",
    "bom_items",
    "sales_orders",
    "production_costs",
    "cost_config_items",
    "cost_config",
)
UPLOADS = ("sales_upload_rows", "purchase_upload_rows", "bom_upload_rows")
FEEDS = ("stock_movements", "cost_requests", "admin_changes")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_many(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read(spark, root, n) for n in names]


def write_results(results: dict[str, DataFrame], job: str, folder: str | None = None) -> dict[str, DataFrame]:
    """Write each table of a job's result to ``{folder}/{name}.parquet`` and return them read back.

    By default the folder is a new one under the shared checkpoint folder. Spark's writer commits
    each table as a whole, so a lost executor leaves no half of one.
    """
    spark = next(iter(results.values())).sparkSession
    folder = folder or f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
    for name, df in results.items():
        df.write.parquet(table_path(folder, name))
    return {name: spark.read.schema(df.schema).parquet(table_path(folder, name)) for name, df in results.items()}
