"""Approximate per-product aggregates over stored orders, as sketches with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costflow.functions.text import utrim

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product: exact order count and a HyperLogLog++ estimate of distinct customers.

    Customer names are trimmed of Unicode white space; empty names are left out.
    """
    o = orders.where(F.col("product_code").isNotNull()).withColumn("_c", utrim("customer_name"))
    return o.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct(F.when(F.col("_c") != "", F.col("_c")), rsd).cast("double").alias("customers_est"),
    )


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: order count and the median, 90th and 99th percentile of the amount.

    Each is a sketch of bounded size, exact while a product has no more orders than ``accuracy``.
    """
    known = orders.where(F.col("product_code").isNotNull())
    picks = [F.percentile_approx("amount", q, accuracy).alias(f"p{round(q * 100)}") for q in QUANTILES]
    return known.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders"), *picks)
