"""Profit of orders against each product's latest recorded cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costflow.functions.numeric import safe_rate
from costflow.functions.text import name_or
from costflow.operators.costing import latest_cost_per_product, product_names


def _analysis_base(orders, costs, items, start_date=None, end_date=None, product_code=None):
    o = orders.where(F.col("product_code").isNotNull())
    if start_date is not None:
        o = o.where(F.col("order_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        o = o.where(F.col("order_date") <= F.lit(end_date).cast("date"))
    if product_code is not None:
        o = o.where(F.col("product_code") == product_code)
    latest = latest_cost_per_product(costs).select(
        "product_code", F.col("total_cost").alias("_latest_total"), F.col("unit_cost").alias("_latest_unit")
    )
    return (
        o.join(latest, "product_code", "inner")
        .join(product_names(items), "product_code", "left")
        .withColumn("product_name", name_or("_item_name", "product_code"))
    )


def profit_analysis(orders: DataFrame, costs: DataFrame, items: DataFrame, start_date=None, end_date=None,
                    product_code=None, cost_basis: str = "total") -> DataFrame:
    """Each order against its product's latest cost, oldest first.

    ``cost_basis="total"`` subtracts the latest ``total_cost`` whatever the order
    quantity (the stored reports' rule); ``"unit"`` uses ``unit_cost * quantity``.
    The rate is NULL when the amount is 0. Date bounds are inclusive calendar dates.
    """
    b = _analysis_base(orders, costs, items, start_date, end_date, product_code)
    if cost_basis == "total":
        cost = F.col("_latest_total")
    elif cost_basis == "unit":
        cost = F.col("_latest_unit") * F.coalesce("quantity", F.lit(1.0))
    else:
        raise ValueError("cost_basis must be 'total' or 'unit'")
    b = b.withColumn("sale_price", F.col("amount")).withColumn("total_cost", cost)
    b = b.withColumn("profit", F.col("amount") - F.col("total_cost")).withColumn("profit_rate", safe_rate("profit", "amount"))
    cols = ["order_id", "product_code", "product_name", "order_date", "sale_price"]
    if cost_basis == "unit":
        cols.append(F.coalesce("quantity", F.lit(1.0)).alias("quantity"))
    cols += ["total_cost", "profit", "profit_rate"]
    return b.select(*cols).orderBy("order_date", "order_id")


def order_profit_report(orders: DataFrame, costs: DataFrame, items: DataFrame, start_date=None, end_date=None,
                        product_code=None) -> DataFrame:
    """As :func:`profit_analysis` but newest first, and a zero amount gives rate 0."""
    b = _analysis_base(orders, costs, items, start_date, end_date, product_code)
    b = b.withColumn("profit", F.col("amount") - F.col("_latest_total"))
    return b.select(
        "order_id",
        "product_code",
        "product_name",
        "order_date",
        F.col("amount").alias("sale_price"),
        F.col("_latest_total").alias("total_cost"),
        "profit",
        safe_rate("profit", "amount", zero=0.0).alias("profit_rate"),
    ).orderBy(F.desc("order_date"), "order_id")


def _profit_totals(df: DataFrame, keys: list) -> DataFrame:
    g = df.groupBy(*keys).agg(
        F.first("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("sale_price").alias("total_sales"),
        F.sum("total_cost").alias("total_costs"),
        F.sum("profit").alias("total_profit"),
    )
    rate = F.when(F.col("total_sales") > 0, F.col("total_profit") / F.col("total_sales") * 100).otherwise(F.lit(0.0))
    return g.withColumn("avg_profit_rate", rate)


def product_profit(analysis: DataFrame) -> DataFrame:
    """Per product: orders, sales, costs, profit and a sales-weighted rate (not a mean of rates)."""
    return _profit_totals(analysis, ["product_code"]).select(
        "product_code", "product_name", "total_orders", "total_sales", "total_costs", "total_profit", "avg_profit_rate"
    ).orderBy("product_code")


def product_profit_by_month(analysis: DataFrame) -> DataFrame:
    """As :func:`product_profit` per calendar month of the order date."""
    m = analysis.withColumn("month", F.trunc("order_date", "month"))
    return _profit_totals(m, ["product_code", "month"]).select(
        "product_code", "month", "product_name", "total_orders", "total_sales", "total_costs", "total_profit", "avg_profit_rate"
    ).orderBy("product_code", "month")
