"""Profit report jobs against each product's latest recorded cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costflow import tables
from costflow.operators import profit
from costflow.plans.sqlbits import LATEST_COST_CTE, name_or_sql


def _inputs(spark, root):
    return tables.read_many(spark, root, "sales_orders", "production_costs", "inventory_items")


def profit_analysis(spark: SparkSession, root: str, start_date=None, end_date=None, product_code=None) -> DataFrame:
    """Each order's profit against its product's latest total cost, oldest first."""
    return profit.profit_analysis(*_inputs(spark, root), start_date, end_date, product_code)


_BASE = f"""WITH {LATEST_COST_CTE},
b AS (SELECT o.order_id, o.product_code, {name_or_sql('i.item_name', 'o.product_code')} AS product_name, o.order_date,
  o.amount AS sale_price, o.quantity, l.total_cost AS latest_total, l.unit_cost AS latest_unit
  FROM sales_orders o JOIN latest l ON o.product_code = l.product_code LEFT JOIN inventory_items i ON o.product_code = i.item_code
  WHERE o.product_code IS NOT NULL)"""

PROFIT_ANALYSIS_SQL = f"""{_BASE}
SELECT order_id, product_code, product_name, order_date, sale_price, latest_total AS total_cost, sale_price - latest_total AS profit,
  CASE WHEN sale_price <> 0 THEN (sale_price - latest_total) / sale_price * 100 END AS profit_rate
FROM b ORDER BY order_date, order_id
"""


def order_profit_report(spark: SparkSession, root: str, start_date=None, end_date=None, product_code=None) -> DataFrame:
    """Order profit report, newest first; a zero amount gives rate 0."""
    return profit.order_profit_report(*_inputs(spark, root), start_date, end_date, product_code)


ORDER_PROFIT_REPORT_SQL = f"""{_BASE}
SELECT order_id, product_code, product_name, order_date, sale_price, latest_total AS total_cost, sale_price - latest_total AS profit,
  CASE WHEN sale_price <> 0 THEN (sale_price - latest_total) / sale_price * 100 ELSE 0.0 END AS profit_rate
FROM b ORDER BY order_date DESC, order_id
"""


def product_profit(spark: SparkSession, root: str, start_date=None, end_date=None, product_code=None) -> DataFrame:
    """Per product totals over the profit analysis, with a sales-weighted rate."""
    return profit.product_profit(profit_analysis(spark, root, start_date, end_date, product_code))


PRODUCT_PROFIT_SQL = f"""{_BASE}
SELECT product_code, any_value(product_name) AS product_name, count(*) AS total_orders, sum(sale_price) AS total_sales,
  sum(latest_total) AS total_costs, sum(sale_price - latest_total) AS total_profit,
  CASE WHEN sum(sale_price) > 0 THEN sum(sale_price - latest_total) / sum(sale_price) * 100 ELSE 0.0 END AS avg_profit_rate
FROM b GROUP BY product_code ORDER BY product_code
"""


def product_profit_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly product profitability."""
    return profit.product_profit_by_month(profit_analysis(spark, root))


PRODUCT_PROFIT_BY_MONTH_SQL = f"""{_BASE}
SELECT product_code, CAST(date_trunc('month', order_date) AS DATE) AS month, any_value(product_name) AS product_name,
  count(*) AS total_orders, sum(sale_price) AS total_sales, sum(latest_total) AS total_costs, sum(sale_price - latest_total) AS total_profit,
  CASE WHEN sum(sale_price) > 0 THEN sum(sale_price - latest_total) / sum(sale_price) * 100 ELSE 0.0 END AS avg_profit_rate
FROM b GROUP BY 1, 2 ORDER BY 1, 2
"""


def profit_analysis_unit_basis(spark: SparkSession, root: str) -> DataFrame:
    """Order profit with cost = latest unit cost times the order quantity."""
    return profit.profit_analysis(*_inputs(spark, root), cost_basis="unit")


PROFIT_ANALYSIS_UNIT_BASIS_SQL = f"""{_BASE}
SELECT order_id, product_code, product_name, order_date, sale_price, coalesce(quantity, 1.0) AS quantity,
  latest_unit * coalesce(quantity, 1.0) AS total_cost, sale_price - latest_unit * coalesce(quantity, 1.0) AS profit,
  CASE WHEN sale_price <> 0 THEN (sale_price - latest_unit * coalesce(quantity, 1.0)) / sale_price * 100 END AS profit_rate
FROM b ORDER BY order_date, order_id
"""
