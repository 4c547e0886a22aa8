"""Sketch-based aggregates stay within their stated error against exact brute force."""

import math
import os

import pandas as pd

from costflow.operators import approx


def test_within_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    orders = spark.read.parquet(os.path.join(root, "sales_orders.parquet"))
    pdf = pd.read_parquet(os.path.join(root, "sales_orders.parquet"))
    pdf = pdf[pdf.product_code.notna()]
    est = {r.product_code: r for r in approx.approx_distinct_customers(orders).collect()}
    q = {r.product_code: r for r in approx.approx_amount_quantiles(orders).collect()}
    for code, g in pdf.groupby("product_code"):
        names = g.customer_name.str.replace(r"^[\s　]+|[\s　]+$", "", regex=True)
        exact = names[names != ""].nunique()
        assert est[code].orders == len(g)
        tol = 1 if exact < 20 else 0.05 * exact
        assert abs(est[code].customers_est - exact) <= tol
        amounts = sorted(g.amount)
        n = len(amounts)
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(q[code], col)
            if n <= 100:
                assert v == amounts[max(1, math.ceil(qq * n - 1e-9)) - 1]
            else:
                at_or_below = sum(1 for a in amounts if a <= v)
                below = sum(1 for a in amounts if a < v)
                assert (qq - 0.01) * n <= at_or_below and below <= (qq + 0.01) * n + 1
