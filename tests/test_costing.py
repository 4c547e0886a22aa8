"""Cost roll-up and profit on the seed tables (worked values from the formulas)."""

import datetime as dt
import math

from seed import frames
from costflow.operators import costing, profit

REQ_SCHEMA = "request_id long, product_code string, quantity double, labor_hours double, requested_at timestamp"


def quote(spark, rows):
    items, bom, rules, _ = frames(spark)
    req = spark.createDataFrame([(i, *r, dt.datetime(2024, 1, 1)) for i, r in enumerate(rows, 1)], REQ_SCHEMA)
    q, rej = costing.product_cost_quote(req, bom, items, rules)
    return {r.request_id: r for r in q.collect()}, rej.collect()


def test_quote_seed_products(spark):
    got, rejected = quote(spark, [("PROD001", None, None), ("PROD002", None, None), ("PROD001", None, 2.0), (" PROD001　", 10.0, None), ("RAW001", None, None), (None, None, None)])
    p1 = got[1]
    assert math.isclose(p1.material_cost, 11.32)
    assert math.isclose(p1.management_cost, 1.698) and math.isclose(p1.transport_cost, 0.566)
    assert math.isclose(p1.tax_cost, 1.76592) and math.isclose(p1.total_cost, 15.34992)
    assert math.isclose(got[2].material_cost, 16.39) and math.isclose(got[2].total_cost, 22.22484)
    assert round(got[3].total_cost, 2) == 150.95
    assert round(got[4].total_cost, 2) == 15.35 and round(got[4].unit_cost, 2) == 1.53
    assert sorted(r.request_id for r in rejected) == [5, 6]


def test_components_share_total_100(spark):
    got, _ = quote(spark, [("PROD001", None, None)])
    r = got[1]
    shares = {c: getattr(r, f"{c}_cost") / r.total_cost * 100 for c in costing.COMPONENTS}
    assert round(shares["material"], 2) == 73.75 and round(shares["tax"], 2) == 11.50
    assert round(shares["management"], 2) == 11.06 and round(shares["transport"], 2) == 3.69
    assert math.isclose(sum(shares.values()), 100.0)


def test_order_costs_of_sales_template(spark):
    items, bom, rules, orders = frames(spark)
    got = {r.order_id: r for r in costing.order_costs(orders, bom, costing.item_prices(items), rules).collect()}
    assert [got[o].total_cost for o in ("ORD001", "ORD002", "ORD003", "ORD004", "ORD005")] == [15.35, 22.22, 30.70, 15.35, 22.22]
    assert [got[o].profit for o in ("ORD001", "ORD002", "ORD004", "ORD005")] == [1984.65, 3477.78, 2084.65, 3177.78]
    assert all(r.profit_status == "profit" for r in got.values())


def test_fixed_tax_and_repeated_inactive_rules(spark):
    items, bom, _, orders = frames(spark)
    rules = spark.createDataFrame(
        [(1, "税费", "percentage", 13.0, "%", "", True), (2, "税费", "fixed", 5.0, "元", "", True),
         (3, "管理费率", "percentage", 50.0, "%", "", False), (4, " 税费", "percentage", 10.0, "%", "", True)],
        "id long, item_name string, item_type string, default_value double, unit string, description string, is_active boolean",
    )
    got = {r.order_id: r for r in costing.order_costs(orders, bom, costing.item_prices(items), rules).collect()}
    # material 11.32, ' 税费' is an "other" rule at 10%, the later 税费 (fixed 5) wins over 13%
    assert got["ORD001"].total_cost == round(11.32 * 1.1 + 5, 2)


def test_null_product_is_unknown(spark):
    items, bom, rules, _ = frames(spark)
    orders = spark.createDataFrame([("X", "c", dt.date(2024, 1, 1), 10.0, "d", None, 1.0, None)], "order_id string, customer_name string, order_date date, amount double, product_details string, product_code string, quantity double, created_at timestamp")
    r = costing.order_costs(orders, bom, costing.item_prices(items), rules).first()
    assert (r.total_cost, r.profit, r.profit_status) == (0.0, 0.0, "unknown")


def test_product_profit_with_two_stored_costs(spark):
    items, _, _, orders = frames(spark)
    costs = spark.createDataFrame(
        [(1, "COST_PROD001", "PROD001", 15.34992, 1.0, 15.34992, dt.datetime(2024, 1, 1)),
         (2, "COST_PROD002", "PROD002", 22.22484, 1.0, 22.22484, dt.datetime(2024, 1, 1))],
        "id long, cost_id string, product_code string, total_cost double, quantity double, unit_cost double, calculation_date timestamp",
    )
    rows = {r.product_code: r for r in profit.product_profit(profit.profit_analysis(orders, costs, items)).collect()}
    assert rows["PROD001"].total_orders == 3 and rows["PROD001"].total_sales == 7700.0
    assert math.isclose(rows["PROD001"].total_costs, 46.04976) and round(rows["PROD001"].avg_profit_rate, 2) == 99.40
    assert rows["PROD002"].total_orders == 2 and math.isclose(rows["PROD002"].total_costs, 44.44968)
    assert round(rows["PROD002"].avg_profit_rate, 2) == 99.34
