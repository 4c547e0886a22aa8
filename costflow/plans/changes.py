"""Bulk edit jobs: apply the admin change table to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow import tables
from costflow.functions import domain
from costflow.operators import changes, lifetimes
from costflow.operators.ordering import with_ids
from costflow.plans.sqlbits import trim_sql


def delete_orders(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply the order delete changes, write the remaining orders and return each change's outcome."""
    orders, ch = tables.read_many(spark, root, "sales_orders", "admin_changes")
    outcomes, after = changes.delete_orders(orders, ch)
    return tables.write_results({"outcomes": outcomes, "sales_orders": after}, "delete-orders", folder)["outcomes"]


DELETE_ORDERS_SQL = f"""
WITH c AS (SELECT change_id, seq, {trim_sql('target_key')} AS k FROM admin_changes WHERE target = 'orders' AND action = 'delete'),
n AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq) AS nth FROM c)
SELECT change_id, CASE WHEN nth = 1 AND k IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL) THEN 'applied' ELSE 'not_found' END AS outcome
FROM n
"""


def delete_costs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply the cost delete changes, write the remaining costs and return each outcome with its rows removed."""
    costs, ch = tables.read_many(spark, root, "production_costs", "admin_changes")
    outcomes, after = changes.delete_costs(costs, ch)
    return tables.write_results({"outcomes": outcomes, "production_costs": after}, "delete-costs", folder)["outcomes"]


DELETE_COSTS_SQL = f"""
WITH c AS (SELECT change_id, seq, {trim_sql('target_key')} AS k FROM admin_changes WHERE target = 'costs' AND action = 'delete'),
n AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq) AS nth FROM c),
r AS (SELECT product_code, count(*) AS rows FROM production_costs GROUP BY 1)
SELECT change_id, CASE WHEN nth = 1 AND r.rows IS NOT NULL THEN 'applied' ELSE 'not_found' END AS outcome,
  CAST(CASE WHEN nth = 1 AND r.rows IS NOT NULL THEN r.rows ELSE 0 END AS BIGINT) AS rows_removed
FROM n LEFT JOIN r ON n.k = r.product_code
"""


def _bom(spark, root, outcomes, folder):
    """All changes to the BOM apply once, in their order; the tables after them are written."""
    bom, items, ch = tables.read_many(spark, root, "bom_items", "inventory_items", "admin_changes")
    result = changes.bom_changes(bom, items, ch)
    all_items = with_ids(items.unionByName(result["new_items"], allowMissingColumns=True), [F.col("item_code")])
    return tables.write_results({outcomes: result[outcomes], "bom_items": result["bom"], "inventory_items": all_items}, f"bom-{outcomes}", folder)[outcomes]


def add_bom_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outcome of every BOM add change, with registration flags."""
    return _bom(spark, root, "add", folder)


def patch_bom_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outcome of every BOM patch change, with the line's values after it."""
    return _bom(spark, root, "patch", folder)


def delete_bom_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outcome of every BOM delete change."""
    return _bom(spark, root, "delete", folder)


def _items(spark, root, outcomes, folder):
    """All changes to items apply once, in their order; the tables after them are written."""
    items, bom, ch = tables.read_many(spark, root, "inventory_items", "bom_items", "admin_changes")
    result = changes.item_changes(items, bom, ch)
    return tables.write_results({outcomes: result[outcomes], "inventory_items": result["items"], "bom_items": result["bom"]}, f"items-{outcomes}", folder)[outcomes]


def update_thresholds(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outcome of every threshold change."""
    return _items(spark, root, "thresholds", folder)


def update_items(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outcome of every item update change."""
    return _items(spark, root, "update", folder)


def delete_items(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outcome of every item delete change, with BOM lines removed."""
    return _items(spark, root, "delete", folder)


def items_after_changes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The item table after all edits of items and BOM lines, applied together; both tables are written."""
    return _both(spark, root, folder)["inventory_items"].select(
        "item_code", "id", "item_name", "item_category", "unit", "current_stock", "low_stock_threshold", "warning_stock_threshold"
    )


def bom_after_changes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The bill of materials after all edits of items and BOM lines, applied together; both tables are written."""
    return _both(spark, root, folder)["bom_items"].select("id", "product_code", "material_code", "required_quantity", "unit", "notes")


def _both(spark: SparkSession, root: str, folder: str | None) -> dict[str, DataFrame]:
    items, lines = lifetimes.after_changes(*tables.read_many(spark, root, "inventory_items", "bom_items", "admin_changes"))
    return tables.write_results({"inventory_items": items, "bom_items": lines}, "edits", folder)


_ITEM_CHANGES = f"""c AS (SELECT *, {trim_sql('target_key')} AS k FROM admin_changes WHERE target = 'items'),
r AS (SELECT c.*, coalesce(bc.item_code, bi.item_code) AS item FROM c
  LEFT JOIN inventory_items bc ON c.key_type = 'code' AND c.k = bc.item_code
  LEFT JOIN inventory_items bi ON c.key_type = 'id' AND regexp_full_match(c.k, '[0-9]+') AND TRY_CAST(c.k AS BIGINT) = bi.id),
d AS (SELECT item, min(seq) AS del_seq FROM r WHERE action = 'delete' AND item IS NOT NULL GROUP BY item),
x AS (SELECT r.*, d.del_seq, r.item IS NOT NULL AND (d.del_seq IS NULL OR d.del_seq > r.seq) AS remains
  FROM r LEFT JOIN d ON r.item = d.item)"""

UPDATE_THRESHOLDS_SQL = f"""
WITH {_ITEM_CHANGES}
SELECT change_id,
  CASE WHEN NOT remains THEN 'not_found'
    WHEN key_type = 'code' AND NOT (coalesce(warning_stock_threshold, 0) >= coalesce(low_stock_threshold, 0)) THEN 'invalid'
    WHEN key_type <> 'code' AND NOT (coalesce(warning_stock_threshold, 0) > coalesce(low_stock_threshold, 0)) THEN 'invalid'
    ELSE 'applied' END AS outcome,
  CAST(coalesce(low_stock_threshold, 0) AS INTEGER) AS low_stock_threshold,
  CAST(coalesce(warning_stock_threshold, 0) AS INTEGER) AS warning_stock_threshold
FROM x WHERE action = 'thresholds'
"""

UPDATE_ITEMS_SQL = f"""
WITH {_ITEM_CHANGES},
u AS (SELECT change_id, remains, {trim_sql('new_name')} AS n, {trim_sql('new_unit')} AS un, {trim_sql('new_category')} AS ct FROM x WHERE action = 'update'),
o AS (SELECT *, CASE WHEN n IS NULL OR n = '' OR un IS NULL OR un = '' OR ct IS NULL
    OR ct NOT IN ('{domain.RAW_MATERIAL}', '{domain.PACKAGING}', '{domain.COMPONENT}', '{domain.PRODUCT}') THEN 'invalid'
  WHEN NOT remains THEN 'not_found' ELSE 'applied' END AS outcome FROM u)
SELECT change_id, outcome, CASE WHEN outcome = 'applied' THEN n END AS item_name, CASE WHEN outcome = 'applied' THEN un END AS unit,
  CASE WHEN outcome = 'applied' THEN ct END AS item_category FROM o
"""

DELETE_ITEMS_SQL = f"""
WITH {_ITEM_CHANGES},
l AS (SELECT b.id, least(dp.del_seq, dm.del_seq) AS gone FROM bom_items b
  LEFT JOIN d dp ON b.product_code = dp.item LEFT JOIN d dm ON b.material_code = dm.item),
g AS (SELECT gone AS seq, count(*) AS n FROM l WHERE gone IS NOT NULL GROUP BY gone)
SELECT x.change_id, CASE WHEN x.item IS NOT NULL AND x.del_seq = x.seq THEN 'applied' ELSE 'not_found' END AS outcome,
  CAST(CASE WHEN x.item IS NOT NULL AND x.del_seq = x.seq THEN coalesce(g.n, 0) ELSE 0 END AS BIGINT) AS bom_lines_removed
FROM x LEFT JOIN g ON x.seq = g.seq WHERE x.action = 'delete'
"""


def change_cost_rules(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The rule table after all rule changes."""
    rules, ch = tables.read_many(spark, root, "cost_config_items", "admin_changes")
    outcomes, after = changes.change_cost_rules(rules, ch)
    return tables.write_results({"outcomes": outcomes, "cost_config_items": after}, "cost-rules", folder)["cost_config_items"].select("id", "item_name", "item_type", "default_value", "description", "is_active")


def update_legacy_config(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The legacy configuration table after all updates."""
    cfg, ch = tables.read_many(spark, root, "cost_config", "admin_changes")
    outcomes, after = changes.update_legacy_config(cfg, ch)
    return tables.write_results({"outcomes": outcomes, "cost_config": after}, "legacy-config", folder)["cost_config"].select("id", "config_type", "config_value", "updated_at")


UPDATE_LEGACY_CONFIG_SQL = f"""
WITH c AS (SELECT *, {trim_sql('target_key')} AS k FROM admin_changes WHERE target = 'legacy_config' AND action = 'update' AND rule_value IS NOT NULL),
a AS (SELECT k, arg_max(rule_value, seq) AS v, arg_max(requested_at, seq) AS at FROM c WHERE k IN (SELECT config_type FROM cost_config) GROUP BY k)
SELECT g.id, g.config_type, coalesce(a.v, g.config_value) AS config_value, coalesce(a.at, g.updated_at) AS updated_at
FROM cost_config g LEFT JOIN a ON g.config_type = a.k
"""
