"""Listing and summary jobs over stored items, BOM lines, cost rules, orders and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costflow import tables
from costflow.functions import domain
from costflow.operators import costing, reports
from costflow.plans.sqlbits import LATEST_COST_CTE, name_or_sql


def inventory_list(spark: SparkSession, root: str, category: str | None = None, by: str = "name") -> DataFrame:
    """Items grouped by category and sorted by name (or stock, or code), with default thresholds."""
    return reports.inventory_list(tables.read(spark, root, "inventory_items"), category, by)


INVENTORY_LIST_SQL = """
SELECT row_number() OVER (ORDER BY item_category NULLS FIRST, item_name NULLS FIRST, item_code NULLS FIRST) AS rank,
  item_code, item_name, item_category, unit, current_stock, weighted_avg_price, total_value,
  coalesce(low_stock_threshold, 100) AS low_stock_threshold, coalesce(warning_stock_threshold, 200) AS warning_stock_threshold
FROM inventory_items ORDER BY rank
"""


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    """Items below their low-stock threshold, lowest stock first."""
    return reports.low_stock(tables.read(spark, root, "inventory_items"))


LOW_STOCK_SQL = """
SELECT item_code, item_name, current_stock, weighted_avg_price,
  coalesce(low_stock_threshold, 100) AS low_stock_threshold, coalesce(warning_stock_threshold, 200) AS warning_stock_threshold
FROM inventory_items WHERE current_stock < coalesce(low_stock_threshold, 100)
ORDER BY current_stock, item_code
"""


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Every item's stock with a negative-stock flag."""
    return reports.stock_status(tables.read(spark, root, "inventory_items"))


STOCK_STATUS_SQL = """
SELECT item_code, current_stock, current_stock < 0 AS is_negative FROM inventory_items ORDER BY item_code
"""


def material_list(spark: SparkSession, root: str) -> DataFrame:
    """Raw materials, packaging and components, in that order, then by code."""
    return reports.material_list(tables.read(spark, root, "inventory_items"))


MATERIAL_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE item_category WHEN '{domain.RAW_MATERIAL}' THEN 0 WHEN '{domain.PACKAGING}' THEN 1 ELSE 2 END, item_code) AS rank,
  item_code, item_name, item_category, unit, current_stock, weighted_avg_price
FROM inventory_items WHERE item_category IN ('{domain.RAW_MATERIAL}', '{domain.PACKAGING}', '{domain.COMPONENT}')
ORDER BY rank
"""


def inventory_totals(spark: SparkSession, root: str) -> DataFrame:
    """One-row inventory summary."""
    return reports.inventory_totals(tables.read(spark, root, "inventory_items"))


INVENTORY_TOTALS_SQL = """
SELECT count(*) AS total_items, coalesce(sum(current_stock), 0.0) AS total_stock,
  CAST(trunc(coalesce(sum(current_stock), 0.0)) AS BIGINT) AS total_stock_int,
  coalesce(sum(total_value), 0.0) AS total_value, count(DISTINCT item_category) AS total_categories
FROM inventory_items
"""


def inventory_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Count, stock, value and mean price per category, largest value first."""
    return reports.inventory_by_category(tables.read(spark, root, "inventory_items"))


INVENTORY_BY_CATEGORY_SQL = f"""
SELECT CASE WHEN item_category IS NULL OR item_category = '' THEN '{domain.UNCATEGORISED}' ELSE item_category END AS category,
  count(*) AS item_count, coalesce(sum(current_stock), 0.0) AS total_stock, coalesce(sum(total_value), 0.0) AS total_value,
  avg(weighted_avg_price) AS avg_price
FROM inventory_items GROUP BY 1 ORDER BY total_value DESC, category
"""


def bom_list(spark: SparkSession, root: str) -> DataFrame:
    """All BOM lines with product and material names."""
    bom, items = tables.read_many(spark, root, "bom_items", "inventory_items")
    return reports.bom_list(bom, items)


BOM_LIST_SQL = f"""
SELECT b.id, b.product_code, {name_or_sql('p.item_name', f"'{domain.UNKNOWN_PRODUCT}'")} AS product_name,
  b.material_code, {name_or_sql('m.item_name', f"'{domain.UNKNOWN_MATERIAL}'")} AS material_name,
  b.required_quantity, b.unit, coalesce(b.notes, '') AS notes, b.created_at
FROM bom_items b LEFT JOIN inventory_items p ON b.product_code = p.item_code
LEFT JOIN inventory_items m ON b.material_code = m.item_code
ORDER BY b.product_code, b.material_code, b.id
"""


def products_with_bom(spark: SparkSession, root: str) -> DataFrame:
    """Products with a BOM, their names and line counts."""
    bom, items = tables.read_many(spark, root, "bom_items", "inventory_items")
    return reports.products_with_bom(bom, items)


PRODUCTS_WITH_BOM_SQL = f"""
SELECT b.product_code, {name_or_sql('any_value(i.item_name)', 'b.product_code')} AS product_name, count(*) AS bom_items_count
FROM bom_items b LEFT JOIN inventory_items i ON b.product_code = i.item_code
GROUP BY b.product_code ORDER BY b.product_code
"""


def bom_unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    """BOM lines naming a product or material that is not an item."""
    bom, items = tables.read_many(spark, root, "bom_items", "inventory_items")
    return reports.bom_unknown_codes(bom, items)


BOM_UNKNOWN_CODES_SQL = """
SELECT id AS bom_id, product_code, material_code,
  product_code NOT IN (SELECT item_code FROM inventory_items WHERE item_code IS NOT NULL) AS unknown_product,
  material_code NOT IN (SELECT item_code FROM inventory_items WHERE item_code IS NOT NULL) AS unknown_material
FROM bom_items
WHERE product_code NOT IN (SELECT item_code FROM inventory_items WHERE item_code IS NOT NULL)
   OR material_code NOT IN (SELECT item_code FROM inventory_items WHERE item_code IS NOT NULL)
"""


def bom_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs stored more than once, most repeated first."""
    return reports.bom_duplicates(tables.read(spark, root, "bom_items"))


BOM_DUPLICATES_SQL = """
SELECT product_code, material_code, count(*) AS duplicate_count, max(id) AS keep_id
FROM bom_items GROUP BY product_code, material_code HAVING count(*) > 1
ORDER BY duplicate_count DESC, product_code, material_code
"""


def bom_unique_migration(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The cleaned BOM: the highest id per (product, material) pair. The pairs that were repeated are written beside it."""
    bom = tables.read(spark, root, "bom_items")
    after = reports.dedupe_bom(bom).select("id", "product_code", "material_code", "required_quantity", "unit", "notes", "created_at")
    written = tables.write_results({"repeated_pairs": reports.bom_duplicates(bom), "bom_items": after}, "unique-bom", folder)
    return written["bom_items"]


BOM_UNIQUE_MIGRATION_SQL = """
SELECT id, product_code, material_code, required_quantity, unit, notes, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code, material_code ORDER BY id DESC) AS rn FROM bom_items)
WHERE rn = 1
"""


def active_cost_rules(spark: SparkSession, root: str) -> DataFrame:
    """Active cost rules by id."""
    return reports.active_cost_rules(tables.read(spark, root, "cost_config_items"))


ACTIVE_COST_RULES_SQL = """
SELECT id, item_name, item_type, default_value, unit, coalesce(description, '') AS description, created_at, updated_at
FROM cost_config_items WHERE is_active ORDER BY id
"""


def order_list(spark: SparkSession, root: str, size: int = 9) -> DataFrame:
    """All orders newest first with rank and page number."""
    rows, _count = reports.order_list(tables.read(spark, root, "sales_orders"), size)
    return rows


ORDER_LIST_SQL = """
SELECT rank, CAST((rank - 1) // 9 + 1 AS BIGINT) AS page, order_id, customer_name, order_date, amount, product_details FROM (
  SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id NULLS FIRST) AS rank, * FROM sales_orders)
ORDER BY rank
"""


def latest_costs(spark: SparkSession, root: str) -> DataFrame:
    """Newest cost record of each product with its name, newest first."""
    costs, items = tables.read_many(spark, root, "production_costs", "inventory_items")
    return costing.latest_costs(costs, items)


LATEST_COSTS_SQL = f"""
WITH {LATEST_COST_CTE}
SELECT l.product_code, {name_or_sql('i.item_name', 'l.product_code')} AS product_name, l.cost_id,
  l.material_cost, l.labor_cost, l.management_cost, l.transport_cost, l.other_cost, l.tax_cost, l.total_cost,
  l.quantity, l.unit_cost, l.calculation_date
FROM latest l LEFT JOIN inventory_items i ON l.product_code = i.item_code
ORDER BY l.calculation_date DESC NULLS LAST, l.id DESC
"""


def cost_components(spark: SparkSession, root: str) -> DataFrame:
    """Ranked components of each product's latest cost, tax included."""
    return costing.cost_components(tables.read(spark, root, "production_costs"))


def _components_sql(components) -> str:
    parts = " UNION ALL ".join(f"SELECT product_code, total_cost, '{c}' AS component, {c}_cost AS value, {i} AS pos FROM latest" for i, c in enumerate(components))
    return parts


COST_COMPONENTS_SQL = f"""
WITH {LATEST_COST_CTE}, parts AS ({_components_sql(costing.COMPONENTS)})
SELECT product_code, component, value,
  CASE WHEN total_cost > 0 THEN floor(value / total_cost * 100 * 100 + 0.5) / 100.0 ELSE 0.0 END AS percentage,
  component = 'tax' AS is_tax,
  CAST(row_number() OVER (PARTITION BY product_code ORDER BY value DESC, pos) AS INTEGER) AS rank
FROM parts
"""


def cost_structure(spark: SparkSession, root: str) -> DataFrame:
    """Five shares (tax left out) of each product's latest total cost."""
    costs, items = tables.read_many(spark, root, "production_costs", "inventory_items")
    return costing.cost_structure(costs, items)


COST_STRUCTURE_SQL = f"""
WITH {LATEST_COST_CTE}, parts AS ({_components_sql(costing.COMPONENTS[:5])})
SELECT p.product_code, {name_or_sql('i.item_name', 'p.product_code')} AS product_name, p.total_cost, p.component, p.value,
  CASE WHEN p.total_cost > 0 THEN floor(p.value / p.total_cost * 100 * 100 + 0.5) / 100.0 ELSE 0.0 END AS percentage
FROM parts p LEFT JOIN inventory_items i ON p.product_code = i.item_code
"""


def recent_costs(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The most recent cost records across all products."""
    return costing.recent_costs(tables.read(spark, root, "production_costs"), n)


RECENT_COSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY calculation_date DESC NULLS LAST, id DESC) AS INTEGER) AS rank, id, cost_id, product_code,
  coalesce(material_cost, 0.0) AS material_cost, coalesce(labor_cost, 0.0) AS labor_cost,
  coalesce(management_cost, 0.0) AS management_cost, coalesce(transport_cost, 0.0) AS transport_cost,
  coalesce(other_cost, 0.0) AS other_cost, coalesce(tax_cost, 0.0) AS tax_cost, coalesce(total_cost, 0.0) AS total_cost,
  coalesce(quantity, 0.0) AS quantity, coalesce(unit_cost, 0.0) AS unit_cost, calculation_date
FROM production_costs ORDER BY rank LIMIT 50
"""


def costed_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one cost record."""
    costs, items = tables.read_many(spark, root, "production_costs", "inventory_items")
    return costing.costed_products(costs, items)


COSTED_PRODUCTS_SQL = f"""
SELECT c.product_code, {name_or_sql('i.item_name', 'c.product_code')} AS product_name
FROM (SELECT DISTINCT product_code FROM production_costs) c LEFT JOIN inventory_items i ON c.product_code = i.item_code
ORDER BY c.product_code
"""


def approx_distinct_customers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct customers per product."""
    from costflow.operators import approx

    return approx.approx_distinct_customers(tables.read(spark, root, "sales_orders"))


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per product."""
    from costflow.operators import approx

    return approx.approx_amount_quantiles(tables.read(spark, root, "sales_orders"))
