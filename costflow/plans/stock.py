"""Stock jobs over the movement feed: replay, valuation, receipts, ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow import tables
from costflow.functions import domain
from costflow.operators import ingest, origins, stock
from costflow.plans.sqlbits import cell_sql, decimal_sql


def stock_replay(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock, moving-average price and value of every item after the whole feed."""
    mv, items = tables.read_many(spark, root, "stock_movements", "inventory_items")
    return stock.stock_replay(mv, items)


def stock_replay_revalued(spark: SparkSession, root: str) -> DataFrame:
    """The replay with value reset to stock times price after every movement."""
    mv, items = tables.read_many(spark, root, "stock_movements", "inventory_items")
    return stock.stock_replay(mv, items, revalue=True)


def monthly_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock, movements and value of every item in every month, late bookings in the month they belong to."""
    mv, items = tables.read_many(spark, root, "stock_movements", "inventory_items")
    return stock.monthly_report(mv, items)


def late_booking_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What movements recorded after a month had ended change in that month's closing figures."""
    mv, items = tables.read_many(spark, root, "stock_movements", "inventory_items")
    return stock.late_corrections(mv, items)


def stock_origin_trace(spark: SparkSession, root: str) -> DataFrame:
    """Which purchases and receipts each issue used, and which are still in stock, for recalls and stock ageing."""
    mv, items = tables.read_many(spark, root, "stock_movements", "inventory_items")
    return origins.stock_origins(mv, items)


STOCK_ORIGIN_TRACE_SQL = """
WITH mv AS (SELECT DISTINCT ON (movement_id) * FROM stock_movements
  WHERE kind IN ('receipt', 'issue', 'production') OR (kind = 'purchase' AND unit_price IS NOT NULL)),
entries AS (
  SELECT item_code, kind IN ('purchase', 'receipt') AS incoming, kind, movement_id AS id, seq, quantity, moved_at, reference
  FROM mv SEMI JOIN inventory_items USING (item_code)
  UNION ALL SELECT item_code, current_stock > 0, 'opening', NULL, -1, abs(current_stock), NULL, NULL FROM inventory_items WHERE current_stock <> 0),
placed AS (SELECT *, sum(quantity) OVER (PARTITION BY item_code, incoming ORDER BY seq, id) AS until FROM entries),
ends AS (SELECT item_code, s.incoming, coalesce(max(until), 0) AS total
  FROM inventory_items CROSS JOIN (VALUES (true), (false)) s(incoming) LEFT JOIN placed p USING (item_code, incoming) GROUP BY ALL),
both_sides AS (SELECT item_code, incoming, kind, id, moved_at, reference, until - quantity AS since, until FROM placed
  UNION ALL SELECT item_code, incoming, CASE WHEN incoming THEN 'missing' ELSE 'in_stock' END, NULL, NULL, NULL, total, CAST('infinity' AS DOUBLE) FROM ends)
SELECT i.item_code, i.kind AS source, i.id AS source_id, o.kind AS use, o.id AS use_id,
  least(i.until, o.until) - greatest(i.since, o.since) AS quantity, i.moved_at AS came_at, o.reference
FROM both_sides i JOIN both_sides o ON i.item_code = o.item_code AND i.incoming AND NOT o.incoming AND i.since < o.until AND o.since < i.until
WHERE NOT (i.kind = 'missing' AND o.kind = 'in_stock') AND least(i.until, o.until) - greatest(i.since, o.since) > 0.000001
"""


def replayed_inventory_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Category summary after replaying the movement feed."""
    mv, items = tables.read_many(spark, root, "stock_movements", "inventory_items")
    return stock.replayed_inventory_by_category(mv, items)


def finished_goods_receipt(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Closing state of every product that received finished goods; rejected receipts and ledger lines are written."""
    mv, items = tables.read_many(spark, root, "stock_movements", "inventory_items")
    received, rejected, ledger = stock.finished_goods_receipt(mv, items)
    return tables.write_results({"received": received, "rejected": rejected, "ledger": ledger}, "receipts", folder)["received"]


def purchase_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Stock and average price after adding all counted purchases to opening stock."""
    rows, items = tables.read_many(spark, root, "purchase_upload_rows", "inventory_items")
    counted = ingest.latest_purchases(ingest.parse_purchase_rows(rows, strict=False)).select(
        "item_code", F.col("qty").alias("quantity"), F.col("price").alias("unit_price"), F.col("fees").alias("other_fees")
    )
    return stock.purchase_valuation(counted, items)


PURCHASE_VALUATION_SQL = f"""
WITH pr AS (SELECT DISTINCT ON (seq) * FROM purchase_upload_rows),
pc AS (SELECT seq, {cell_sql('purchase_id')} AS purchase_id, {cell_sql('item_code')} AS item_code,
  {decimal_sql('quantity')} AS qty, {decimal_sql('unit_price')} AS price,
  CASE WHEN {cell_sql('other_fees')} IS NULL THEN 0.0 ELSE {decimal_sql('other_fees')} END AS fees FROM pr),
pv AS (SELECT * FROM pc WHERE purchase_id IS NOT NULL AND item_code IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL AND fees IS NOT NULL),
pl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY seq DESC) AS rn FROM pv) WHERE rn = 1),
agg AS (SELECT item_code, sum(qty) AS q, sum(qty * price + fees) AS v, count(*) AS purchases FROM pl GROUP BY item_code),
t AS (SELECT a.item_code, coalesce(i.current_stock, 0.0) + a.q AS s, coalesce(i.total_value, 0.0) + a.v AS v, a.purchases
  FROM agg a LEFT JOIN inventory_items i ON a.item_code = i.item_code)
SELECT item_code, s AS current_stock, v AS total_value, CASE WHEN s > 0 THEN v / s ELSE 0.0 END AS weighted_avg_price, purchases FROM t
"""


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stock ledger built from the movement feed."""
    return stock.stock_ledger(tables.read(spark, root, "stock_movements"))


STOCK_LEDGER_SQL = f"""
WITH mv AS (SELECT DISTINCT ON (movement_id) * FROM stock_movements WHERE kind IN ('receipt', 'issue', 'production'))
SELECT row_number() OVER (ORDER BY seq) AS id, movement_id, item_code,
  CASE kind WHEN 'receipt' THEN '{domain.TX_IN}' WHEN 'issue' THEN '{domain.TX_OUT}' ELSE '{domain.TX_PRODUCTION}' END AS transaction_type,
  CASE WHEN kind = 'production' THEN -quantity ELSE quantity END AS quantity,
  CASE WHEN kind = 'production' THEN 0.0 ELSE unit_price END AS unit_price,
  CASE WHEN kind = 'production' THEN 0.0 ELSE unit_price * quantity END AS total_amount,
  moved_at AS transaction_date,
  CASE WHEN reference IS NULL THEN NULL
    WHEN kind = 'issue' THEN '销售订单 ' || reference || ' 出库'
    WHEN kind = 'receipt' THEN '{stock.RECEIPT_NOTE}' || reference
    ELSE '{stock.PRODUCTION_NOTE}' || reference END AS notes
FROM mv ORDER BY id
"""


def recent_movements(spark: SparkSession, root: str, n: int = 20, contains: str | None = None) -> DataFrame:
    """The newest ledger movements, optionally filtered by reference text."""
    return stock.recent_movements(tables.read(spark, root, "stock_movements"), n, contains)


RECENT_MOVEMENTS_SQL = """
WITH mv AS (SELECT DISTINCT ON (movement_id) * FROM stock_movements WHERE kind <> 'purchase')
SELECT CAST(row_number() OVER (ORDER BY moved_at DESC NULLS LAST, seq DESC) AS INTEGER) AS rank,
  movement_id, item_code, kind, quantity, unit_price, reference, moved_at
FROM mv ORDER BY rank LIMIT 20
"""
