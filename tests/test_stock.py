"""Moving-average stock replay: hand-worked cases and a brute-force sequential check."""

import datetime as dt
import math
import os

import pytest

from brute import late_corrections as brute_late_corrections
from brute import monthly as brute_monthly
from brute import replay as brute_replay
from costflow.operators import stock

ITEM_SCHEMA = "item_code string, item_category string, current_stock double, weighted_avg_price double, total_value double"
MV_SCHEMA = (
    "movement_id long, seq long, item_code string, kind string, quantity double, unit_price double, "
    "other_fees double, reference string, moved_at timestamp, recorded_at timestamp"
)
T0 = dt.datetime(2024, 1, 1)


def mv(mid, seq, code, kind, q, p=None, f=None, ref=None):
    p = None if p is None else float(p)
    f = None if f is None else float(f)
    return (mid, seq, code, kind, float(q), p, f, ref, T0 + dt.timedelta(minutes=seq), T0 + dt.timedelta(minutes=seq))


def closing(df):
    return {r.item_code: (r.current_stock, r.weighted_avg_price, r.total_value, r.movements) for r in df.collect()}


def assert_state(got, want):
    assert set(got) == set(want)
    for k in want:
        for g, w in zip(got[k], want[k]):
            assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], want[k])


# Made-up movement feed with odd rows: a redelivered copy, an unknown code, an unpriced
# purchase, zero quantities, negative opening stock and a receipt that lands on zero.
ODD_ITEMS = [
    ("A", "产品", 10.0, 5.0, 50.0),
    ("B", "原材料", -3.0, 2.0, -6.0),
    ("C", "产品", None, None, None),
    ("D", "包装", 0.0, 0.0, 0.0),
]
ODD_MOVES = [
    mv(1, 1, "A", "receipt", 10, 7.0),
    mv(2, 2, "B", "purchase", 5, 4.0, 1.0),
    mv(2, 2, "B", "purchase", 5, 4.0, 1.0),
    mv(3, 3, "Z", "purchase", 9, 1.0),
    mv(4, 4, "B", "purchase", 4, None),
    mv(5, 5, "C", "issue", 2),
    mv(6, 6, "C", "receipt", 2, 9.0),
    mv(7, 7, "D", "purchase", 0, 3.0, 2.0),
    mv(8, 8, "A", "production", 3),
    mv(9, 9, "A", "issue", 1),
    mv(10, 10, "B", "production", 0),
    mv(11, 11, "A", "receipt", 4),
    mv(12, 12, "D", "receipt", 3, 2.5),
    mv(13, 13, "B", "issue", 1.5),
    mv(14, 14, "A", "purchase", 2, 8.0, 0.5),
]


@pytest.mark.parametrize("revalue", [False, True])
@pytest.mark.parametrize("chunk_rows,fanout", [(4096, 4096), (2, 2), (1, 3)])
def test_replay_matches_sequential_fold(spark, revalue, chunk_rows, fanout):
    items = spark.createDataFrame(ODD_ITEMS, ITEM_SCHEMA)
    moves = spark.createDataFrame(ODD_MOVES, MV_SCHEMA)
    got = closing(stock.replay(moves, items, revalue=revalue, chunk_rows=chunk_rows, fanout=fanout))
    want = brute_replay([r.asDict() for r in moves.collect()], [r.asDict() for r in items.collect()], revalue=revalue)
    assert_state(got, want)


def test_priced_receipt_keeps_old_average_in_value(spark):
    # Stock 10 at 5, receive 10 at 7: stock 20, average 6, value 100 (120 with revaluation).
    items = spark.createDataFrame([("P", "产品", 10.0, 5.0, 50.0)], ITEM_SCHEMA)
    moves = spark.createDataFrame([mv(1, 1, "P", "receipt", 10, 7.0)], MV_SCHEMA)
    assert_state(closing(stock.replay(moves, items)), {"P": (20.0, 6.0, 100.0, 1)})
    assert_state(closing(stock.replay(moves, items, revalue=True)), {"P": (20.0, 6.0, 120.0, 1)})


def test_purchase_template_from_empty_stock(spark):
    # Purchase template rows: values 1300, 930, 1060, 160, 1415; averages 13, 18.6, 5.3, 0.16, 2.83.
    rows = [("MAT001", 100, 12.5, 50), ("MAT002", 50, 18.0, 30), ("MAT003", 200, 5.2, 20), ("MAT004", 1000, 0.15, 10), ("MAT005", 500, 2.8, 15)]
    items = spark.createDataFrame([(c, "原材料", 0.0, 0.0, 0.0) for c, *_ in rows], ITEM_SCHEMA)
    moves = spark.createDataFrame([mv(i, i, c, "purchase", q, p, f) for i, (c, q, p, f) in enumerate(rows, 1)], MV_SCHEMA)
    got = closing(stock.replay(moves, items))
    want = {"MAT001": (100, 13.0, 1300), "MAT002": (50, 18.6, 930), "MAT003": (200, 5.3, 1060), "MAT004": (1000, 0.16, 160), "MAT005": (500, 2.83, 1415)}
    for k, (s, a, v) in want.items():
        assert math.isclose(got[k][0], s) and math.isclose(got[k][1], a) and math.isclose(got[k][2], v)


def test_stale_value_after_production(spark):
    # After the sales template, RAW001 is 698 at 8.5 with value still 5950; buying 100 at 10
    # gives 8.709273 (8.687970 when value is revalued after every movement).
    items = spark.createDataFrame([("RAW001", "原材料", 700.0, 8.5, 5950.0)], ITEM_SCHEMA)
    moves = spark.createDataFrame([mv(1, 1, "RAW001", "production", 2), mv(2, 2, "RAW001", "purchase", 100, 10.0)], MV_SCHEMA)
    assert math.isclose(closing(stock.replay(moves, items))["RAW001"][1], 8.709273, abs_tol=1e-6)
    assert math.isclose(closing(stock.replay(moves, items, revalue=True))["RAW001"][1], 8.687970, abs_tol=1e-6)


def test_replay_on_test_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    moves = spark.read.parquet(os.path.join(root, "stock_movements.parquet"))
    items = spark.read.parquet(os.path.join(root, "inventory_items.parquet"))
    want = brute_replay([r.asDict() for r in moves.collect()], [r.asDict() for r in items.collect()])
    assert_state(closing(stock.replay(moves, items, chunk_rows=16, fanout=4)), want)
    assert_state(closing(stock.replay(moves, items)), want)


def test_finished_goods_receipt_only_products_and_truncates(spark):
    items = spark.createDataFrame(ODD_ITEMS, ITEM_SCHEMA)
    moves = spark.createDataFrame([mv(1, 1, "A", "receipt", 2.7, 6.0), mv(2, 2, "D", "receipt", 3, 1.0), mv(3, 3, "A", "receipt", 1.2)], MV_SCHEMA)
    received, rejected, ledger = stock.finished_goods_receipt(moves, items)
    got = closing(received.withColumnRenamed("receipts", "movements"))
    # A: 10 at 5, +2 at 6 -> 12 at (50+12)/12, value 12*5; +1 unpriced -> 13, value 13*avg
    a1 = (5 * 10 + 2 * 6) / 12
    assert_state(got, {"A": (13.0, a1, 13 * a1, 2)})
    assert [r.item_code for r in rejected.collect()] == ["D"]
    assert ledger.count() == 2


def test_closing_stock_is_opening_plus_signed_quantities(spark, data_dir):
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "sf0.001")
    moves = spark.read.parquet(os.path.join(root, "stock_movements.parquet"))
    items = spark.read.parquet(os.path.join(root, "inventory_items.parquet"))
    got = closing(stock.replay(moves, items))
    signed = (
        stock.applicable(moves.dropDuplicates(["movement_id"]))
        .groupBy("item_code")
        .agg(F.sum(stock.signed_quantity(F.col("kind"), F.col("quantity"))).alias("d"))
    )
    delta = {r.item_code: r.d for r in signed.collect()}
    for r in items.collect():
        want = (r.current_stock or 0.0) + delta.get(r.item_code, 0.0)
        assert math.isclose(got[r.item_code][0], want, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("chunk_rows,fanout", [(4096, 4096), (2, 2)])
def test_monthly_report_matches_sequential_fold(spark, chunk_rows, fanout):
    # Made-up feed: months run against seq (late bookings), one month is empty, A sells out to a remainder of 1e-17.
    months = [2, 1, 2, 2, 1, 4, 4, 1, 2, 4, 1, 2, 2, 4]
    moves = [(*m[:8], dt.datetime(2024, months[m[1] - 1], 1 + m[1]), m[9]) for m in ODD_MOVES]
    for i, q in enumerate((0.1, 0.2), 50):
        moves.append((i, i, "D", "receipt", q, 3.0, None, None, dt.datetime(2024, 4, 30), T0))
    moves.append((60, 60, "D", "issue", 3.3, None, None, None, dt.datetime(2024, 4, 30), T0))
    moves.append((61, 61, "D", "purchase", 0.0, 1.0, 5.0, None, dt.datetime(2024, 4, 30), T0))
    items = spark.createDataFrame([*ODD_ITEMS, ("E", "包装", None, 2.0, None)], ITEM_SCHEMA)
    df = spark.createDataFrame(moves, MV_SCHEMA)
    got = {(r.item_code, r.month): tuple(r)[2:] for r in stock.monthly_report(df, items, chunk_rows=chunk_rows, fanout=fanout).collect()}
    want = brute_monthly([r.asDict() for r in df.collect()], [r.asDict() for r in items.collect()])
    assert len(got) == 20
    assert_state(got, want)


def test_monthly_report_on_test_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    moves = spark.read.parquet(os.path.join(root, "stock_movements.parquet"))
    items = spark.read.parquet(os.path.join(root, "inventory_items.parquet"))
    got = {(r.item_code, r.month): tuple(r)[2:] for r in stock.monthly_report(moves, items).collect()}
    assert_state(got, brute_monthly([r.asDict() for r in moves.collect()], [r.asDict() for r in items.collect()]))


@pytest.mark.parametrize("chunk_rows,fanout", [(4096, 4096), (2, 2)])
def test_late_corrections_match_a_replay_of_each_view(spark, chunk_rows, fanout):
    # Made-up feed: some movements are recorded one or more months after they happened, one never.
    moves = []
    for i, m in enumerate(ODD_MOVES):
        at = dt.datetime(2024, 1 + m[1] % 4, 1 + m[1])
        moves.append((*m[:8], at, None if i == 5 else at + dt.timedelta(days=(0, 40, 3, 75)[m[0] % 4])))
    df, items = spark.createDataFrame(moves, MV_SCHEMA), spark.createDataFrame(ODD_ITEMS, ITEM_SCHEMA)
    got = {(r.item_code, r.month): tuple(r)[2:] for r in stock.late_corrections(df, items, chunk_rows=chunk_rows, fanout=fanout).collect()}
    want = brute_late_corrections([r.asDict() for r in df.collect()], [r.asDict() for r in items.collect()])
    assert len(want) > 4
    assert_state(got, want)
    assert stock.late_corrections(df.limit(0), items).count() == 0


def test_late_corrections_on_test_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    moves = spark.read.parquet(os.path.join(root, "stock_movements.parquet"))
    items = spark.read.parquet(os.path.join(root, "inventory_items.parquet"))
    got = {(r.item_code, r.month): tuple(r)[2:] for r in stock.late_corrections(moves, items).collect()}
    assert_state(got, brute_late_corrections([r.asDict() for r in moves.collect()], [r.asDict() for r in items.collect()]))
