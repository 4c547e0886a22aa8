"""First in, first out: hand-worked cases, and a frequent item that spreads over several parts."""

import datetime as dt
from collections import deque

from pyspark.sql import functions as F

from costflow.operators import origins
from costflow.operators.ordering import next_values

MOVES = "movement_id long, seq long, item_code string, kind string, quantity double, unit_price double, reference string, moved_at timestamp"
ITEMS = "item_code string, current_stock double"
T = dt.datetime(2024, 1, 1)


def trace(spark, moves, items):
    df = spark.createDataFrame([(i, i, *m, f"R{i}", T) for i, m in enumerate(moves, 1)], MOVES)
    rows = origins.stock_origins(df.union(df.limit(3)), spark.createDataFrame(items, ITEMS)).collect()
    return {(r.item_code, r.source, r.source_id, r.use, r.use_id): round(r.quantity, 6) for r in rows}


def test_units_are_matched_in_the_order_they_came(spark):
    moves = [
        ("A", "issue", 4.0, None), ("A", "purchase", 5.0, 1.0), ("A", "purchase", 9.0, None), ("A", "receipt", 0.0, None),
        ("A", "receipt", 2.5, None), ("A", "production", 6.0, None), ("B", "purchase", 3.0, 1.0), ("B", "issue", 2.0, None), ("X", "issue", 1.0, None),
        ("C", "issue", 1.5, None),
    ]
    assert trace(spark, moves, [("A", 3.0), ("B", -1.0), ("C", None), ("D", 0.0), ("E", 7.0)]) == {
        ("A", "opening", None, "issue", 1): 3, ("A", "purchase", 2, "issue", 1): 1, ("A", "purchase", 2, "production", 6): 4,
        ("A", "receipt", 5, "production", 6): 2, ("A", "receipt", 5, "in_stock", None): 0.5,
        ("B", "purchase", 7, "opening", None): 1, ("B", "purchase", 7, "issue", 8): 2,
        ("C", "missing", None, "issue", 10): 1.5, ("E", "opening", None, "in_stock", None): 7,
    }


def test_a_frequent_item_matches_a_queue(spark):
    moves = [("A", "purchase" if i % 3 else "issue", (i * 7 % 11 + 1) / 10, 1.0) for i in range(600)]
    got = trace(spark, moves, [("A", 0.0)])
    came = deque([i, round(q * 10)] for i, (_, k, q, _) in enumerate(moves, 1) if k == "purchase")
    want = {}
    for i, (_, kind, q, _) in enumerate(moves, 1):
        left = round(q * 10) if kind == "issue" else 0
        while left:
            n = min(left, came[0][1])
            want["A", "purchase", came[0][0], "issue", i] = n / 10
            left, came[0][1] = left - n, came[0][1] - n
            if not came[0][1]:
                came.popleft()
    want |= {("A", "purchase", i, "in_stock", None): n / 10 for i, n in came}
    assert got == want


def test_next_values_cross_parts(spark):
    df = spark.range(1000).select(F.lit("k").alias("key"), "id", F.when(F.col("id") % 400 == 7, F.col("id")).alias("rare"))
    got = {r.id: r.next_rare for r in next_values(df, "key", ["id"], ["rare"]).collect()}
    assert got == {i: next((x for x in (7, 407, 807) if x > i), None) for i in range(1000)}
