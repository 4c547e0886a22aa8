"""Streams against a plain walk over the whole feed, for several ways to cut it."""

import os

import pytest

from brute import replay
from costflow.operators import stock
from costflow.plans import streams
from costflow.streaming import sales_stream


def arrival(m):
    return m["recorded_at"], m["seq"], m["movement_id"]


def crossings(movements, items):
    """Alerts of a feed (dicts) walked through in order of arrival."""
    now = {i["item_code"]: i["current_stock"] or 0.0 for i in items}
    low = {i["item_code"]: 100 if i["low_stock_threshold"] is None else i["low_stock_threshold"] for i in items}
    seen, out = set(), {}
    for m in sorted(movements, key=arrival):
        code = m["item_code"]
        if m["movement_id"] in seen or code not in now or m["kind"] == "purchase" and m["unit_price"] is None:
            continue
        seen.add(m["movement_id"])
        before = now[code]
        now[code] += m["quantity"] if m["kind"] in ("purchase", "receipt") else -m["quantity"]
        if round(before, 6) >= low[code] > round(now[code], 6):
            out[m["movement_id"]] = (code, before, now[code], low[code], m["recorded_at"])
    return out


@pytest.fixture(scope="module")
def small(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    moves, items = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("stock_movements", "inventory_items"))
    return root, moves, items, [r.asDict() for r in moves.collect()], [r.asDict() for r in items.collect()]


@pytest.mark.parametrize("parts", [1, 3])
def test_alerts_for_any_batching(spark, small, monkeypatch, parts):
    root, _, _, moves, items = small
    monkeypatch.setattr(streams, "PARTS", parts)
    got = {r.movement_id: tuple(r)[1:] for r in streams.low_stock_crossings(spark, root).collect()}
    want = crossings(moves, items)
    assert got == {k: (c, pytest.approx(b), pytest.approx(a), t, at) for k, (c, b, a, t, at) in want.items()} and len(got) > 20


def test_state_follows_order_of_arrival(spark, small, monkeypatch):
    root, _, _, moves, items = small
    monkeypatch.setattr(streams, "PARTS", 3)
    ordered = [{**m, "seq": i} for i, m in enumerate(sorted(moves, key=arrival))]
    want = replay(ordered, items)
    got = {r.item_code: tuple(r)[1:] for r in streams.stock_state_stream(spark, root).collect()}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_ledger_has_each_movement_once(spark, small, monkeypatch):
    root, moves, *_ = small
    monkeypatch.setattr(streams, "PARTS", 2)
    got = streams.ledger_append_stream(spark, root)
    want = stock.stock_ledger_rows(moves.dropDuplicates(["movement_id"])).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_uploads_arrive_as_whole_files_from_many_tasks(spark):
    # Made up: 40 upload files of 50 rows each.
    rows = spark.range(2000).selectExpr("concat('f', id div 50) AS batch_id", "id AS seq")
    parts = list(sales_stream.slices(rows, 4))
    assert all(part.rdd.getNumPartitions() > 1 for part in parts)
    parts = [part.collect() for part in parts]
    files = [{r.batch_id for r in part} for part in parts]
    assert sum(map(len, parts)) == 2000 and sum(map(len, files)) == len(set().union(*files)) == 40
    assert all(max(r.seq for r in a) < min(r.seq for r in b) for a, b in zip(parts, parts[1:]))
