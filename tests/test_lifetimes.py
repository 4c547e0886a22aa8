"""Edits of items and lines against a replay row by row."""

import datetime as dt
import os
import random

import pytest

from costflow.functions import domain
from costflow.operators import lifetimes

ITEM = "id long, item_code string, item_name string, item_category string, unit string, current_stock double, weighted_avg_price double, " \
    "total_value double, low_stock_threshold int, warning_stock_threshold int, last_updated timestamp"
LINE = "id long, product_code string, material_code string, required_quantity double, unit string, notes string, created_at timestamp"
CHANGE = "change_id long, seq long, target string, action string, key_type string, target_key string, new_name string, new_unit string, " \
    "new_category string, low_stock_threshold int, warning_stock_threshold int, material_code string, required_quantity double, notes string, requested_at timestamp"


def cell(x):
    return (x or "").strip() or None


def walk(items, lines, changes):
    items, lines = {i["id"]: dict(i) for i in items}, {x["id"]: dict(x) for x in lines}
    item_no, line_no = max(items, default=0), max(lines, default=0)
    whole = lambda k: int(k) if k and k.isdecimal() and k.isascii() else None
    for c in sorted(changes, key=lambda c: (c["seq"], c["change_id"])):
        key, act = cell(c["target_key"]), c["action"]
        codes = {i["item_code"]: i["id"] for i in items.values()}
        if c["target"] == "items":
            found = codes.get(key) if c["key_type"] == "code" else whole(key)
            if found not in items:
                continue
            i, low, warn = items[found], c["low_stock_threshold"] or 0, c["warning_stock_threshold"] or 0
            new = [cell(c[f]) for f in ("new_name", "new_unit", "new_category")]
            if act == "delete":
                del items[found]
                lines = {k: x for k, x in lines.items() if i["item_code"] not in (x["product_code"], x["material_code"])}
            elif act == "thresholds" and (warn > low or warn == low and c["key_type"] == "code"):
                i.update(low_stock_threshold=low, warning_stock_threshold=warn)
            elif act == "update" and None not in new and new[2] in domain.CATEGORIES:
                i.update(item_name=new[0], unit=new[1], item_category=new[2])
        elif c["target"] == "bom" and act == "add":
            mat, unit = cell(c["material_code"]), c["new_unit"] or "个"
            if None in (key, mat, c["required_quantity"]):
                continue
            line_no += 1
            lines[line_no] = dict(id=line_no, product_code=key, material_code=mat, required_quantity=c["required_quantity"], unit=unit, notes=c["notes"] or "")
            for code, product in ((key, True), (mat, False)):
                if code not in codes:
                    item_no += 1
                    codes[code] = item_no
                    kind = "产品" if product else "包装" if code.startswith("PKG") else "配件" if code.startswith("PART") else "原材料"
                    low, warn = (10, 20) if product else (100, 200)
                    items[item_no] = dict(id=item_no, item_code=code, item_name=code, item_category=kind, unit="个" if product else unit,
                                          current_stock=0.0, low_stock_threshold=low, warning_stock_threshold=warn)
        elif c["target"] == "bom" and whole(key) in lines:
            if act == "delete":
                del lines[whole(key)]
            else:
                given = {"required_quantity": c["required_quantity"], "unit": c["new_unit"], "notes": c["notes"]}
                lines[whole(key)].update({k: v for k, v in given.items() if v is not None})
    return items, lines


def check(items, lines, changes):
    got_items, got_lines = lifetimes.after_changes(items, lines, changes)
    want_items, want_lines = walk(*([r.asDict() for r in df.collect()] for df in (items, lines, changes)))
    fields = ("item_code", "item_name", "item_category", "unit", "current_stock", "low_stock_threshold", "warning_stock_threshold")
    assert {r.id: tuple(r[f] for f in fields) for r in got_items.collect()} == {k: tuple(i[f] for f in fields) for k, i in want_items.items()}
    fields = ("product_code", "material_code", "required_quantity", "unit", "notes")
    assert {r.id: tuple(r[f] for f in fields) for r in got_lines.collect()} == {k: tuple(x[f] for f in fields) for k, x in want_lines.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_feeds_with_many_repeats(spark, seed):
    """Few codes, so that items are deleted and registered again, also by numbers that the feed itself gave out."""
    rnd = random.Random(seed)
    codes = ["A", "B", "PKG1", "PART1", "C", "D"]
    items = [(i, c, c, "产品", "个", float(i), 1.0, 1.0, 5, 9, None) for i, c in enumerate(codes[:4], 1)]
    lines = [(i, rnd.choice(codes), rnd.choice(codes), 1.0, "个", None, None) for i in range(1, 12)]
    changes = []
    for n in range(1, 161):
        target = rnd.choice(("items", "bom"))
        act = rnd.choice(("delete", "thresholds", "update", "delete") if target == "items" else ("add", "add", "patch", "delete"))
        by_code = act == "add" or target == "items" and rnd.random() < 0.4
        key = rnd.choice([*codes, " B　", "", None, "E"]) if by_code else str(rnd.randrange(1, 30 if target == "items" else 60))
        changes.append((n, n // 2, target, act, "code" if by_code else "id", key, rnd.choice(("N", " n2\t", "M")), rnd.choice(("kg", None, "盒")),
                        rnd.choice(("产品", "包装 ", "else")), rnd.choice((3, 7, None)), rnd.choice((3, 8, None)), rnd.choice([*codes, None]),
                        rnd.choice((2.0, 3.5, None)), rnd.choice(("x", None)), dt.datetime(2024, 1, 1)))
    check(spark.createDataFrame(items, ITEM), spark.createDataFrame(lines, LINE), spark.createDataFrame(changes, CHANGE).repartition(3))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_on_test_tables(spark, data_dir, size):
    check(*(spark.read.parquet(os.path.join(data_dir, size, f"{t}.parquet")) for t in ("inventory_items", "bom_items", "admin_changes")))
