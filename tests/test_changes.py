"""Bulk edits applied in seq order: hand-made change tables with odd rows."""

import datetime as dt

from seed import frames
from costflow.operators import changes

CH_SCHEMA = (
    "change_id long, seq long, target string, action string, key_type string, target_key string, new_name string, "
    "new_unit string, new_category string, low_stock_threshold int, warning_stock_threshold int, material_code string, "
    "required_quantity double, notes string, rule_type string, rule_value double, description string, requested_at timestamp"
)
T = dt.datetime(2024, 2, 1)


def ch(cid, target, action, key_type, key, **kw):
    cols = ["new_name", "new_unit", "new_category", "low_stock_threshold", "warning_stock_threshold", "material_code",
            "required_quantity", "notes", "rule_type", "rule_value", "description"]
    return (cid, cid, target, action, key_type, key, *[kw.get(c) for c in cols], T + dt.timedelta(hours=cid))


def test_bom_add_patch_delete_in_seq_order(spark):
    from pyspark.sql import functions as F

    items, bom, _, _ = frames(spark)
    bom = bom.withColumn("created_at", F.lit(None).cast("timestamp"))
    rows = [
        ch(1, "bom", "add", "code", " PROD001\t", material_code="PKG777", required_quantity=2.0),
        ch(2, "bom", "add", "code", "NEWPROD", material_code="RAW001", required_quantity=1.0),
        ch(3, "bom", "add", "code", "PROD001", material_code=None, required_quantity=1.0),
        ch(4, "bom", "patch", "id", "3", notes="外箱"),
        ch(5, "bom", "patch", "id", "3", required_quantity=2.5),
        ch(6, "bom", "delete", "id", "3"),
        ch(7, "bom", "patch", "id", "3", notes="late"),
        ch(8, "bom", "delete", "id", "3"),
        ch(9, "bom", "patch", "id", "4"),
        ch(10, "bom", "patch", "id", "x1", notes="n"),
        ch(11, "bom", "delete", "id", "9"),
        ch(12, "bom", "add", "code", "PROD001", material_code="PART777", required_quantity=1.0),
    ]
    out = changes.bom_changes(bom, items, spark.createDataFrame(rows, CH_SCHEMA))
    add = {r.change_id: r for r in out["add"].collect()}
    assert (add[1].outcome, add[1].registered_product, add[1].registered_material) == ("applied", False, True)
    assert (add[2].registered_product, add[2].registered_material) == (True, False)
    assert add[3].outcome == "invalid"
    patch = {r.change_id: r for r in out["patch"].collect()}
    assert patch[4].outcome == "applied" and patch[4].notes == "外箱" and patch[4].required_quantity == 1.0
    assert patch[5].required_quantity == 2.5 and patch[5].notes == "外箱"
    assert patch[7].outcome == "not_found" and patch[9].outcome == "invalid" and patch[10].outcome == "invalid"
    dele = {r.change_id: r.outcome for r in out["delete"].collect()}
    assert dele == {6: "applied", 8: "not_found", 11: "applied"}
    new = {r.id: r for r in out["bom"].collect()}
    assert 3 not in new and 9 not in new
    assert sorted(i for i in new if i > 8) == [10, 11]
    assert new[11].material_code == "PART777"
    cats = {r.item_code: r.item_category for r in out["new_items"].collect()}
    assert cats == {"PKG777": "包装", "NEWPROD": "产品", "PART777": "配件"}


def test_rule_changes_never_reactivate(spark):
    from pyspark.sql import functions as F

    _, _, rules, _ = frames(spark)
    rules = rules.withColumn("created_at", F.lit(None).cast("timestamp")).withColumn("updated_at", F.lit(None).cast("timestamp"))
    rows = [
        ch(1, "rules", "delete", "id", "2"),
        ch(2, "rules", "update", "id", " 2 ", new_name="管理费率", rule_type="percentage", rule_value=9.0),
        ch(3, "rules", "add", "id", "", new_name="包装费", rule_type="fixed", rule_value=2.5),
        ch(4, "rules", "add", "id", "", new_name="缺值", rule_type="fixed"),
        ch(5, "rules", "update", "id", "6", new_name="包装费", rule_type="fixed", rule_value=3.0, description="改"),
        ch(6, "rules", "delete", "id", "99"),
    ]
    outcomes, after = changes.change_cost_rules(rules, spark.createDataFrame(rows, CH_SCHEMA))
    o = {r.change_id: r.outcome for r in outcomes.collect()}
    assert o == {1: "applied", 2: "applied", 3: "applied", 4: "invalid", 5: "applied", 6: "not_found"}
    r = {x.id: x for x in after.collect()}
    assert r[2].default_value == 9.0 and r[2].is_active is False
    assert r[6].item_name == "包装费" and r[6].default_value == 3.0 and r[6].description == "改" and r[6].is_active


def test_empty_rule_table_is_seeded(spark):
    from pyspark.sql import functions as F

    _, _, rules, _ = frames(spark)
    rules = rules.withColumn("created_at", F.lit(None).cast("timestamp")).withColumn("updated_at", F.lit(None).cast("timestamp"))
    empty = rules.limit(0)
    _, after = changes.change_cost_rules(empty, spark.createDataFrame([], CH_SCHEMA))
    assert sorted((x.id, x.item_name) for x in after.collect())[0] == (1, "人工费率")
    assert after.count() == 5
