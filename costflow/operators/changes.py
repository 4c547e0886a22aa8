"""Bulk edits applied from a table of changes.

Changes carry ``change_id, seq, target, action, key_type, target_key`` and optional
fields. Changes of one target apply in ``seq`` order; ``target_key`` is trimmed of
Unicode white space and compared exactly. Each operator returns an outcome per
change (``applied``, ``not_found`` or ``invalid``) and the new table. Everything is
expressed with per-key windows over ``seq``, so no change is applied row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costflow.functions import domain
from costflow.functions.text import utrim
from costflow.operators.ordering import global_rank

APPLIED, NOT_FOUND, INVALID = "applied", "not_found", "invalid"


def _changes(changes: DataFrame, target: str, actions=None) -> DataFrame:
    c = changes.where(F.col("target") == target)
    if actions is not None:
        c = c.where(F.col("action").isin(*actions))
    return c.withColumn("key", utrim("target_key"))


def whole_number(c: F.Column) -> F.Column:
    """Text as a long when it is a whole number, else NULL."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))


def _whole(c: str) -> F.Column:
    return whole_number(F.col(c))


def _first_per_key(df: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("seq")
    return df.withColumn("_nth", F.row_number().over(w))


# --- orders and costs -----------------------------------------------------------------


def delete_orders(orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, orders_after)``; stock, ledger and costs are untouched."""
    c = _changes(changes, "orders", ["delete"])
    known = orders.select(F.col("order_id").alias("key")).distinct().withColumn("_known", F.lit(True))
    c = _first_per_key(c.join(known, "key", "left"), "key")
    hit = F.col("_known").isNotNull() & (F.col("_nth") == 1)
    out = c.select("change_id", F.when(hit, APPLIED).otherwise(NOT_FOUND).alias("outcome"), "key")
    removed = out.where(F.col("outcome") == APPLIED).select(F.col("key").alias("order_id"))
    return out.select("change_id", "outcome"), orders.join(removed, "order_id", "left_anti")


def delete_costs(costs: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, costs_after)``: the first delete of a costed product removes all its rows."""
    c = _changes(changes, "costs", ["delete"])
    n = costs.groupBy(F.col("product_code").alias("key")).agg(F.count(F.lit(1)).alias("_rows"))
    c = _first_per_key(c.join(n, "key", "left"), "key")
    hit = F.col("_rows").isNotNull() & (F.col("_nth") == 1)
    out = c.select(
        "change_id",
        F.when(hit, APPLIED).otherwise(NOT_FOUND).alias("outcome"),
        F.when(hit, F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("rows_removed"),
        "key",
    )
    gone = out.where(F.col("outcome") == APPLIED).select(F.col("key").alias("product_code"))
    return out.select("change_id", "outcome", "rows_removed"), costs.join(gone, "product_code", "left_anti")


# --- BOM --------------------------------------------------------------------------------


def material_category(code) -> F.Column:
    code = F.col(code) if isinstance(code, str) else code
    return (
        F.when(code.startswith(domain.PACKAGING_PREFIX), domain.PACKAGING)
        .when(code.startswith(domain.COMPONENT_PREFIX), domain.COMPONENT)
        .otherwise(domain.RAW_MATERIAL)
    )


def bom_changes(bom: DataFrame, items: DataFrame, changes: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """Apply BOM adds, patches and deletes together, in seq order.

    * add (key = product code): needs material_code and required_quantity; appended
      even when the pair exists, with the next free id; unknown codes are registered
      as items (products as 产品; materials by prefix: PKG packaging, PART component,
      else raw material), named by their code, with zero stock.
    * patch (key = line id): each non-NULL field replaces the value; all-NULL is invalid.
    * delete (key = line id): removes the line.

    A patch or delete finds a line if it exists (stored, or added by an earlier change)
    and no earlier delete removed it. Returns outcomes per action, the new BOM and the
    registered items.
    """
    c = _changes(changes, "bom", ["add", "patch", "delete"])
    max_id = bom.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))

    adds = c.where(F.col("action") == "add").withColumn("mat", utrim("material_code"))
    add_ok = F.col("mat").isNotNull() & (F.col("mat") != "") & F.col("required_quantity").isNotNull()
    adds = adds.withColumn("_ok", add_ok)
    numbered = global_rank(adds.where("_ok").select("change_id", "seq"), [F.col("seq")], "_n")
    adds = adds.join(numbered.select("change_id", "_n"), "change_id", "left").crossJoin(F.broadcast(max_id)).withColumn(
        "new_id", F.when(F.col("_ok"), F.col("_base") + F.col("_n"))
    )
    added_lines = adds.where("_ok").select(
        F.col("new_id").alias("id"),
        F.col("key").alias("product_code"),
        F.col("mat").alias("material_code"),
        "required_quantity",
        F.coalesce("new_unit", F.lit(domain.DEFAULT_UNIT)).alias("unit"),
        F.coalesce("notes", F.lit("")).alias("notes"),
        F.col("requested_at").alias("created_at"),
        F.col("seq").alias("_born"),
    )
    stored = bom.select("id", "product_code", "material_code", "required_quantity", "unit", "notes", "created_at", F.lit(None).cast("long").alias("_born"))
    lines = stored.unionByName(added_lines)

    # registration of unknown codes by applied adds, first use wins
    known = items.select("item_code")
    reg_p = adds.where("_ok").groupBy(F.col("key").alias("item_code")).agg(F.min("seq").alias("_s"))
    reg_p = reg_p.join(known, "item_code", "left_anti").withColumns({"item_category": F.lit(domain.PRODUCT), "unit": F.lit(domain.DEFAULT_UNIT)})
    reg_m = adds.where("_ok").groupBy(F.col("mat").alias("item_code")).agg(
        F.min("seq").alias("_s"), F.coalesce(F.min_by("new_unit", "seq"), F.lit(domain.DEFAULT_UNIT)).alias("unit")
    )
    reg_m = reg_m.join(known, "item_code", "left_anti").withColumn("item_category", material_category("item_code"))
    both = reg_p.unionByName(reg_m)
    first_reg = both.groupBy("item_code").agg(F.min_by(F.struct("_s", "item_category", "unit"), F.struct("_s", F.col("item_category") != domain.PRODUCT)).alias("r"))
    registered = first_reg.select("item_code", F.col("r._s").alias("reg_seq"), F.col("r.item_category").alias("item_category"), "r.unit")
    reg_flags = registered.select("item_code", "reg_seq")
    add_out = (
        adds.join(reg_flags.select(F.col("item_code").alias("key"), F.col("reg_seq").alias("_ps")), "key", "left")
        .join(reg_flags.select(F.col("item_code").alias("mat"), F.col("reg_seq").alias("_ms")), "mat", "left")
        .select(
            "change_id",
            F.when(F.col("_ok"), APPLIED).otherwise(INVALID).alias("outcome"),
            F.coalesce(F.col("_ok") & (F.col("_ps") == F.col("seq")), F.lit(False)).alias("registered_product"),
            F.coalesce(F.col("_ok") & (F.col("_ms") == F.col("seq")), F.lit(False)).alias("registered_material"),
        )
    )
    new_items = registered.select(
        "item_code",
        F.col("item_code").alias("item_name"),
        "item_category",
        "unit",
        F.lit(0.0).alias("current_stock"),
        F.lit(0.0).alias("weighted_avg_price"),
        F.lit(0.0).alias("total_value"),
        F.when(F.col("item_category") == domain.PRODUCT, domain.PRODUCT_THRESHOLDS[0]).otherwise(domain.DEFAULT_THRESHOLDS[0]).alias("low_stock_threshold"),
        F.when(F.col("item_category") == domain.PRODUCT, domain.PRODUCT_THRESHOLDS[1]).otherwise(domain.DEFAULT_THRESHOLDS[1]).alias("warning_stock_threshold"),
    )

    # deletes and patches by line id
    by_id = c.where(F.col("action").isin("patch", "delete")).withColumn("line_id", _whole("key"))
    born = lines.select(F.col("id").alias("line_id"), "_born", F.lit(True).alias("_matched"))
    by_id = by_id.join(born, "line_id", "left")
    exists = F.col("_matched").isNotNull() & (F.col("_born").isNull() | (F.col("_born") < F.col("seq")))
    by_id = by_id.withColumn("_exists", F.coalesce(exists, F.lit(False)))
    empty_patch = (F.col("action") == "patch") & F.col("required_quantity").isNull() & F.col("new_unit").isNull() & F.col("notes").isNull()
    by_id = by_id.withColumn("_invalid", (F.col("action") == "patch") & (empty_patch | F.col("line_id").isNull()))
    # a line is gone for a change once an earlier delete applied to it; the first delete of an existing line applies
    del_seq = (
        by_id.where((F.col("action") == "delete") & F.col("_exists"))
        .groupBy("line_id")
        .agg(F.min("seq").alias("_del_seq"))
    )
    by_id = by_id.join(del_seq, "line_id", "left")
    is_del = F.col("action") == "delete"
    alive = F.col("_exists") & (F.col("_del_seq").isNull() | (F.col("_del_seq") > F.col("seq")))
    outcome = (
        F.when(F.col("_invalid"), INVALID)
        .when(is_del & F.col("_exists") & (F.col("_del_seq") == F.col("seq")), APPLIED)
        .when(is_del, NOT_FOUND)
        .when(alive, APPLIED)
        .otherwise(NOT_FOUND)
    )
    by_id = by_id.withColumn("outcome", outcome)
    patches = by_id.where((F.col("action") == "patch") & (F.col("outcome") == APPLIED))
    w_p = Window.partitionBy("line_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    patches = patches.select(
        "change_id",
        "line_id",
        "seq",
        F.last("required_quantity", ignorenulls=True).over(w_p).alias("_q"),
        F.last("new_unit", ignorenulls=True).over(w_p).alias("_u"),
        F.last("notes", ignorenulls=True).over(w_p).alias("_n"),
    )
    base = lines.select(F.col("id").alias("line_id"), "required_quantity", "unit", "notes")
    patched = patches.join(base, "line_id").select(
        "change_id",
        "line_id",
        "seq",
        F.coalesce("_q", "required_quantity").alias("required_quantity"),
        F.coalesce("_u", "unit").alias("unit"),
        F.coalesce("_n", "notes").alias("notes"),
    )
    patch_out = (
        by_id.where(F.col("action") == "patch")
        .select("change_id", "outcome")
        .join(patched.select("change_id", "required_quantity", "unit", "notes"), "change_id", "left")
    )
    delete_out = by_id.where(is_del).select("change_id", "outcome")

    final_patch = patched.groupBy("line_id").agg(F.max_by(F.struct("required_quantity", "unit", "notes"), F.col("seq")).alias("p"))
    removed = by_id.where(is_del & (F.col("outcome") == APPLIED)).select(F.col("line_id").alias("id"))
    new_bom = (
        lines.join(removed, "id", "left_anti")
        .join(final_patch.withColumnRenamed("line_id", "id"), "id", "left")
        .select(
            "id",
            "product_code",
            "material_code",
            F.coalesce("p.required_quantity", "required_quantity").alias("required_quantity"),
            F.coalesce("p.unit", "unit").alias("unit"),
            F.when(F.col("p").isNotNull(), F.col("p.notes")).otherwise(F.col("notes")).alias("notes"),
            "created_at",
        )
    )
    return {"add": add_out, "patch": patch_out, "delete": delete_out, "bom": new_bom, "new_items": new_items}


# --- items --------------------------------------------------------------------------------


def _resolve_items(c: DataFrame, items: DataFrame) -> DataFrame:
    by_code = items.select(F.col("item_code").alias("_code_key"), F.col("id").alias("_id_by_code"), F.col("item_code").alias("_code1"))
    by_id = items.select(F.col("id").alias("_id_key"), F.col("item_code").alias("_code2"))
    c = c.withColumn("_id_key", F.when(F.col("key_type") == "id", _whole("key")))
    c = c.withColumn("_code_key", F.when(F.col("key_type") == "code", F.col("key")))
    c = c.join(by_code, "_code_key", "left").join(by_id, "_id_key", "left")
    return c.withColumn("item", F.coalesce("_code1", "_code2"))


def item_changes(items: DataFrame, bom: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply item deletes, threshold changes and updates together, in seq order.

    An item remains for a change until an earlier delete removed it. Thresholds:
    NULLs count as 0; by code the change needs ``warning >= low``, by id ``warning > low``.
    Updates need a non-empty trimmed name, unit and a category among the four.
    A delete removes the item and every stored BOM line naming it in either role.
    """
    c = _resolve_items(_changes(changes, "items", ["delete", "thresholds", "update"]), items)
    dels = c.where((F.col("action") == "delete") & F.col("item").isNotNull()).groupBy("item").agg(F.min("seq").alias("_del_seq"))
    c = c.join(dels, "item", "left")
    remains = F.col("item").isNotNull() & (F.col("_del_seq").isNull() | (F.col("_del_seq") > F.col("seq")))
    is_first_delete = F.col("item").isNotNull() & (F.col("_del_seq") == F.col("seq"))

    d = c.where(F.col("action") == "delete")
    code_del = dels.select(F.col("item").alias("_c"), F.col("_del_seq").alias("_s"))
    lines = bom.select("id", "product_code", "material_code")
    lines = lines.join(code_del.select(F.col("_c").alias("product_code"), F.col("_s").alias("_ps")), "product_code", "left").join(
        code_del.select(F.col("_c").alias("material_code"), F.col("_s").alias("_ms")), "material_code", "left"
    )
    lines = lines.withColumn("_gone", F.least("_ps", "_ms"))
    per_seq = lines.where(F.col("_gone").isNotNull()).groupBy(F.col("_gone").alias("seq")).agg(F.count(F.lit(1)).alias("_n"))
    delete_out = d.join(per_seq, "seq", "left").select(
        "change_id",
        F.when(is_first_delete, APPLIED).otherwise(NOT_FOUND).alias("outcome"),
        F.when(is_first_delete, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("bom_lines_removed"),
    )

    t = c.where(F.col("action") == "thresholds")
    low = F.coalesce("low_stock_threshold", F.lit(0)).cast("int")
    warn = F.coalesce("warning_stock_threshold", F.lit(0)).cast("int")
    ok_pair = F.when(F.col("key_type") == "code", warn >= low).otherwise(warn > low)
    t = t.withColumn("outcome", F.when(~remains, NOT_FOUND).when(~ok_pair, INVALID).otherwise(APPLIED))
    thr_out = t.select("change_id", "outcome", low.alias("low_stock_threshold"), warn.alias("warning_stock_threshold"))

    u = c.where(F.col("action") == "update")
    nm, un, ct = utrim("new_name"), utrim("new_unit"), utrim("new_category")
    bad = nm.isNull() | (nm == "") | un.isNull() | (un == "") | ct.isNull() | ~ct.isin(*domain.CATEGORIES)
    u = u.withColumn("outcome", F.when(bad, INVALID).when(~remains, NOT_FOUND).otherwise(APPLIED))
    applied = F.col("outcome") == APPLIED
    upd_out = u.select(
        "change_id", "outcome",
        F.when(applied, nm).alias("item_name"), F.when(applied, un).alias("unit"), F.when(applied, ct).alias("item_category"),
        "item", "seq",
    )

    last_thr = t.where(F.col("outcome") == APPLIED).groupBy("item").agg(
        F.max_by(F.struct(low.alias("lo"), warn.alias("wa")), F.col("seq")).alias("th")
    )
    last_upd = upd_out.where(F.col("outcome") == APPLIED).groupBy("item").agg(
        F.max_by(F.struct("item_name", "unit", "item_category"), F.col("seq")).alias("up")
    )
    new_items = (
        items.join(dels.select(F.col("item").alias("item_code")), "item_code", "left_anti")
        .join(last_thr.withColumnRenamed("item", "item_code"), "item_code", "left")
        .join(last_upd.withColumnRenamed("item", "item_code"), "item_code", "left")
        .withColumn("low_stock_threshold", F.coalesce("th.lo", "low_stock_threshold"))
        .withColumn("warning_stock_threshold", F.coalesce("th.wa", "warning_stock_threshold"))
        .withColumn("item_name", F.coalesce("up.item_name", "item_name"))
        .withColumn("unit", F.coalesce("up.unit", "unit"))
        .withColumn("item_category", F.coalesce("up.item_category", "item_category"))
        .drop("th", "up")
    )
    new_bom = bom.join(lines.where(F.col("_gone").isNotNull()).select("id"), "id", "left_anti")
    return {
        "delete": delete_out,
        "thresholds": thr_out,
        "update": upd_out.select("change_id", "outcome", "item_name", "unit", "item_category"),
        "items": new_items,
        "bom": new_bom,
    }


# --- cost rules -----------------------------------------------------------------------------


def seed_rules(rules: DataFrame) -> DataFrame:
    """The rule table, or the five default rules when it is empty."""
    spark = rules.sparkSession
    defaults = spark.createDataFrame(
        [(i, n, t, float(v), u, d, True) for i, n, t, v, u, d in domain.DEFAULT_RULES],
        "id long, item_name string, item_type string, default_value double, unit string, description string, is_active boolean",
    )
    have = rules.select("id").limit(1).count() > 0
    if have:
        return rules
    return defaults.withColumn("created_at", F.lit(None).cast("timestamp")).withColumn("updated_at", F.lit(None).cast("timestamp"))


def change_cost_rules(rules: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, rules_after)`` for rule adds, updates and soft deletes in seq order.

    An add or update needs name, type and value (else invalid). An add gets the next
    id; an update rewrites name, type, value and description of an existing rule and
    never reactivates it; a delete deactivates it; unknown ids are not found.
    """
    base = seed_rules(rules)
    c = _changes(changes, "rules", ["add", "update", "delete"])
    complete = F.col("new_name").isNotNull() & F.col("rule_type").isNotNull() & F.col("rule_value").isNotNull()
    max_id = base.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    adds = global_rank(c.where((F.col("action") == "add") & complete), [F.col("seq")], "_n")
    adds = adds.crossJoin(F.broadcast(max_id)).withColumn("rule_id", F.col("_base") + F.col("_n")).drop("_base", "_n")
    added = adds.select(
        "rule_id", F.col("seq").alias("_born"), F.col("new_name").alias("item_name"), F.col("rule_type").alias("item_type"),
        F.col("rule_value").alias("default_value"), F.coalesce("description", F.lit("")).alias("description"),
        F.col("requested_at").alias("created_at"),
    )
    others = c.where(F.col("action") != "add").withColumn("rule_id", _whole("key"))
    born = base.select(F.col("id").alias("rule_id"), F.lit(-1).cast("long").alias("_born")).unionByName(added.select("rule_id", "_born"))
    others = others.join(born, "rule_id", "left")
    exists = F.col("_born").isNotNull() & (F.col("_born") < F.col("seq"))
    is_upd = F.col("action") == "update"
    o_out = others.withColumn(
        "outcome", F.when(is_upd & ~complete, INVALID).when(~exists, NOT_FOUND).otherwise(APPLIED)
    )
    outcomes = c.where(F.col("action") == "add").select("change_id", F.when(complete, APPLIED).otherwise(INVALID).alias("outcome")).unionByName(
        o_out.select("change_id", "outcome")
    )
    ok = o_out.where(F.col("outcome") == APPLIED)
    last_upd = ok.where(is_upd).groupBy("rule_id").agg(
        F.max_by(F.struct(F.col("new_name").alias("n"), F.col("rule_type").alias("t"), F.col("rule_value").alias("v"),
                          F.coalesce("description", F.lit("")).alias("d"), F.col("requested_at").alias("at")), F.col("seq")).alias("u")
    )
    deleted = ok.where(F.col("action") == "delete").groupBy("rule_id").agg(F.max("requested_at").alias("_del_at"))
    all_rules = base.select(
        F.col("id").alias("rule_id"), "item_name", "item_type", "default_value", "unit", "description", "is_active", "created_at", "updated_at"
    ).unionByName(
        added.select("rule_id", "item_name", "item_type", "default_value", F.lit("").alias("unit"), "description",
                     F.lit(True).alias("is_active"), "created_at", F.col("created_at").alias("updated_at"))
    )
    after = all_rules.join(last_upd, "rule_id", "left").join(deleted, "rule_id", "left").select(
        F.col("rule_id").alias("id"),
        F.coalesce("u.n", "item_name").alias("item_name"),
        F.coalesce("u.t", "item_type").alias("item_type"),
        F.coalesce("u.v", "default_value").alias("default_value"),
        "unit",
        F.when(F.col("u").isNotNull(), F.col("u.d")).otherwise(F.col("description")).alias("description"),
        (F.col("is_active") & F.col("_del_at").isNull()).alias("is_active"),
        "created_at",
        F.coalesce(F.greatest("u.at", "_del_at"), "updated_at").alias("updated_at"),
    )
    return outcomes, after


def update_legacy_config(config: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, config_after)``: set ``config_value`` by type; unknown types are never inserted."""
    c = _changes(changes, "legacy_config", ["update"])
    known = config.select(F.col("config_type").alias("key")).withColumn("_k", F.lit(True))
    c = c.join(known, "key", "left")
    c = c.withColumn("outcome", F.when(F.col("rule_value").isNull(), INVALID).when(F.col("_k").isNull(), NOT_FOUND).otherwise(APPLIED))
    last = c.where(F.col("outcome") == APPLIED).groupBy(F.col("key").alias("config_type")).agg(
        F.max_by(F.struct(F.col("rule_value").alias("v"), F.col("requested_at").alias("at")), F.col("seq")).alias("u")
    )
    after = config.join(last, "config_type", "left").select(
        "id", "config_type", F.coalesce("u.v", "config_value").alias("config_value"), "description", "created_at",
        F.coalesce("u.at", "updated_at").alias("updated_at"),
    )
    return c.select("change_id", "outcome"), after
