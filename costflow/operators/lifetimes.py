"""Items and bill-of-materials lines after one feed of edits to both.

The two tables depend on each other: a deleted item takes the lines that name it along, and a new line
registers its codes as items where they are none at that moment, even if they were deleted before. So each
code has a chain of lives. A life begins with the stored item or the first line added after a delete, and
ends with the next delete. Counting the deletes before each event gives the life that it belongs to, for all
codes at once and without walking through the feed.

Deletes by id need one more step, because a number may belong to an item that the feed itself registered.
They are added round by round; a round takes all those that no other delete of the same round can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costflow.functions import domain
from costflow.functions.text import clean_cell
from costflow.operators.changes import material_category, whole_number
from costflow.operators.ordering import global_rank, numbered_from, sum_before


def _feed(changes: DataFrame) -> DataFrame:
    """Edits of items and lines with their place ``at`` in the order in which they apply, counted in twos."""
    c = changes.where(F.col("target").isin("items", "bom")).dropDuplicates(["change_id"])
    ranked = global_rank(c, [F.col("seq"), F.col("change_id")], "at")
    return ranked.withColumns({
        "at": 2 * F.col("at"), "key": clean_cell("target_key"), "material": clean_cell("material_code"),
        "id": F.when(F.col("key_type") == "id", whole_number(clean_cell("target_key"))),
    })


def _lives(items: DataFrame, uses: DataFrame, deletes: DataFrame) -> DataFrame:
    """``code, born, died, id, product, unit`` of each life; stored items are born at 0."""
    stored = items.select(F.col("item_code").alias("code"), F.lit(0).cast("long").alias("at"), F.lit(False).alias("product"), "unit")
    gone = deletes.select("code", "at", F.lit(None).cast("boolean").alias("product"), F.lit(None).cast("string").alias("unit"), F.lit(1.0).alias("gone"))
    events = stored.unionByName(uses).withColumn("gone", F.lit(0.0)).unionByName(gone)
    events = sum_before(events, "code", [F.col("at")], "gone", "life")
    begun = events.where("gone = 0").groupBy("code", "life").agg(F.min(F.struct("at", "product", "unit")).alias("first"))
    ended = events.where("gone = 1").select("code", "life", F.col("at").alias("died"))
    lives = begun.join(ended, ["code", "life"], "left").select("code", F.col("first.at").alias("born"), "died", "first.product", "first.unit")
    known = lives.where("born = 0").join(items.select(F.col("item_code").alias("code"), "id"), "code")
    new = numbered_from(lives.where("born > 0").withColumn("id", F.lit(None)), items, [F.col("born")])
    return known.unionByName(new).checkpoint()


def _all_lives(items: DataFrame, uses: DataFrame, edits: DataFrame) -> DataFrame:
    removed = edits.where((F.col("target") == "items") & (F.col("action") == "delete"))
    deletes = removed.where((F.col("key_type") == "code") & F.col("key").isNotNull()).select(F.col("key").alias("code"), "at")
    by_id = removed.where(F.col("id").isNotNull()).select("id", "at")
    while True:
        lives = _lives(items, uses, deletes)
        alive = (F.col("at") > F.col("born")) & (F.col("died").isNull() | (F.col("at") < F.col("died")))
        hits = lives.join(by_id, "id").where(alive).groupBy("code", "id", "born").agg(F.min("at").alias("at")).checkpoint()
        # A code used again after such a delete gets a new number, which shifts all later ones.
        again = uses.select("code", F.col("at").alias("used")).join(hits, "code").where(F.col("used") > F.col("at"))
        shift = again.agg(F.min("used")).first()[0]
        sure = hits if shift is None else hits.where((F.col("born") == 0) | (F.col("at") < shift))
        if hits.isEmpty():
            return lives
        deletes = deletes.unionByName(sure.select("code", "at"))


def after_changes(items: DataFrame, bom: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(items, lines)`` after all edits with target ``items`` or ``bom``, by seq, then change_id.

    * items delete, by code or id: removes the item and all lines that name its code then.
    * items thresholds: sets both (NULL as 0) if warning >= low, by id only if warning > low.
    * items update: sets name, unit and category if all are given and the category is one of the four.
    * bom add: adds a line, even for a pair that exists, if it has both codes and a quantity. Codes that are no
      item then are registered, the product first, with the next free ids and zero stock.
    * bom patch, delete: changes the given fields of the line with that id, or removes it.

    Edits that find nothing do nothing. Keys and codes are trimmed of Unicode white space and compare exactly.
    """
    edits = _feed(changes).checkpoint()
    adds = edits.where((F.col("target") == "bom") & (F.col("action") == "add")).where(
        F.col("key").isNotNull() & F.col("material").isNotNull() & F.col("required_quantity").isNotNull()
    )
    piece = F.lit(domain.DEFAULT_UNIT)
    uses = adds.select(F.col("key").alias("code"), "at", F.lit(True).alias("product"), piece.alias("unit")).unionByName(
        adds.select(F.col("material").alias("code"), F.col("at") + 1, F.lit(False), F.coalesce("new_unit", piece)).toDF("code", "at", "product", "unit")
    )
    lives = _all_lives(items, uses, edits)
    return _items_after(items, lives, edits), _lines_after(bom, adds, lives, edits)


def _items_after(items: DataFrame, lives: DataFrame, edits: DataFrame) -> DataFrame:
    alive = lives.where(F.col("died").isNull())
    product = F.col("product")
    pair = [F.when(product, p).otherwise(d) for p, d in zip(domain.PRODUCT_THRESHOLDS, domain.DEFAULT_THRESHOLDS)]
    new = alive.where("born > 0").select(
        "id", F.col("code").alias("item_code"), F.col("code").alias("item_name"),
        F.when(product, domain.PRODUCT).otherwise(material_category("code")).alias("item_category"), "unit",
        *[F.lit(0.0).alias(c) for c in ("current_stock", "weighted_avg_price", "total_value")],
        pair[0].alias("low_stock_threshold"), pair[1].alias("warning_stock_threshold"),
    )
    kept = items.join(alive.where("born = 0").select(F.col("code").alias("item_code")), "item_code", "left_semi")
    after = kept.unionByName(new, allowMissingColumns=True)

    e = edits.where((F.col("target") == "items") & F.col("action").isin("thresholds", "update"))
    named = e.where(F.col("key_type") == "code").drop("id").join(alive.select(F.col("code").alias("key"), "id", "born"), "key")
    numbered = e.join(alive.select("id", "born"), "id")
    e = named.unionByName(numbered).where(F.col("at") > F.col("born"))
    low, warn = F.coalesce("low_stock_threshold", F.lit(0)), F.coalesce("warning_stock_threshold", F.lit(0))
    sets = (F.col("action") == "thresholds") & F.when(F.col("key_type") == "code", warn >= low).otherwise(warn > low)
    name, unit, category = clean_cell("new_name"), clean_cell("new_unit"), clean_cell("new_category")
    renames = (F.col("action") == "update") & name.isNotNull() & unit.isNotNull() & category.isin(*domain.CATEGORIES)
    last = e.groupBy("id").agg(
        F.max_by(F.struct(low.alias("low"), warn.alias("warn")), F.when(sets, F.col("at"))).alias("t"),
        F.max_by(F.struct(name.alias("name"), unit.alias("unit"), category.alias("category")), F.when(renames, F.col("at"))).alias("u"),
    )
    return after.join(last, "id", "left").withColumns({
        "low_stock_threshold": F.coalesce("t.low", "low_stock_threshold"), "warning_stock_threshold": F.coalesce("t.warn", "warning_stock_threshold"),
        "item_name": F.coalesce("u.name", "item_name"), "unit": F.coalesce("u.unit", after["unit"]), "item_category": F.coalesce("u.category", "item_category"),
    }).select(*after.columns)


def _lines_after(bom: DataFrame, adds: DataFrame, lives: DataFrame, edits: DataFrame) -> DataFrame:
    new = adds.select(
        F.lit(None).cast("long").alias("id"), F.col("key").alias("product_code"), F.col("material").alias("material_code"), "required_quantity",
        F.coalesce("new_unit", F.lit(domain.DEFAULT_UNIT)).alias("unit"), F.coalesce("notes", F.lit("")).alias("notes"),
        F.col("requested_at").alias("created_at"), F.col("at").alias("born"),
    )
    lines = bom.withColumn("born", F.lit(0).cast("long")).unionByName(numbered_from(new, bom, [F.col("born")]), allowMissingColumns=True)
    e = edits.where((F.col("target") == "bom") & F.col("action").isin("patch", "delete")).select("id", "action", "at", "required_quantity", "new_unit", "notes")
    e = e.join(lines.select("id", "born"), "id").where(F.col("at") > F.col("born"))
    newest = lambda c: F.max_by(c, F.when((F.col("action") == "patch") & F.col(c).isNotNull(), F.col("at")))
    patched = e.groupBy("id").agg(
        newest("required_quantity").alias("_q"), newest("new_unit").alias("_u"), newest("notes").alias("_n"), F.bool_or(F.col("action") == "delete").alias("_gone")
    )
    last = lives.groupBy("code").agg(F.max("died").alias("last"))
    out = lines.join(patched, "id", "left")
    for role in ("product_code", "material_code"):
        out = out.join(last.toDF(role, f"_{role}"), role, "left")
    item_stays = (F.col("born") > F.coalesce("_product_code", F.lit(-1))) & (F.col("born") > F.coalesce("_material_code", F.lit(-1)))
    return out.where(item_stays & ~F.coalesce("_gone", F.lit(False))).withColumns({
        "required_quantity": F.coalesce("_q", "required_quantity"), "unit": F.coalesce("_u", "unit"), "notes": F.coalesce("_n", "notes"),
    }).select(*bom.columns)
