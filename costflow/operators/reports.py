"""Inventory, BOM, rule and order listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costflow.functions import domain
from costflow.functions.text import name_or
from costflow.operators.ordering import global_rank

_LOW_DEFAULT, _WARN_DEFAULT = domain.DEFAULT_THRESHOLDS


def _thresholds():
    return [
        F.coalesce("low_stock_threshold", F.lit(_LOW_DEFAULT)).cast("int").alias("low_stock_threshold"),
        F.coalesce("warning_stock_threshold", F.lit(_WARN_DEFAULT)).cast("int").alias("warning_stock_threshold"),
    ]


def inventory_list(items: DataFrame, category: str | None = None, by: str = "name") -> DataFrame:
    """Items by category, then by name, stock or code, then code; ranked 1..n.

    A stored threshold of 0 stays 0; only NULL takes the default (100 / 200).
    """
    keys = {"name": "item_name", "stock": "current_stock", "code": "item_code"}
    if by not in keys:
        raise ValueError(f"by must be one of {sorted(keys)}")
    df = items
    if category is not None:
        df = df.where(F.col("item_category") == category)
    order = [F.col("item_category").asc_nulls_first(), F.col(keys[by]).asc_nulls_first(), F.col("item_code").asc_nulls_first()]
    df = df.select(
        "item_code", "item_name", "item_category", "unit", "current_stock", "weighted_avg_price", "total_value", *_thresholds()
    )
    return global_rank(df, order).select("rank", *[c for c in df.columns])


def low_stock(items: DataFrame) -> DataFrame:
    """Items with ``current_stock < coalesce(low_stock_threshold, 100)``, lowest stock first.

    The warning threshold is reported but never compared with stock.
    """
    return (
        items.where(F.col("current_stock") < F.coalesce("low_stock_threshold", F.lit(_LOW_DEFAULT)))
        .select("item_code", "item_name", "current_stock", "weighted_avg_price", *_thresholds())
        .orderBy("current_stock", "item_code")
    )


def stock_status(items: DataFrame) -> DataFrame:
    """Every item's stock with a negative-stock flag, by code."""
    return items.select("item_code", "current_stock", (F.col("current_stock") < 0).alias("is_negative")).orderBy("item_code")


def material_list(items: DataFrame) -> DataFrame:
    """Raw materials, packaging and components in that order, then by code."""
    cat_rank = (
        F.when(F.col("item_category") == domain.RAW_MATERIAL, 0)
        .when(F.col("item_category") == domain.PACKAGING, 1)
        .otherwise(2)
    )
    df = items.where(F.col("item_category").isin(*domain.MATERIAL_CATEGORIES)).select(
        "item_code", "item_name", "item_category", "unit", "current_stock", "weighted_avg_price", cat_rank.alias("_cat")
    )
    return global_rank(df, [F.col("_cat"), F.col("item_code")]).select(
        "rank", "item_code", "item_name", "item_category", "unit", "current_stock", "weighted_avg_price"
    )


def inventory_totals(items: DataFrame) -> DataFrame:
    """One row: item count, total stock (also truncated), total value, distinct categories."""
    total_stock = F.coalesce(F.sum("current_stock"), F.lit(0.0))
    return items.agg(
        F.count(F.lit(1)).alias("total_items"),
        total_stock.alias("total_stock"),
        total_stock.cast("long").alias("total_stock_int"),
        F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("total_value"),
        F.countDistinct("item_category").alias("total_categories"),
    )


def category_label(c="item_category"):
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == ""), F.lit(domain.UNCATEGORISED)).otherwise(c)


def inventory_by_category(items: DataFrame) -> DataFrame:
    """Count, stock, value and the plain (unweighted) mean price per category, by value descending."""
    return (
        items.groupBy(category_label().alias("category"))
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.coalesce(F.sum("current_stock"), F.lit(0.0)).alias("total_stock"),
            F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("total_value"),
            F.avg("weighted_avg_price").alias("avg_price"),
        )
        .orderBy(F.desc("total_value"), "category")
    )


def bom_list(bom: DataFrame, items: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """BOM lines with both names; unknown or unnamed codes show fixed placeholders.

    ``ids`` is an optional one-column DataFrame ``id`` of requested lines.
    """
    if ids is not None:
        bom = bom.join(ids.select("id").distinct(), "id", "left_semi")
    names = items.select("item_code", "item_name")
    p = names.select(F.col("item_code").alias("_pc"), F.col("item_name").alias("_pn"))
    m = names.select(F.col("item_code").alias("_mc"), F.col("item_name").alias("_mn"))
    return (
        bom.join(p, bom.product_code == p._pc, "left")
        .join(m, bom.material_code == m._mc, "left")
        .select(
            "id",
            "product_code",
            name_or("_pn", F.lit(domain.UNKNOWN_PRODUCT)).alias("product_name"),
            "material_code",
            name_or("_mn", F.lit(domain.UNKNOWN_MATERIAL)).alias("material_name"),
            "required_quantity",
            "unit",
            F.coalesce("notes", F.lit("")).alias("notes"),
            "created_at",
        )
        .orderBy("product_code", "material_code", "id")
    )


def products_with_bom(bom: DataFrame, items: DataFrame) -> DataFrame:
    """Products that have BOM lines, with their name and line count (repeats counted)."""
    counts = bom.groupBy("product_code").agg(F.count(F.lit(1)).alias("bom_items_count"))
    names = items.select(F.col("item_code").alias("product_code"), "item_name")
    return (
        counts.join(names, "product_code", "left")
        .select("product_code", name_or("item_name", "product_code").alias("product_name"), "bom_items_count")
        .orderBy("product_code")
    )


def bom_unknown_codes(bom: DataFrame, items: DataFrame) -> DataFrame:
    """BOM lines whose product or material code is not an item code."""
    codes = items.select("item_code").distinct()
    pk = codes.select(F.col("item_code").alias("_pc"), F.lit(True).alias("_pk"))
    mk = codes.select(F.col("item_code").alias("_mc"), F.lit(True).alias("_mk"))
    return (
        bom.join(pk, bom.product_code == pk._pc, "left")
        .join(mk, bom.material_code == mk._mc, "left")
        .select(
            F.col("id").alias("bom_id"),
            "product_code",
            "material_code",
            F.col("_pk").isNull().alias("unknown_product"),
            F.col("_mk").isNull().alias("unknown_material"),
        )
        .where("unknown_product OR unknown_material")
    )


def bom_duplicates(bom: DataFrame) -> DataFrame:
    """Pairs stored more than once, with the id a clean-up keeps, most repeated first."""
    return (
        bom.groupBy("product_code", "material_code")
        .agg(F.count(F.lit(1)).alias("duplicate_count"), F.max("id").alias("keep_id"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.desc("duplicate_count"), "product_code", "material_code")
    )


def dedupe_bom(bom: DataFrame) -> DataFrame:
    """Keep the highest id per (product_code, material_code); idempotent.

    Written as an aggregate (``max_by``) so the map side keeps one candidate per pair.
    """
    cols = bom.columns
    best = F.max_by(F.struct(*cols), F.col("id")).alias("_best")
    return bom.groupBy("product_code", "material_code").agg(best).select("_best.*").select(*cols)


def active_cost_rules(rules: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Active rules by id, NULL description as empty text, names untrimmed."""
    df = rules.where(F.col("is_active"))
    if ids is not None:
        df = df.join(ids.select("id").distinct(), "id", "left_semi")
    return df.select(
        "id",
        "item_name",
        "item_type",
        "default_value",
        "unit",
        F.coalesce("description", F.lit("")).alias("description"),
        "created_at",
        "updated_at",
    ).orderBy("id")


def order_list(orders: DataFrame, size: int = 9) -> tuple[DataFrame, DataFrame]:
    """Orders newest first, ranked and numbered into pages of ``size``; plus the total count."""
    df = orders.select("order_id", "customer_name", "order_date", "amount", "product_details")
    ranked = global_rank(df, [F.col("order_date").desc_nulls_last(), F.col("order_id").asc_nulls_first()])
    rows = ranked.select(
        "rank",
        (F.floor((F.col("rank") - 1) / size) + 1).cast("long").alias("page"),
        "order_id",
        "customer_name",
        "order_date",
        "amount",
        "product_details",
    )
    return rows, orders.agg(F.count(F.lit(1)).alias("total_orders"))


def order_lookup(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored orders for a table of requested ids ``(position, order_id)``, in request order."""
    return (
        ids.join(orders, "order_id", "inner")
        .select("position", "order_id", "customer_name", "order_date", "amount", "product_details", "created_at")
        .orderBy("position", "order_id")
    )
