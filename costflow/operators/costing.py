"""Cost roll-up from the BOM, average prices and configurable cost rules.

Rules are data. They are reduced once to a single row of coefficients (one
aggregate without grouping, so the row count is exactly one) and that row is
broadcast to every product or order:

* labour: ``fixed`` costs ``labor_hours * v``, any other type ``M * v / 100``;
* management, transport and every other rule: ``fixed`` adds ``v`` once,
  any other type ``M * v / 100``;
* tax (``税费``): ``percentage`` is ``subtotal * v / 100``, any other type adds ``v``.

Only active rules count; when a name repeats, the highest id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costflow.functions import domain
from costflow.functions.numeric import cents, share
from costflow.functions.text import name_or, utrim
from costflow.operators.ordering import numbered_from

COMPONENTS = ("material", "labor", "management", "transport", "other", "tax")
COST_COLUMNS = tuple(f"{c}_cost" for c in COMPONENTS)


def rule_coefficients(rules: DataFrame) -> DataFrame:
    """One row of rule coefficients: ``*_fixed`` amounts and ``*_pct`` rates (in percent)."""
    active = rules.where(F.col("is_active"))
    latest = active.groupBy("item_name").agg(F.max_by(F.struct("item_type", "default_value"), F.col("id")).alias("r"))
    name = F.col("item_name")
    role = (
        F.when(name == domain.RULE_LABOUR, "labor")
        .when(name == domain.RULE_MANAGEMENT, "management")
        .when(name == domain.RULE_TRANSPORT, "transport")
        .when(name == domain.RULE_TAX, "tax")
        .otherwise("other")
    )
    t, v = F.col("r.item_type"), F.col("r.default_value")
    is_fixed = F.when(role == "tax", F.coalesce(t != "percentage", F.lit(True))).otherwise(F.coalesce(t == "fixed", F.lit(False)))
    df = latest.select(role.alias("role"), is_fixed.alias("fixed"), v.alias("v"))
    aggs = []
    for r in ("labor", "management", "transport", "other", "tax"):
        aggs.append(F.coalesce(F.sum(F.when((F.col("role") == r) & F.col("fixed"), F.col("v"))), F.lit(0.0)).alias(f"{r}_fixed"))
        aggs.append(F.coalesce(F.sum(F.when((F.col("role") == r) & ~F.col("fixed"), F.col("v"))), F.lit(0.0)).alias(f"{r}_pct"))
    return df.agg(*aggs)


def apply_rules(df: DataFrame, material: Column, labor_hours: Column) -> DataFrame:
    """Add the six cost columns plus ``subtotal`` and ``total`` to ``df``.

    ``df`` must already carry the coefficient columns of :func:`rule_coefficients`.
    """
    m = material

    def pct(role: str) -> Column:
        return m * (F.col(f"{role}_pct") / 100.0)

    out = (
        df.withColumn("material_cost", m)
        .withColumn("labor_cost", labor_hours * F.col("labor_fixed") + pct("labor"))
        .withColumn("management_cost", F.col("management_fixed") + pct("management"))
        .withColumn("transport_cost", F.col("transport_fixed") + pct("transport"))
        .withColumn("other_cost", F.col("other_fixed") + pct("other"))
    )
    subtotal = (
        F.col("material_cost") + F.col("labor_cost") + F.col("management_cost") + F.col("transport_cost") + F.col("other_cost")
    )
    out = out.withColumn("subtotal", subtotal)
    out = out.withColumn("tax_cost", F.col("tax_fixed") + F.col("subtotal") * (F.col("tax_pct") / 100.0))
    return out.withColumn("total", F.col("subtotal") + F.col("tax_cost"))


def _coef_cols():
    return [f"{r}_{k}" for r in ("labor", "management", "transport", "other", "tax") for k in ("fixed", "pct")]


def with_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the single coefficient row to every row of ``df`` (broadcast, one row)."""
    return df.crossJoin(F.broadcast(rule_coefficients(rules)))


def unit_material_cost(bom: DataFrame, prices: DataFrame, known_only: bool = False) -> DataFrame:
    """Per product: ``sum(required_quantity * price)`` for one unit, one BOM level.

    ``prices`` has ``item_code, price``; a missing or NULL price counts 0. With
    ``known_only`` only lines whose material is in ``prices`` count (and products
    without any such line are absent).
    """
    p = prices.select(F.col("item_code").alias("material_code"), F.col("price"))
    how = "inner" if known_only else "left"
    return (
        bom.select("product_code", "material_code", "required_quantity")
        .join(p, "material_code", how)
        .groupBy("product_code")
        .agg(F.sum(F.col("required_quantity") * F.coalesce("price", F.lit(0.0))).alias("unit_material"))
    )


def item_prices(items: DataFrame) -> DataFrame:
    return items.select("item_code", F.col("weighted_avg_price").alias("price"))


def material_cost(requests: DataFrame, bom: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Line-by-line material cost of each cost request, and its total per request.

    availability: ``sufficient`` if stock covers the need, ``short`` if some stock
    is left, else ``none``. Requests whose product has no BOM line give no line
    and a total of 0.
    """
    req = requests.select(
        "request_id", utrim("product_code").alias("product_code"), F.coalesce("quantity", F.lit(1.0)).alias("quantity")
    )
    it = items.select(F.col("item_code").alias("material_code"), F.col("weighted_avg_price").alias("_p"), F.col("current_stock").alias("_s"))
    lines = (
        req.join(bom.select(F.col("id").alias("bom_id"), "product_code", "material_code", "required_quantity"), "product_code")
        .join(it, "material_code", "left")
        .withColumn("need", F.col("required_quantity") * F.col("quantity"))
        .withColumn("price", F.coalesce("_p", F.lit(0.0)))
        .withColumn("cost", F.col("need") * F.col("price"))
        .withColumn("_stock", F.coalesce("_s", F.lit(0.0)))
        .withColumn(
            "availability",
            F.when(F.col("_stock") >= F.col("need"), "sufficient").when(F.col("_stock") > 0, "short").otherwise("none"),
        )
        .select("request_id", "bom_id", "product_code", "material_code", "need", "price", "cost", "availability")
    )
    totals = req.join(lines.groupBy("request_id").agg(F.sum("cost").alias("_m")), "request_id", "left").select(
        "request_id", "product_code", F.coalesce("_m", F.lit(0.0)).alias("material_cost")
    )
    return lines, totals


def product_cost_quote(requests: DataFrame, bom: DataFrame, items: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cost quotes for ``(product_code, quantity=1, labor_hours=0)`` requests, unrounded.

    Materials are priced for one unit whatever the quantity, and the total is then
    divided by the quantity (the reference's quote semantics). A request whose
    product has no BOM line naming a known item is rejected.
    """
    req = requests.select(
        "request_id",
        utrim("product_code").alias("product_code"),
        F.coalesce("quantity", F.lit(1.0)).alias("quantity"),
        F.coalesce("labor_hours", F.lit(0.0)).alias("labor_hours"),
        "requested_at",
    )
    unit = unit_material_cost(bom, item_prices(items), known_only=True)
    joined = req.join(unit, "product_code", "left")
    rejected = joined.where(F.col("unit_material").isNull()).select(
        "request_id",
        "product_code",
        F.when(F.col("product_code").isNull(), "missing_product").otherwise("no_bom_for_known_material").alias("reason"),
    )
    ok = with_rules(joined.where(F.col("unit_material").isNotNull()), rules)
    costed = apply_rules(ok, F.col("unit_material"), F.col("labor_hours"))
    quotes = costed.select(
        "request_id",
        "product_code",
        *COST_COLUMNS[:5],
        "tax_cost",
        F.col("total").alias("total_cost"),
        F.when(F.col("quantity") > 0, F.col("total") / F.col("quantity")).otherwise(F.lit(0.0)).alias("unit_cost"),
        "quantity",
        "requested_at",
    )
    return quotes, rejected


def current_cost_records(quotes: DataFrame) -> DataFrame:
    """One stored cost record per product from its latest quote, id ``COST_{code}``."""
    latest = quotes.groupBy("product_code").agg(
        F.max_by(F.struct(*[c for c in quotes.columns if c != "product_code"]), F.struct("requested_at", "request_id")).alias("q")
    )
    return latest.select(
        F.concat(F.lit("COST_"), "product_code").alias("cost_id"),
        "product_code",
        *[F.col(f"q.{c}").alias(c) for c in (*COST_COLUMNS, "total_cost", "quantity", "unit_cost")],
        F.col("q.requested_at").alias("calculation_date"),
        F.col("q.request_id").alias("request_id"),
    )


def replace_costs(costs: DataFrame, new_records: DataFrame) -> DataFrame:
    """Drop every stored record of the products in ``new_records`` and append those records."""
    kept = costs.join(new_records.select("product_code").distinct(), "product_code", "left_anti")
    return kept.unionByName(numbered_from(new_records, costs, [F.col("product_code")]), allowMissingColumns=True)


def order_components(orders: DataFrame, bom: DataFrame, prices: DataFrame, rules: DataFrame) -> DataFrame:
    """Unrounded cost components, ``subtotal`` and ``total`` of each order."""
    o = orders.select("order_id", "product_code", F.coalesce("quantity", F.lit(1.0)).alias("quantity"), "amount")
    joined = with_rules(o.join(unit_material_cost(bom, prices), "product_code", "left"), rules)
    return apply_rules(joined, F.col("quantity") * F.coalesce("unit_material", F.lit(0.0)), F.lit(0.0))


def order_costs(orders: DataFrame, bom: DataFrame, prices: DataFrame, rules: DataFrame) -> DataFrame:
    """Cost stored orders: materials scaled by quantity, labour hours 0, cents rounding.

    The per-unit material cost is aggregated once per product before it meets the
    orders, so the BOM join never multiplies order rows. An order without a quantity
    counts as one unit.
    """
    costed = order_components(orders, bom, prices, rules)
    known = F.col("product_code").isNotNull()
    total_cost = cents("total")
    unit_cost = F.when(F.col("quantity") > 0, cents(F.col("total") / F.col("quantity"))).otherwise(F.lit(0.0))
    out = costed.select(
        "order_id",
        known.alias("_known"),
        F.when(known, total_cost).otherwise(F.lit(0.0)).alias("total_cost"),
        F.when(known, unit_cost).otherwise(F.lit(0.0)).alias("unit_cost"),
        "amount",
    )
    profit = cents(F.col("amount") - F.col("total_cost"))
    out = out.withColumn("profit", F.when(F.col("_known"), profit).otherwise(F.lit(0.0)))
    status = (
        F.when(~F.col("_known"), domain.STATUS_UNKNOWN)
        .when(F.col("profit") > 0, domain.STATUS_PROFIT)
        .when(F.col("profit") < 0, domain.STATUS_LOSS)
        .otherwise(domain.STATUS_BREAK_EVEN)
    )
    return out.select("order_id", "total_cost", "unit_cost", "profit", status.alias("profit_status"))


def latest_cost_per_product(costs: DataFrame) -> DataFrame:
    """Newest record per product: latest ``calculation_date``, ties to the larger id."""
    cols = costs.columns
    return (
        costs.groupBy("product_code")
        .agg(F.max_by(F.struct(*cols), F.struct(F.col("calculation_date"), F.col("id"))).alias("_r"))
        .select("_r.*")
    )


def product_names(items: DataFrame) -> DataFrame:
    return items.select(F.col("item_code").alias("product_code"), F.col("item_name").alias("_item_name"))


def latest_costs(costs: DataFrame, items: DataFrame) -> DataFrame:
    """Latest cost record per product with its name (falling back to the code), newest first."""
    latest = latest_cost_per_product(costs).join(product_names(items), "product_code", "left")
    return latest.orderBy(F.col("calculation_date").desc_nulls_last(), F.desc("id")).select(
        "product_code",
        name_or("_item_name", "product_code").alias("product_name"),
        "cost_id",
        *COST_COLUMNS,
        "total_cost",
        "quantity",
        "unit_cost",
        "calculation_date",
    )


def _component_rows(latest: DataFrame, components) -> DataFrame:
    stack = ", ".join(f"'{c}', {c}_cost, {i}" for i, c in enumerate(components))
    return latest.selectExpr("*", f"stack({len(components)}, {stack}) as (component, value, _pos)")


def cost_components(costs: DataFrame) -> DataFrame:
    """Six components of each product's latest cost, tax included, ranked by value."""
    latest = latest_cost_per_product(costs)
    rows = _component_rows(latest, COMPONENTS)
    w = Window.partitionBy("product_code").orderBy(F.desc("value"), F.col("_pos"))
    return rows.select(
        "product_code",
        "component",
        "value",
        share("value", "total_cost").alias("percentage"),
        (F.col("component") == "tax").alias("is_tax"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def cost_structure(costs: DataFrame, items: DataFrame) -> DataFrame:
    """Five shares (tax left out) of each product's latest total cost."""
    latest = latest_cost_per_product(costs).join(product_names(items), "product_code", "left")
    rows = _component_rows(latest, COMPONENTS[:5])
    return rows.select(
        "product_code",
        name_or("_item_name", "product_code").alias("product_name"),
        "total_cost",
        "component",
        "value",
        share("value", "total_cost").alias("percentage"),
    )


def recent_costs(costs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest cost records (date, then id), NULL numbers as 0."""
    w = Window.orderBy(F.col("calculation_date").desc_nulls_last(), F.desc("id"))
    top = costs.orderBy(F.col("calculation_date").desc_nulls_last(), F.desc("id")).limit(n)
    num = [F.coalesce(c, F.lit(0.0)).alias(c) for c in (*COST_COLUMNS, "total_cost", "quantity", "unit_cost")]
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "cost_id", "product_code", *num, "calculation_date"
    )


def costed_products(costs: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct costed product codes with their names, by code."""
    return (
        costs.select("product_code")
        .distinct()
        .join(product_names(items), "product_code", "left")
        .select("product_code", name_or("_item_name", "product_code").alias("product_name"))
        .orderBy("product_code")
    )
