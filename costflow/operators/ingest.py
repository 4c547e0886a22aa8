"""Validation and import of uploaded spreadsheet rows.

Upload tables hold every captured spreadsheet row as text: ``batch_id`` (the file),
``row_no``, ``seq`` (global upload order; equal ``seq`` means the same captured row)
and the cells. Cells are trimmed of Unicode white space and empty text is NULL.
Bad rows are returned as data with a reason, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costflow.functions import domain
from costflow.functions.dates import parse_upload_date, upload_date
from costflow.functions.text import clean_cell, plain_decimal
from costflow.session import checkpoint_root

# Header contracts: column name, spreadsheet header, required, default for an absent optional column.
SALES_CONTRACT = (
    ("order_id", "订单号", True, None),
    ("customer_name", "客户姓名", True, None),
    ("order_date", "订单日期", True, None),
    ("product_code", "产品编码", True, None),
    ("product_name", "产品名称", True, None),
    ("quantity", "数量", True, None),
    ("unit_price", "销售单价", True, None),
)
PURCHASE_CONTRACT = (
    ("purchase_id", "采购单号", True, None),
    ("item_code", "物品编码", True, None),
    ("item_name", "物品名称", True, None),
    ("supplier_name", "供应商", True, None),
    ("purchase_date", "采购日期", True, None),
    ("quantity", "数量", True, None),
    ("unit_price", "单价", True, None),
    ("other_fees", "其他费用", False, "0"),
    ("unit", "单位", False, domain.DEFAULT_UNIT),
    ("item_category", "分类", False, domain.RAW_MATERIAL),
)
BOM_CONTRACT = (
    ("product_code", "产品编码", True, None),
    ("material_code", "原料编码", True, None),
    ("required_quantity", "需求数量", True, None),
    ("unit", "单位", False, domain.DEFAULT_UNIT),
    ("notes", "备注", False, ""),
    ("product_name", "产品名称", False, "@product_code"),
    ("material_name", "原料名称", False, "@material_code"),
    ("item_category", "分类", False, domain.RAW_MATERIAL),
)
CONTRACTS = {"sales": SALES_CONTRACT, "purchase": PURCHASE_CONTRACT, "bom": BOM_CONTRACT}


def once_per_seq(rows: DataFrame) -> DataFrame:
    """Drop repeated captures of the same row (equal ``seq``)."""
    return rows.dropDuplicates(["seq"])


def clean_cells(rows: DataFrame, names) -> DataFrame:
    """Trim the named text cells and turn empty text into NULL."""
    return rows.select(*[clean_cell(c).alias(c) if c in names else F.col(c) for c in rows.columns])


# --- header contracts ---------------------------------------------------------------


def apply_header_contract(rows: DataFrame, contract: str) -> tuple[DataFrame, DataFrame]:
    """Check each file of ``rows`` against its header contract.

    A column is absent from a file when every row of that file is NULL in it.
    Returns ``(report, accepted_rows)``: one report row per file with the missing
    required and defaulted optional column names, and the rows of accepted files
    with absent optional columns filled with their defaults.
    """
    spec = CONTRACTS[contract]
    present = rows.groupBy("batch_id").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c, *_ in spec])
    missing = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c, _, req, _ in spec if req]))
    optional = [c for c, _, req, _ in spec if not req]
    defaulted = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in optional])) if optional else F.array().cast("array<string>")
    report = present.select(
        F.lit(contract).alias("contract"),
        "batch_id",
        F.array_sort(missing).alias("missing_required"),
        F.array_sort(defaulted).alias("defaulted_optional"),
    ).withColumn("accepted", F.size("missing_required") == 0)
    absent = report.select("batch_id", "accepted", "defaulted_optional")
    acc = rows.join(absent.where("accepted"), "batch_id")
    for c, _, req, default in spec:
        if req:
            continue
        fill = F.col(default[1:]) if default.startswith("@") else F.lit(default)
        acc = acc.withColumn(c, F.when(F.array_contains("defaulted_optional", c), fill).otherwise(F.col(c)))
    return report, acc.drop("accepted", "defaulted_optional")


def header_rejection_message(report: DataFrame) -> DataFrame:
    """A message per rejected file naming its missing columns (in spreadsheet headers)."""
    headers = {c: h for spec in CONTRACTS.values() for c, h, *_ in spec}
    mapping = F.create_map(*[x for c, h in headers.items() for x in (F.lit(c), F.lit(h))])
    return report.where(~F.col("accepted")).select(
        "contract",
        "batch_id",
        F.concat(F.lit("缺少必需的列: "), F.array_join(F.transform("missing_required", lambda c: mapping[c]), ", ")).alias("message"),
    )


# --- conforming stored tables ---------------------------------------------------------

# Stored-table rules: not-null columns, unique keys, defaults.
TABLE_RULES = {
    "inventory_items": (
        ("id", "item_code", "item_name", "item_category", "unit"),
        ("id", "item_code"),
        {"current_stock": 0.0, "weighted_avg_price": 0.0, "total_value": 0.0, "low_stock_threshold": 100, "warning_stock_threshold": 200},
    ),
    "bom_items": (("id", "product_code", "material_code", "required_quantity", "unit"), ("id",), {}),
    "sales_orders": (
        ("order_id", "customer_name", "order_date", "amount", "product_details"),
        ("order_id",),
        {"quantity": 1.0, "unit_cost": 0.0, "total_cost": 0.0, "profit": 0.0, "profit_status": domain.STATUS_UNKNOWN},
    ),
    "production_costs": (
        ("id", "cost_id", "product_code", "material_cost", "labor_cost", "management_cost", "transport_cost", "other_cost",
         "tax_cost", "total_cost", "quantity", "unit_cost"),
        ("id", "cost_id"),
        {},
    ),
}


def conform_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply defaults and flag violations: ``(conformed, violating_rows, counts)``.

    ``counts`` has one row per (table_name, column_name, rule) with rows > 0, rule
    being ``not_null``, ``duplicate_key`` (rows whose non-NULL key value occurs more
    than once) or ``defaulted``. Violating rows are kept apart from ``conformed``.
    """
    not_null, unique, defaults = TABLE_RULES[table]
    flagged = df
    for k in unique:
        flagged = flagged.withColumn(f"_dup_{k}", F.col(k).isNotNull() & (F.count(k).over(Window.partitionBy(k)) > 1))
    aggs = []
    for c in not_null:
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"), F.count_if(F.col(c).isNull()).alias("rows")))
    for k in unique:
        aggs.append(F.struct(F.lit(k).alias("column_name"), F.lit("duplicate_key").alias("rule"), F.count_if(F.col(f"_dup_{k}")).alias("rows")))
    for c in defaults:
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.lit("defaulted").alias("rule"), F.count_if(F.col(c).isNull()).alias("rows")))
    counts = (
        flagged.agg(F.array(*aggs).alias("r"))
        .select(F.explode("r").alias("r"))
        .select(F.lit(table).alias("table_name"), "r.*")
        .where(F.col("rows") > 0)
    )
    bad = F.lit(False)
    for c in not_null:
        bad = bad | F.col(c).isNull()
    for k in unique:
        bad = bad | F.col(f"_dup_{k}")
    filled = flagged.select(*[F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c) for c in df.columns], bad.alias("_bad"))
    conformed = filled.where(~F.col("_bad")).drop("_bad")
    violating = filled.where(F.col("_bad")).drop("_bad")
    return conformed, violating, counts


# --- sales rows ------------------------------------------------------------------------

SALES_CELLS = ("order_id", "customer_name", "order_date", "product_code", "product_name", "quantity", "unit_price")


def parse_sales_rows(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Cleaned sales rows with parsed values and the first failing check as ``reason``.

    Checks, in order: missing_order_id, missing_customer, missing_product, bad_date,
    bad_quantity, bad_price, not_a_product (the code is a stored non-product item).
    """
    r = once_per_seq(rows)
    r = r.select(
        "seq", "batch_id", "row_no", "uploaded_at",
        *[clean_cell(c).alias(c) for c in SALES_CELLS],
    )
    cats = items.select(F.col("item_code").alias("product_code"), F.col("item_category").alias("_stored_category"))
    r = r.join(cats, "product_code", "left")
    r = r.withColumn("date", upload_date("order_date"))
    r = r.withColumn("qty", plain_decimal("quantity")).withColumn("price", plain_decimal("unit_price"))
    reason = (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("customer_name").isNull(), "missing_customer")
        .when(F.col("product_code").isNull(), "missing_product")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("qty").isNull(), "bad_quantity")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("_stored_category").isNotNull() & (F.col("_stored_category") != domain.PRODUCT), "not_a_product")
    )
    return r.withColumn("reason", reason)


def sales_row_rejects(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Quarantine list: each failing uploaded sales row with its first reason."""
    return parse_sales_rows(rows, items).where(F.col("reason").isNotNull()).select("seq", "batch_id", "row_no", "reason")


def sales_batch_gate(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Per file, the ids that would reject it: repeated inside it, or already stored."""
    r = once_per_seq(rows).select("batch_id", clean_cell("order_id").alias("order_id")).where(F.col("order_id").isNotNull())
    counts = r.groupBy("batch_id", "order_id").agg(F.count(F.lit(1)).alias("in_file"))
    stored = orders.select("order_id").distinct().withColumn("already_stored", F.lit(True))
    return (
        counts.join(stored, "order_id", "left")
        .withColumn("already_stored", F.coalesce("already_stored", F.lit(False)))
        .where((F.col("in_file") > 1) | F.col("already_stored"))
        .select("batch_id", "order_id", "in_file", "already_stored")
    )


def first_accepted_in_order(occ: DataFrame) -> DataFrame:
    """Accept files in order, skipping any that shares an id with an earlier accepted file.

    ``occ`` has ``batch_id, first_seq, order_id, blocks`` for every candidate file (one row per
    distinct id of the file; a file without ids still needs one row with a NULL id). Every id of
    a file is compared, but once the file is accepted only those with ``blocks`` stop later files.
    Returns ``batch_id, accepted``. Each round decides every file whose earlier
    conflicting files are all decided; rounds stop when none is left, so the number
    of rounds is the longest chain of conflicting files, not the number of files.
    Conflicts are found with per-id windows, never by pairing files.
    """
    spark = occ.sparkSession
    checkpoint_root(spark)
    occ = occ.select("batch_id", "first_seq", "order_id", "blocks").checkpoint(eager=True)
    status = occ.select("batch_id").distinct().withColumn("state", F.lit(0)).checkpoint(eager=True)  # 0 open, 1 accepted, 2 rejected
    w = Window.partitionBy("order_id").orderBy("first_seq").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        o = occ.join(status, "batch_id")
        o = o.withColumn("acc_before", F.coalesce(F.max(F.when((F.col("state") == 1) & F.col("blocks"), 1).otherwise(0)).over(w), F.lit(0)))
        o = o.withColumn("open_before", F.coalesce(F.max(F.when((F.col("state") == 0) & F.col("blocks"), 1).otherwise(0)).over(w), F.lit(0)))
        o = o.withColumn("acc_before", F.when(F.col("order_id").isNull(), 0).otherwise(F.col("acc_before")))
        o = o.withColumn("open_before", F.when(F.col("order_id").isNull(), 0).otherwise(F.col("open_before")))
        per = o.groupBy("batch_id").agg(F.max("state").alias("state"), F.max("acc_before").alias("a"), F.max("open_before").alias("u"))
        new_state = F.when(F.col("state") != 0, F.col("state")).when(F.col("a") == 1, 2).when(F.col("u") == 0, 1).otherwise(0)
        status = per.select("batch_id", new_state.alias("state")).checkpoint(eager=True)
        if status.where(F.col("state") == 0).limit(1).count() == 0:
            break
    return status.select("batch_id", (F.col("state") == 1).alias("accepted"))


def gate_sales_files(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """File outcome of a sales import (files in order of their smallest seq).

    Rejected as ``duplicate_in_batch`` when two rows share an id, else
    ``already_stored`` when an id is stored or on a valid row of an earlier accepted file, else
    ``no_valid_rows``; otherwise accepted.
    """
    files = parsed.groupBy("batch_id").agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
    )
    ids = parsed.where(F.col("order_id").isNotNull()).groupBy("batch_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("reason").isNull()).alias("blocks")
    )
    stored = orders.select("order_id").distinct().withColumn("_stored", F.lit(True))
    ids = ids.join(stored, "order_id", "left")
    per = ids.groupBy("batch_id").agg(F.max(F.col("n") > 1).alias("dup"), F.max(F.col("_stored").isNotNull()).alias("stored"))
    files = files.join(per, "batch_id", "left").fillna(False, ["dup", "stored"])
    cand = files.where(~F.col("dup") & ~F.col("stored"))
    blockers = cand.where(F.col("n_valid") > 0)
    occ = blockers.select("batch_id", "first_seq").join(ids.select("batch_id", "order_id", "blocks"), "batch_id", "left")
    accepted = first_accepted_in_order(occ)
    # a candidate without valid rows is still rejected as already_stored when an earlier accepted file shares an id
    acc_ids = ids.where("blocks").join(accepted.where("accepted"), "batch_id").join(files.select("batch_id", "first_seq"), "batch_id").select(
        "order_id", F.col("first_seq").alias("acc_seq")
    )
    late = (
        ids.join(cand.where(F.col("n_valid") == 0).select("batch_id", "first_seq"), "batch_id")
        .join(acc_ids, "order_id")
        .where(F.col("acc_seq") < F.col("first_seq"))
        .select("batch_id")
        .distinct()
        .withColumn("late", F.lit(True))
    )
    out = files.join(accepted, "batch_id", "left").join(late, "batch_id", "left")
    reason = (
        F.when(F.col("dup"), "duplicate_in_batch")
        .when(F.col("stored"), "already_stored")
        .when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("n_valid") == 0, F.when(F.col("late").isNotNull(), "already_stored").otherwise("no_valid_rows"))
        .otherwise("already_stored")
    )
    out = out.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return out.select(
        "batch_id",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        "reason",
        "rows_total",
        F.when(ok, F.col("n_valid")).otherwise(F.lit(0)).cast("long").alias("rows_accepted"),
        (F.col("rows_total") - F.when(ok, F.col("n_valid")).otherwise(F.lit(0))).cast("long").alias("rows_rejected"),
        "first_seq",
    )


def accepted_sales_orders(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Order rows of accepted files: ``amount = quantity * price`` and product details text.

    ``file_seq`` is the place of the order's file; files are imported one after another.
    """
    accepted = files.where(F.col("status") == "accepted").select("batch_id", F.col("first_seq").alias("file_seq"))
    ok = parsed.where(F.col("reason").isNull()).join(accepted, "batch_id")
    name = F.coalesce("product_name", "product_code")
    return ok.select(
        "seq",
        "file_seq",
        "batch_id",
        "order_id",
        "customer_name",
        F.col("date").alias("order_date"),
        (F.col("qty") * F.col("price")).alias("amount"),
        F.format_string(domain.PRODUCT_DETAILS_FORMAT, name, F.col("product_code")).alias("product_details"),
        "product_code",
        "product_name",
        F.col("qty").alias("quantity"),
        F.col("price").alias("unit_price"),
        F.col("uploaded_at").alias("created_at"),
    )


def register_sold_products(new_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items for sold codes not yet stored: zero stock, unit 个, thresholds 10 / 20, first row's name."""
    first = new_orders.groupBy("product_code").agg(F.min_by(F.coalesce("product_name", "product_code"), F.col("seq")).alias("item_name"))
    low, warn = domain.PRODUCT_THRESHOLDS
    return first.join(items.select(F.col("item_code").alias("product_code")), "product_code", "left_anti").select(
        F.col("product_code").alias("item_code"),
        "item_name",
        F.lit(domain.PRODUCT).alias("item_category"),
        F.lit(domain.DEFAULT_UNIT).alias("unit"),
        F.lit(0.0).alias("current_stock"),
        F.lit(0.0).alias("weighted_avg_price"),
        F.lit(0.0).alias("total_value"),
        F.lit(low).alias("low_stock_threshold"),
        F.lit(warn).alias("warning_stock_threshold"),
    )


def file_consumption(new_orders: DataFrame, bom: DataFrame) -> DataFrame:
    """Materials that each accepted file consumes: one row per file and BOM line of a product sold in it."""
    sold = new_orders.groupBy("batch_id", "file_seq", "product_code").agg(F.sum("quantity").alias("sold"))
    lines = bom.select(F.col("id").alias("bom_id"), "product_code", "material_code", "required_quantity")
    return sold.join(lines, "product_code").select(
        "batch_id", "file_seq", "bom_id", "product_code", "material_code", (-F.col("required_quantity") * F.col("sold")).alias("quantity")
    )


def items_after_sales(new_orders: DataFrame, bom: DataFrame, items: DataFrame, registered: DataFrame) -> DataFrame:
    """Items after all files: each issues its orders and then consumes materials.

    An issue sets an item's value to the stock left at that moment times its average price; consumption lowers
    the stock only. So the value follows from the item's last issue, before which only the files ahead of it
    have consumed. A newly sold product is an item from its first file on; what earlier files consumed of its
    code is not deducted. Items that are neither sold nor consumed stay as they are.

    So the order of files matters only for materials that are sold as well. For all others, what was sold of
    each product in all files together is enough.
    """
    issued = new_orders.groupBy(F.col("product_code").alias("item_code")).agg(
        F.sum("quantity").alias("_issued"), F.min("file_seq").alias("_first"), F.max("file_seq").alias("_last")
    )
    start = registered.select("item_code").join(issued, "item_code").select("item_code", F.col("_first").alias("_since"))
    lines = bom.select("product_code", F.col("material_code").alias("item_code"), "required_quantity")
    lines = lines.join(issued.select("item_code", "_last"), "item_code", "left").join(start, "item_code", "left")
    need = -F.col("required_quantity") * F.col("_sold")
    in_files = new_orders.groupBy("file_seq", "product_code").agg(F.sum("quantity").alias("_sold"))
    in_all = new_orders.groupBy("product_code").agg(F.sum("quantity").alias("_sold"))
    used = lines.where("_last IS NOT NULL").join(in_files, "product_code").where("_since IS NULL OR file_seq >= _since").select(
        "item_code", need.alias("_q"), F.when(F.col("file_seq") < F.col("_last"), need).alias("_before")
    )
    only_used = lines.where("_last IS NULL").join(in_all, "product_code").select("item_code", need.alias("_q"), F.lit(None).cast("double").alias("_before"))
    used = used.union(only_used).groupBy("item_code").agg(F.sum("_q").alias("_used"), F.sum("_before").alias("_used_before"))
    everything = items.unionByName(registered, allowMissingColumns=True)
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    left = zero("current_stock") - zero("_issued")
    return everything.join(issued, "item_code", "left").join(used, "item_code", "left").withColumns({
        "current_stock": F.when(F.col("_issued").isNotNull() | F.col("_used").isNotNull(), left + zero("_used")).otherwise(F.col("current_stock")),
        "total_value": F.when(F.col("_issued").isNotNull(), (left + zero("_used_before")) * zero("weighted_avg_price")).otherwise(F.col("total_value")),
    }).select(*everything.columns)


# --- purchase rows -----------------------------------------------------------------------

PURCHASE_CELLS = ("purchase_id", "item_code", "item_name", "supplier_name", "purchase_date", "quantity", "unit_price",
                  "other_fees", "unit", "item_category")


def parse_purchase_rows(rows: DataFrame, strict: bool = True) -> DataFrame:
    """Cleaned purchase rows with parsed numbers and a rejection ``reason``.

    ``strict`` applies the full import checks (names, supplier, date); otherwise only
    the id, code and numbers are checked, as the valuation needs.
    """
    r = once_per_seq(rows).select("seq", "batch_id", "row_no", *[clean_cell(c).alias(c) for c in PURCHASE_CELLS])
    r = r.withColumn("qty", plain_decimal("quantity")).withColumn("price", plain_decimal("unit_price"))
    r = r.withColumn("fees", F.when(F.col("other_fees").isNull(), F.lit(0.0)).otherwise(plain_decimal("other_fees")))
    r = r.withColumn("date", upload_date("purchase_date"))
    reason = F.when(F.col("purchase_id").isNull(), "missing_purchase_id").when(F.col("item_code").isNull(), "missing_item_code")
    if strict:
        reason = (
            reason.when(F.col("item_name").isNull(), "missing_item_name")
            .when(F.col("supplier_name").isNull(), "missing_supplier")
            .when(F.col("date").isNull(), "bad_date")
        )
    reason = reason.when(F.col("qty").isNull(), "bad_quantity").when(F.col("price").isNull(), "bad_price").when(
        F.col("fees").isNull(), "bad_fees"
    )
    return r.withColumn("reason", reason)


def latest_purchases(parsed: DataFrame) -> DataFrame:
    """Per purchase id the valid row with the largest seq (a re-sent purchase counts once)."""
    ok = parsed.where(F.col("reason").isNull())
    best = F.max_by(F.struct(*[c for c in ok.columns if c != "purchase_id"]), F.col("seq")).alias("r")
    return ok.groupBy("purchase_id").agg(best).select("purchase_id", "r.*")


def purchase_records(parsed: DataFrame) -> DataFrame:
    """Stored purchase records: ``total_amount = quantity * unit_price + other_fees``."""
    p = latest_purchases(parsed)
    return p.select(
        "purchase_id",
        "item_code",
        "supplier_name",
        F.col("date").alias("purchase_date"),
        F.col("qty").alias("quantity"),
        F.col("price").alias("unit_price"),
        F.col("fees").alias("other_fees"),
        (F.col("qty") * F.col("price") + F.col("fees")).alias("total_amount"),
        F.col("seq").alias("last_seq"),
    )


def items_after_purchases(parsed: DataFrame, records: DataFrame, items: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Items after a purchase import.

    The last valid row that names an item sets its name, category and unit. Missing category or unit cells fall
    back to the defaults and overwrite stored values, as the upload format defines. New items take their
    thresholds from the category of their first row.

    Stock and value grow by the purchase ``records``; average price is ``value / stock`` if the stock, rounded to
    6 decimals, is above 0, else 0. ``stored`` holds records already applied: where one is sent again, its old
    quantity and value are taken back from the item that it named then. All other items stay as they are.
    """
    ok = parsed.where(F.col("reason").isNull()).withColumn("unit", F.coalesce("unit", F.lit(domain.DEFAULT_UNIT))).withColumn(
        "item_category", F.coalesce("item_category", F.lit(domain.RAW_MATERIAL))
    )
    named = ok.groupBy("item_code").agg(
        F.max_by(F.struct("item_name", "item_category", "unit"), F.col("seq")).alias("_last"),
        F.min_by(F.col("item_category"), F.col("seq")).alias("_first_category"),
    )
    delta = records.select("item_code", F.col("quantity").alias("dq"), F.col("total_amount").alias("dv"))
    if stored is not None:
        again = stored.join(records.select("purchase_id"), "purchase_id", "left_semi")
        delta = delta.union(again.select("item_code", -F.col("quantity"), -F.col("total_amount")))
    moved = delta.groupBy("item_code").agg(F.sum("dq").alias("_q"), F.sum("dv").alias("_v"))
    touched = named.join(moved, "item_code", "full").withColumn("_touched", F.lit(True))
    known = items.withColumn("_known", F.lit(True))
    s, v = (F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)) for a, b in (("current_stock", "_q"), ("total_value", "_v")))
    pairs = zip(("low_stock_threshold", "warning_stock_threshold"), domain.PRODUCT_THRESHOLDS, domain.DEFAULT_THRESHOLDS)
    values = {c: F.coalesce(f"_last.{c}", c) for c in ("item_name", "item_category", "unit")} | {
        "current_stock": F.when(F.col("_touched"), s).otherwise(F.col("current_stock")),
        "total_value": F.when(F.col("_touched"), v).otherwise(F.col("total_value")),
        "weighted_avg_price": F.when(F.col("_touched"), F.when(F.round(s, 6) > 0, v / s).otherwise(F.lit(0.0))).otherwise(F.col("weighted_avg_price")),
    } | {
        c: F.when(F.col("_known"), F.col(c)).when(F.col("_first_category") == domain.PRODUCT, product).otherwise(other) for c, product, other in pairs
    }
    return known.join(touched, "item_code", "full").withColumns({c: x for c, x in values.items() if c in items.columns}).select(*items.columns)


# --- BOM rows ------------------------------------------------------------------------------

BOM_CELLS = ("product_code", "material_code", "required_quantity", "unit", "notes", "product_name", "material_name", "item_category")


def parse_bom_rows(rows: DataFrame) -> DataFrame:
    """Cleaned BOM rows; valid when both codes are present and the quantity parses."""
    r = once_per_seq(rows).select("seq", "batch_id", "row_no", *[clean_cell(c).alias(c) for c in BOM_CELLS])
    r = r.withColumn("qty", plain_decimal("required_quantity"))
    reason = (
        F.when(F.col("product_code").isNull(), "missing_product_code")
        .when(F.col("material_code").isNull(), "missing_material_code")
        .when(F.col("qty").isNull(), "bad_quantity")
    )
    return r.withColumn("reason", reason)


def upsert_bom(parsed: DataFrame, bom: DataFrame) -> tuple[DataFrame, DataFrame]:
    """BOM after an import: ``(lines, counts)``.

    Stored repeats are removed first (highest id kept). Each valid row then sets
    quantity, unit and notes of its pair in seq order (the last one wins), keeping the
    stored id; a new pair becomes a new line. ``counts`` has inserted and updated
    line counts, a repeat within the batch counting as an update.
    """
    from costflow.operators.reports import dedupe_bom

    stored = dedupe_bom(bom)
    ok = parsed.where(F.col("reason").isNull())
    last = ok.groupBy("product_code", "material_code").agg(
        F.max_by(F.struct(F.col("qty"), F.coalesce("unit", F.lit(domain.DEFAULT_UNIT)).alias("unit"), F.coalesce("notes", F.lit("")).alias("notes")), F.col("seq")).alias("u"),
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"),
    )
    j = stored.join(last, ["product_code", "material_code"], "full")
    lines = j.select(
        "id",
        "product_code",
        "material_code",
        F.coalesce("u.qty", "required_quantity").alias("required_quantity"),
        F.coalesce("u.unit", "unit").alias("unit"),
        F.when(F.col("u").isNotNull(), F.col("u.notes")).otherwise(F.col("notes")).alias("notes"),
        F.col("id").isNull().alias("is_new"),
        "first_seq",
        "n",
    )
    counts = lines.agg(
        F.count_if(F.col("is_new")).alias("inserted"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("n") - 1).otherwise(F.col("n"))), F.lit(0)).alias("updated"),
    )
    return lines, counts


def register_bom_items(parsed: DataFrame, items: DataFrame) -> DataFrame:
    """New items named by BOM rows: products first, then materials, each from its first row.

    Names default to the code. A code seen in both roles becomes a product.
    Materials take the row's category (or raw material) and unit, and thresholds 100 / 200.
    """
    ok = parsed.where(F.col("reason").isNull())
    known = items.select("item_code")
    prods = ok.groupBy(F.col("product_code").alias("item_code")).agg(F.min_by(F.coalesce("product_name", "product_code"), F.col("seq")).alias("item_name"))
    prods = prods.join(known, "item_code", "left_anti")
    mats = ok.groupBy(F.col("material_code").alias("item_code")).agg(
        F.min_by(F.struct(F.coalesce("material_name", "material_code").alias("n"), F.coalesce("item_category", F.lit(domain.RAW_MATERIAL)).alias("c"),
                          F.coalesce("unit", F.lit(domain.DEFAULT_UNIT)).alias("u")), F.col("seq")).alias("f")
    )
    mats = mats.join(known, "item_code", "left_anti").join(prods.select("item_code"), "item_code", "left_anti")
    p_low, p_warn = domain.PRODUCT_THRESHOLDS
    m_low, m_warn = domain.DEFAULT_THRESHOLDS
    new_p = prods.select("item_code", "item_name", F.lit(domain.PRODUCT).alias("item_category"), F.lit(domain.DEFAULT_UNIT).alias("unit"), F.lit(p_low).alias("low_stock_threshold"), F.lit(p_warn).alias("warning_stock_threshold"))
    new_m = mats.select("item_code", F.col("f.n").alias("item_name"), F.col("f.c").alias("item_category"), F.col("f.u").alias("unit"), F.lit(m_low).alias("low_stock_threshold"), F.lit(m_warn).alias("warning_stock_threshold"))
    return new_p.unionByName(new_m).select(
        "item_code", "item_name", "item_category", "unit",
        F.lit(0.0).alias("current_stock"), F.lit(0.0).alias("weighted_avg_price"), F.lit(0.0).alias("total_value"),
        "low_stock_threshold", "warning_stock_threshold",
    )


# --- legacy and minimal order uploads ------------------------------------------------------


def replace_orders(legacy: DataFrame) -> DataFrame:
    """The whole order table from legacy five-column rows: the last row per exact id wins.

    ``legacy`` has ``seq, order_id, customer_name, order_date`` (text), ``amount``,
    ``product_details``. Nothing is trimmed; there is no stock effect.
    """
    ok = legacy.where(F.col("order_id").isNotNull())
    best = F.max_by(F.struct("customer_name", "order_date", "amount", "product_details"), F.col("seq")).alias("r")
    return ok.groupBy("order_id").agg(best).select(
        "order_id", "r.customer_name", parse_upload_date(F.col("r.order_date")).alias("order_date"), "r.amount", "r.product_details"
    )


def append_minimal_orders(rows: DataFrame, orders: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Three-column uploads ``(batch_id, seq, order_id, product_code, amount)`` dated ``as_of``.

    Batches run in order of their smallest seq; a batch is refused whole when an id
    repeats inside it, is stored, or was appended by an earlier batch. Returns
    ``(appended_orders, refused)``; rows with a NULL id or amount are skipped.
    """
    files = rows.groupBy("batch_id").agg(F.min("seq").alias("first_seq"))
    ids = rows.where(F.col("order_id").isNotNull()).groupBy("batch_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    stored = orders.select("order_id").distinct().withColumn("_stored", F.lit(True))
    ids = ids.join(stored, "order_id", "left")
    per = ids.groupBy("batch_id").agg(F.max(F.col("n") > 1).alias("dup"), F.max(F.col("_stored").isNotNull()).alias("stored"))
    files = files.join(per, "batch_id", "left").fillna(False, ["dup", "stored"])
    cand = files.where(~F.col("dup") & ~F.col("stored"))
    occ = cand.select("batch_id", "first_seq").join(ids.select("batch_id", "order_id", F.lit(True).alias("blocks")), "batch_id", "left")
    accepted = first_accepted_in_order(occ).where("accepted")
    appended = rows.join(accepted, "batch_id", "left_semi").where(F.col("order_id").isNotNull() & F.col("amount").isNotNull())
    appended = appended.select(
        "order_id",
        "product_code",
        "amount",
        F.to_date(F.lit(as_of).cast("timestamp")).alias("order_date"),
        F.lit("").alias("customer_name"),
        F.lit("").alias("product_details"),
        F.lit(1.0).alias("quantity"),
        F.lit(domain.STATUS_UNKNOWN).alias("profit_status"),
    )
    refused = files.join(accepted, "batch_id", "left_anti").join(ids.where(F.col("_stored").isNotNull()).groupBy("batch_id").agg(
        F.array_sort(F.collect_set("order_id")).alias("stored_ids")), "batch_id", "left")
    return appended, refused
