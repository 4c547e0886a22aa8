"""Stock valuation at moving-average cost.

State per item is stock ``S``, average price ``A`` and value ``V``. With movement
quantity ``q``, price ``p`` and fees ``f`` (right-hand sides use the old state):

=================  =====  ==========================================  ============
kind               S      A                                           V
=================  =====  ==========================================  ============
purchase           S+q    (V+q*p+f)/(S+q) if S+q > 0 else 0           V+q*p+f
priced receipt     S+q    p if S = 0 else (A*S+q*p)/(S+q), 0 at S+q=0  (S+q)*A
unpriced receipt   S+q    A                                           (S+q)*A
sales issue        S-q    A                                           (S-q)*A
production issue   S-q    A                                           V
=================  =====  ==========================================  ============

A stock that rounds to 0 at 6 decimals counts as 0. A purchase without a price is skipped. ``revalue=True`` sets ``V = S*A`` after every
movement, which corrects the stale value that production issues leave behind.

**How the replay scales.** Stock is a running sum, but price and value depend on the
order of movements. Once the stock before each movement is known, every movement is
an *affine map* of ``(A, V)``, and affine maps compose associatively. So the feed is
cut into chunks of ``chunk_rows`` consecutive ``seq`` values per item:

1. one shuffle by ``(item, seq // (chunk_rows * fanout))`` places movements;
2. each chunk gathers at most ``chunk_rows`` movements (copies of a redelivered
   movement are identical and removed there) and sums its stock change;
3. stock at the start of each chunk is the opening stock plus two levels of
   exclusive prefix sums (inside a group of ``fanout`` chunks, then across groups);
4. each chunk folds its movements into one affine map, groups of ``fanout`` chunk
   maps are composed in order, and the group maps of an item are composed last.

No array ever holds more than ``chunk_rows`` movements or ``fanout`` maps of one item
except the last level, ``span / (chunk_rows * fanout)`` maps. Movements are placed by item
and group of chunks, so an item with a long history is spread over several tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costflow.functions import domain
from costflow.operators.ordering import global_rank
from costflow.session import checkpoint_root

CHUNK_ROWS = 4096
FANOUT = 4096

PURCHASE, RECEIPT, ISSUE, PRODUCTION = "purchase", "receipt", "issue", "production"

#: What a period moved, by kind of movement.
MOVED = {"purchased": PURCHASE, "received": RECEIPT, "issued": ISSUE, "consumed": PRODUCTION}
#: A stock closer to 0 than this is 0; sums of decimal quantities leave such remains.
NOTHING = 0.5e-6

_MAP = ("a", "b", "c", "d", "e", "g")
_IDENTITY = (1.0, 0.0, 0.0, 0.0, 1.0, 0.0)


def opening_state(items: DataFrame) -> DataFrame:
    """``item_code, s0, a0, v0`` from stored items, NULL as 0."""
    return items.select(
        "item_code",
        F.coalesce("current_stock", F.lit(0.0)).alias("s0"),
        F.coalesce("weighted_avg_price", F.lit(0.0)).alias("a0"),
        F.coalesce("total_value", F.lit(0.0)).alias("v0"),
    )


def applicable(movements: DataFrame) -> DataFrame:
    """Movements that change state: known kinds, purchases only when priced."""
    return movements.where(
        F.col("kind").isin(RECEIPT, ISSUE, PRODUCTION) | ((F.col("kind") == PURCHASE) & F.col("unit_price").isNotNull())
    )


def signed_quantity(kind: Column, q: Column) -> Column:
    return F.when(kind.isin(PURCHASE, RECEIPT), q).otherwise(-q)


def _step(x: Column, s: Column, revalue: bool):
    """The affine map of one movement ``x`` applied at stock ``s``; returns (s', 6 coefficients)."""
    kind, q, p = x["kind"], x["q"], x["p"]
    f = F.coalesce(x["f"], F.lit(0.0))
    s1 = s + signed_quantity(kind, q)
    zero = F.lit(0.0)
    one = F.lit(1.0)
    is_p = kind == PURCHASE
    is_r = kind == RECEIPT
    priced_r = is_r & p.isNotNull()
    cost = q * p + f
    pos = s1 >= NOTHING
    empty, emptied = F.abs(s) < NOTHING, F.abs(s1) < NOTHING
    # price row (a, b, c): A' = a*A + b*V + c
    a = F.when(is_p, zero).when(priced_r, F.when(empty | emptied, zero).otherwise(s / s1)).otherwise(one)
    b = F.when(is_p, F.when(pos, one / s1).otherwise(zero)).otherwise(zero)
    c = (
        F.when(is_p, F.when(pos, cost / s1).otherwise(zero))
        .when(priced_r, F.when(empty, p).when(emptied, zero).otherwise(q * p / s1))
        .otherwise(zero)
    )
    # value row (d, e, g): V' = d*A + e*V + g
    if revalue:
        d, e, g = s1 * a, s1 * b, s1 * c
    else:
        d = F.when(is_p | (kind == PRODUCTION), zero).otherwise(s1)
        e = F.when(is_p | (kind == PRODUCTION), one).otherwise(zero)
        g = F.when(is_p, cost).otherwise(zero)
    return s1, (a, b, c, d, e, g)


def _compose(m: Column, n) -> list[Column]:
    """Coefficients of ``n`` after ``m`` (first m, then n); ``m`` is a struct, ``n`` a tuple."""
    a, b, c, d, e, g = (m[k] for k in _MAP)
    na, nb, nc, nd, ne, ng = n
    return [
        na * a + nb * d,
        na * b + nb * e,
        na * c + nb * g + nc,
        nd * a + ne * d,
        nd * b + ne * e,
        nd * c + ne * g + ng,
    ]


def _map_struct(vals, extra: dict) -> Column:
    cols = [v.alias(k) for k, v in zip(_MAP, vals)]
    cols += [v.alias(k) for k, v in extra.items()]
    return F.struct(*cols)


def _identity(extra: dict) -> Column:
    return _map_struct([F.lit(v) for v in _IDENTITY], extra)


def _fold_movements(arr: Column, s_start: Column, revalue: bool) -> Column:
    """Fold a seq-sorted array of movements into one affine map, starting at stock ``s_start``."""
    init = _identity({"s": s_start.cast("double")})

    def merge(acc, x):
        s1, step = _step(x, acc["s"], revalue)
        return _map_struct(_compose(acc, step), {"s": s1})

    return F.aggregate(arr, init, merge)


def _fold_maps(arr: Column) -> Column:
    """Compose a sorted array of maps (fields a..g) in order."""
    def merge(acc, x):
        return _map_struct(_compose(acc, tuple(x[k] for k in _MAP)), {})

    return F.aggregate(arr, _identity({}), merge)


def _moved(kind: str) -> Column:
    return F.aggregate("arr", F.lit(0.0), lambda acc, x: acc + F.when(x["kind"] == kind, x["q"]).otherwise(0.0))


def period_maps(movements: DataFrame, items: DataFrame, period: Column, revalue: bool = False,
                chunk_rows: int = CHUNK_ROWS, fanout: int = FANOUT) -> DataFrame:
    """One affine map for each item and period with movements, and what the period moved.

    Movements apply by ``period``, then ``seq``, then ``movement_id``. Returns ``item_code, period, mp``,
    the number of movements ``n`` and the sums of quantity ``purchased, received, issued, consumed``.
    """
    opening = opening_state(items)
    mv = applicable(movements).select(
        "item_code",
        period.alias("period"),
        "seq",
        F.struct(
            F.col("seq").alias("seq"),
            F.col("movement_id").alias("mid"),
            F.col("kind").alias("kind"),
            F.col("quantity").cast("double").alias("q"),
            F.col("unit_price").cast("double").alias("p"),
            F.col("other_fees").cast("double").alias("f"),
        ).alias("m"),
    )
    keys = ["item_code", "period", "grp"]
    mv = mv.withColumn("chunk", F.floor(F.col("seq") / chunk_rows)).withColumn("grp", F.floor(F.col("chunk") / fanout))
    chunks = mv.repartition(*keys).groupBy(*keys, "chunk").agg(F.array_sort(F.array_distinct(F.collect_list("m"))).alias("arr"))
    chunks = chunks.withColumns({**{c: _moved(kind) for c, kind in MOVED.items()}, "n": F.size("arr").cast("long")})
    chunks = chunks.withColumn("dq", F.col("purchased") + F.col("received") - F.col("issued") - F.col("consumed"))
    w_local = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("local_before", F.coalesce(F.sum("dq").over(w_local), F.lit(0.0)))

    groups = chunks.groupBy(*keys).agg(F.sum("dq").alias("gdq"))
    w_grp = Window.partitionBy("item_code").orderBy("period", "grp").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.join(opening.select("item_code", "s0"), "item_code").withColumn(
        "grp_start", F.col("s0") + F.coalesce(F.sum("gdq").over(w_grp), F.lit(0.0))
    )
    chunks = chunks.join(groups.select(*keys, "grp_start"), keys)
    maps = chunks.select(
        *keys, "chunk", "n", *MOVED, _fold_movements(F.col("arr"), F.col("grp_start") + F.col("local_before"), revalue).alias("mp")
    )
    return _composed(_composed(maps, keys, "chunk"), keys[:2], "grp")


def _composed(maps: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The maps of equal ``keys`` as one, composed by ascending ``order``, with what they moved added up."""
    return maps.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(order, *[F.col(f"mp.{k}").alias(k) for k in _MAP]))).alias("ms"),
        *[F.sum(c).alias(c) for c in ("n", *MOVED)],
    ).withColumn("mp", _fold_maps(F.col("ms"))).drop("ms")


def _apply(mp, price: Column, value: Column) -> tuple[Column, Column]:
    """Average price and value after the movements of a map."""
    return (
        mp["a"] * price + mp["b"] * value + mp["c"],
        mp["d"] * price + mp["e"] * value + mp["g"],
    )


def replay(movements: DataFrame, items: DataFrame, revalue: bool = False, chunk_rows: int = CHUNK_ROWS,
           fanout: int = FANOUT, period: Column | None = None) -> DataFrame:
    """Closing ``item_code, current_stock, weighted_avg_price, total_value, movements`` per item.

    ``movements`` needs ``movement_id, seq, item_code, kind, quantity, unit_price,
    other_fees``; copies share ``movement_id`` and are applied once. Codes missing
    from ``items`` are ignored; items without movements keep their opening state.
    Movements apply by ``seq``, or by ``period`` first where one is given.
    """
    item_maps = period_maps(movements, items, F.lit(0) if period is None else period, revalue, chunk_rows, fanout)
    if period is not None:
        item_maps = _composed(item_maps, ["item_code"], "period")
    out = opening_state(items).join(item_maps, "item_code", "left")
    has = F.col("mp").isNotNull()
    price, value = _apply(F.col("mp"), F.col("a0"), F.col("v0"))
    dq = F.col("purchased") + F.col("received") - F.col("issued") - F.col("consumed")
    return out.select(
        "item_code",
        F.when(has, F.col("s0") + dq).otherwise(F.col("s0")).alias("current_stock"),
        F.when(has, price).otherwise(F.col("a0")).alias("weighted_avg_price"),
        F.when(has, value).otherwise(F.col("v0")).alias("total_value"),
        F.coalesce("n", F.lit(0)).cast("long").alias("movements"),
    )


def monthly_report(movements: DataFrame, items: DataFrame, **kw) -> DataFrame:
    """Opening stock, movements by kind, and closing stock, price and value of each item in each month.

    A movement belongs to the month of ``moved_at``, however late it was recorded. Months run from the first
    to the last one of the feed; in a month without movements an item keeps its state. Movements without
    ``moved_at`` belong to no month and are left out.

    The movements of a month are one affine map for each item, so the state at every month's end takes one
    pass over an item's few maps, not over its movements.
    """
    month = F.trunc("moved_at", "month")
    first, last = movements.agg(F.min(month), F.max(month)).first()
    maps = period_maps(movements.where(F.col("moved_at").isNotNull()), items, month, **kw)
    by_month = maps.groupBy("item_code").agg(
        F.map_from_entries(F.collect_list(F.struct("period", F.struct("mp", *MOVED)))).alias("by_month")
    )
    fields = ("month", "opening_stock", *MOVED, "closing_stock", "closing_price", "closing_value")
    rows = "array<struct<month:date," + ",".join(f"{f}:double" for f in fields[1:]) + ">>"

    def one(done: Column, m: Column) -> Column:
        x = F.try_element_at("by_month", m)
        price, value = _apply(x["mp"], done["a"], done["v"])
        moved = [F.coalesce(x[k], F.lit(0.0)) for k in MOVED]
        s = done["s"] + moved[0] + moved[1] - moved[2] - moved[3]
        a, v = F.coalesce(price, done["a"]), F.coalesce(value, done["v"])
        row = F.struct(*[c.alias(f) for c, f in zip((m, done["s"], *moved, s, a, v), fields)])
        return F.struct(s.alias("s"), a.alias("a"), v.alias("v"), F.concat(done["rows"], F.array(row)).cast(rows).alias("rows"))

    start = F.struct(F.col("s0").alias("s"), F.col("a0").alias("a"), F.col("v0").alias("v"), F.array().cast(rows).alias("rows"))
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    states = opening_state(items).join(by_month, "item_code", "left").select("item_code", F.aggregate(months, start, one)["rows"].alias("rows"))
    return states.select("item_code", F.inline("rows"))


def late_corrections(movements: DataFrame, items: DataFrame, **kw) -> DataFrame:
    """What movements recorded after a month's end change in the closing figures of that month.

    One row for each item and month with such movements: their number, and closing stock, price and value as known
    at the month's end (``first``) and from all movements (``corrected``, the figures of :func:`monthly_report`).
    A movement without ``recorded_at`` is late for every month from its own on.

    Only months that lack a movement are replayed: the state before the first of them is the same in both views,
    so the work grows with the movements near late ones, not with months times movements.
    """
    checkpoint_root(movements.sparkSession)
    month, step = F.trunc("moved_at", "month"), F.expr("INTERVAL 1 MONTH")
    last = F.lit(movements.agg(F.max(month)).first()[0]).cast("date")
    known = applicable(movements).where(F.col("moved_at").isNotNull())
    known = known.withColumns({"month": month, "recorded": F.trunc("recorded_at", "month")})

    late = known.where("recorded > month OR recorded IS NULL").dropDuplicates(["movement_id"])
    missed = F.sequence("month", F.least(F.add_months("recorded", -1), last), step)
    late = late.select("item_code", F.col("month").alias("since"), F.explode(missed).alias("month"))
    late = late.groupBy("item_code", "month").agg(F.count(F.lit(1)).alias("late_movements"), F.min("since").alias("since"))
    late = late.join(opening_state(items), "item_code").checkpoint()

    report = monthly_report(movements, items, **kw).select("item_code", "month", "closing_stock", "closing_price", "closing_value").checkpoint()
    view = F.struct("item_code", F.col("until").alias("month")).alias("item_code")
    before = report.withColumn("since", F.add_months("month", 1)).drop("month")
    start = late.withColumnRenamed("month", "until").join(before, ["item_code", "since"], "left").select(
        view,
        F.coalesce("closing_stock", "s0").alias("current_stock"),
        F.coalesce("closing_price", "a0").alias("weighted_avg_price"),
        F.coalesce("closing_value", "v0").alias("total_value"),
    )
    replayed = late.select("item_code", F.col("month").alias("until"), F.explode(F.sequence("since", "month", step)).alias("month"))
    seen = known.join(replayed, ["item_code", "month"]).where("recorded <= until").withColumn("item_code", view)
    first = replay(seen, start, period=F.col("month"), **kw).select(
        "item_code.*",
        F.col("current_stock").alias("first_stock"),
        F.col("weighted_avg_price").alias("first_price"),
        F.col("total_value").alias("first_value"),
    )
    return late.join(first, ["item_code", "month"]).join(report, ["item_code", "month"]).select(
        "item_code", "month", "late_movements",
        "first_stock", F.col("closing_stock").alias("corrected_stock"),
        "first_price", F.col("closing_price").alias("corrected_price"),
        "first_value", F.col("closing_value").alias("corrected_value"),
    )


def stock_replay(movements: DataFrame, items: DataFrame, revalue: bool = False, **kw) -> DataFrame:
    """Closing stock, price and value of every item after the whole movement feed."""
    return replay(movements, items, revalue=revalue, **kw)


def replayed_inventory_by_category(movements: DataFrame, items: DataFrame, **kw) -> DataFrame:
    """Category summary of the replayed closing state, with the count of negative items."""
    from costflow.operators.reports import category_label

    closing = replay(movements, items, **kw)
    cats = items.select("item_code", category_label().alias("category"))
    return (
        closing.join(cats, "item_code")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.coalesce(F.sum("current_stock"), F.lit(0.0)).alias("total_stock"),
            F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("total_value"),
            F.avg("weighted_avg_price").alias("avg_price"),
            F.count(F.when(F.col("current_stock") < 0, 1)).alias("negative_items"),
        )
        .orderBy(F.desc("total_value"), "category")
    )


def finished_goods_receipt(movements: DataFrame, items: DataFrame, **kw) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Receive finished products: ``(received, rejected, ledger)``.

    Only receipts of items whose category is product are applied; the quantity is
    truncated toward zero. ``received`` has one row per product with at least one
    applied receipt.
    """
    rc = movements.where(F.col("kind") == RECEIPT).dropDuplicates(["movement_id"])
    products = items.where(F.col("item_category") == domain.PRODUCT).select("item_code")
    ok = rc.join(products, "item_code", "left_semi").withColumn("quantity", F.col("quantity").cast("long").cast("double"))
    rejected = rc.join(products, "item_code", "left_anti").select(
        "movement_id", "seq", "item_code", "quantity", F.lit("not_a_product").alias("reason")
    )
    closing = replay(ok, items.join(products, "item_code", "left_semi"), **kw).where(F.col("movements") > 0)
    received = closing.select(
        "item_code", "current_stock", "weighted_avg_price", "total_value", F.col("movements").alias("receipts")
    )
    return received, rejected, stock_ledger_rows(ok)


def purchase_valuation(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Stock after purchases only: quantity and value are additive, so no ordered fold.

    ``purchases`` has ``item_code, quantity, unit_price, other_fees``, one row per
    counted purchase. New codes open at 0.
    """
    p = purchases.groupBy("item_code").agg(
        F.sum("quantity").alias("_q"),
        F.sum(F.col("quantity") * F.col("unit_price") + F.coalesce("other_fees", F.lit(0.0))).alias("_v"),
        F.count(F.lit(1)).alias("purchases"),
    )
    o = opening_state(items)
    df = p.join(o, "item_code", "left")
    s = F.coalesce("s0", F.lit(0.0)) + F.col("_q")
    v = F.coalesce("v0", F.lit(0.0)) + F.col("_v")
    return df.select(
        "item_code",
        s.alias("current_stock"),
        v.alias("total_value"),
        F.when(s > 0, v / s).otherwise(F.lit(0.0)).alias("weighted_avg_price"),
        "purchases",
    )


# Ledger notes: finished-goods receipt, and production material issue ("production order material use").
RECEIPT_NOTE = "成品入库: "
PRODUCTION_NOTE = "生产订单原料消耗: "


def stock_ledger_rows(movements: DataFrame) -> DataFrame:
    """Ledger rows (without ids) for receipts, sales issues and production issues.

    Purchases write no ledger row.
    """
    m = movements.where(F.col("kind").isin(RECEIPT, ISSUE, PRODUCTION))
    kind, q, p, ref = F.col("kind"), F.col("quantity"), F.col("unit_price"), F.col("reference")
    prod = kind == PRODUCTION
    tx = F.when(kind == RECEIPT, domain.TX_IN).when(kind == ISSUE, domain.TX_OUT).otherwise(domain.TX_PRODUCTION)
    notes = (
        F.when(ref.isNull(), F.lit(None).cast("string"))
        .when(kind == ISSUE, F.format_string(domain.SALES_ISSUE_NOTE, ref))
        .when(kind == RECEIPT, F.concat(F.lit(RECEIPT_NOTE), ref))
        .otherwise(F.concat(F.lit(PRODUCTION_NOTE), ref))
    )
    return m.select(
        "seq",
        "movement_id",
        "item_code",
        tx.alias("transaction_type"),
        F.when(prod, -q).otherwise(q).alias("quantity"),
        F.when(prod, F.lit(0.0)).otherwise(p).alias("unit_price"),
        F.when(prod, F.lit(0.0)).otherwise(p * q).alias("total_amount"),
        F.col("moved_at").alias("transaction_date"),
        notes.alias("notes"),
    )


def stock_ledger(movements: DataFrame) -> DataFrame:
    """The stock ledger: one row per non-purchase movement, ids numbered in seq order."""
    rows = stock_ledger_rows(movements.dropDuplicates(["movement_id"]))
    return global_rank(rows, [F.col("seq")], "id").select(
        "id", "movement_id", "item_code", "transaction_type", "quantity", "unit_price", "total_amount", "transaction_date", "notes"
    )


def recent_movements(movements: DataFrame, n: int = 20, contains: str | None = None) -> DataFrame:
    """The ``n`` newest ledger movements, optionally those whose reference contains ``contains``.

    Matching is literal (``_`` and ``%`` are ordinary characters) and ignores ASCII case.
    """
    m = movements.where(F.col("kind") != PURCHASE).dropDuplicates(["movement_id"])
    if contains is not None:
        sought = contains.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        m = m.where(F.translate("reference", ascii_uppercase, ascii_lowercase).contains(sought))
    order = [F.col("moved_at").desc_nulls_last(), F.col("seq").desc()]
    top = m.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movement_id", "item_code", "kind", "quantity", "unit_price", "reference", "moved_at",
    )
