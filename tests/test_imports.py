"""The tables that imports write, read back and compared with the stored ones."""

import os
import re

import pytest
from costflow import tables
from costflow.functions.text import clean_cell
from costflow.operators import ingest
from costflow.operators.costing import order_costs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def by_code(df):
    return {r.item_code: r for r in df.collect()}


def check_ids(df):
    assert df.where("id IS NULL").isEmpty() and df.groupBy("id").count().where("count > 1").isEmpty()


def test_a_purchase_sent_again_for_another_item(spark):
    items = spark.createDataFrame([("A", 10.0, 50.0, 5.0), ("B", 0.0, 0.0, 0.0), ("C", None, 9.0, 7.0)], "item_code string, current_stock double, total_value double, weighted_avg_price double")
    schema = "purchase_id string, item_code string, quantity double, total_amount double"
    no_rows = spark.createDataFrame([], "seq long, item_code string, item_name string, item_category string, unit string, reason string")
    records, stored = spark.createDataFrame([("p", "B", 3.0, 12.0)], schema), spark.createDataFrame([("p", "A", 4.0, 20.0)], schema)
    after = by_code(ingest.items_after_purchases(no_rows, records, items, stored))
    assert [tuple(after[c])[1:] for c in "ABC"] == [(6.0, 30.0, 5.0), (3.0, 12.0, 4.0), (None, 9.0, 7.0)]


def test_only_valid_rows_of_accepted_files_block_later_ones(spark):
    # Made up: file a is accepted with an invalid row "x"; b may use "x", but c repeats the valid "k", and d's own invalid row does.
    rows = [(1, "a", "k", None), (2, "a", "x", "bad_date"), (3, "b", "x", None), (4, "c", "k", None), (5, "d", "k", "bad_date"), (6, "d", "m", None), (7, "e", "x", "bad_date")]
    parsed = spark.createDataFrame(rows, "seq long, batch_id string, order_id string, reason string")
    outcome = ingest.gate_sales_files(parsed, spark.createDataFrame([("old",)], "order_id string"))
    assert {r.batch_id: r.reason for r in outcome.collect()} == {"a": None, "b": None, "c": "already_stored", "d": "already_stored", "e": "already_stored"}


def test_cells_are_trimmed_of_unicode_white_space(spark):
    # Made-up cells
    cells = ["", " \t", "\u3000a b\n", "a", "\u00a0 a\n b\u2003\r\n", "\n", "é\u0085", None, "a\u200b "]
    got = spark.createDataFrame(list(enumerate(cells)), "i int, c string").select("i", clean_cell("c").alias("t")).orderBy("i").collect()
    assert [r.t for r in got] == [None, None, "a b", "a", "a\n b", None, "é", None, "a\u200b"]


def test_row_parsers_are_short_enough_to_be_compiled(spark, root, capsys):
    """The JVM interprets methods of more than 8000 bytes, which takes several times as long."""
    sales, purchases, lines, items = tables.read_many(spark, root, "sales_upload_rows", "purchase_upload_rows", "bom_upload_rows", "inventory_items")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # only then the plan shows its generated code
    try:
        for parsed in (ingest.parse_sales_rows(sales, items), ingest.parse_purchase_rows(purchases), ingest.parse_bom_rows(lines)):
            parsed.explain("codegen")
            sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_an_order_without_quantity_costs_one_unit(spark, root):
    orders = spark.createDataFrame([("a", "P", None, 30.0), ("b", "P", 1.0, 30.0)], "order_id string, product_code string, quantity double, amount double")
    bom = spark.createDataFrame([("P", "M", 2.0)], "product_code string, material_code string, required_quantity double")
    prices = spark.createDataFrame([("M", 4.0)], "item_code string, price double")
    a, b = (tuple(r)[1:] for r in order_costs(orders, bom, prices, tables.read(spark, root, "cost_config_items")).orderBy("order_id").collect())
    assert a == b and None not in a
