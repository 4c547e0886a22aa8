"""The tables that bulk edits and quotes write."""

import os

import pytest

from costflow import tables
from costflow.plans import changes


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_deleted_orders_are_gone(spark, root, tmp_path):
    applied = changes.delete_orders(spark, root, str(tmp_path)).where("outcome = 'applied'").count()
    left, stored = tables.read(spark, str(tmp_path), "sales_orders"), tables.read(spark, root, "sales_orders")
    assert applied > 0 and left.count() == stored.count() - applied and left.columns == stored.columns


def test_item_changes_write_items_and_lines(spark, root, tmp_path):
    outcomes = changes.delete_items(spark, root, str(tmp_path)).where("outcome = 'applied'").collect()
    items, bom = (tables.read(spark, str(tmp_path), t) for t in ("inventory_items", "bom_items"))
    assert items.count() == tables.read(spark, root, "inventory_items").count() - len(outcomes)
    assert bom.count() == tables.read(spark, root, "bom_items").count() - sum(r.bom_lines_removed for r in outcomes)


def test_new_bom_lines_register_items_with_ids(spark, root, tmp_path):
    changes.add_bom_lines(spark, root, str(tmp_path))
    items = tables.read(spark, str(tmp_path), "inventory_items")
    assert items.where("id IS NULL").isEmpty() and items.select("id").distinct().count() == items.count()
