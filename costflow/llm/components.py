"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costflow.llm import tables


def components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (a, b); component is the smallest id that can be reached.

    In each round every id joins the neighbour that comes first in a random order of that round, and
    groups become single ids. Their number falls by a constant factor, however long the chains are.
    Both tables are written out in each round, so lineage stays short.
    """
    edges = tables.stored(links.where("a <> b").distinct(), "links")
    names = tables.stored(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group", F.col("id")), "groups")
    turn = 0
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("m")).select("a", F.least("m", order("a"))["id"].alias("to"))
        names = tables.stored(
            names.join(first, names["group"] == first["a"], "left").select("id", F.coalesce("to", "group").alias("group")), "groups"
        )
        moved = edges.join(first, "a").select(F.col("to").alias("x"), "b")
        moved = moved.join(first.withColumnRenamed("a", "b"), "b").select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
        edges = tables.stored(moved.where("a <> b").distinct(), "links")
        turn += 1
    smallest = names.groupBy("group").agg(F.min("id").alias("component"))
    return names.join(smallest, "group").select("id", "component")
