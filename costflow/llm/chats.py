"""Conversations as one prefix tree: turns that several conversations begin with are written once.

A node is a turn after certain earlier turns, so conversations with the same beginning share its nodes.
All nodes are written depth first as one sequence of tokens. Each has position ids that go on from
its parent's, and the intervals of the sequence that it may attend to, which are its ancestors'.

Texts are framed by marks. A mark inside a text gets a backslash, and so does one that has some already,
so the text can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costflow.llm import tables
from costflow.llm.tokens import encoder

#: What stands before and behind a turn's text. Another role is named between marks of its own.
FRAMES = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
ROLE, ROLE_END, TURN_END = "[ROLE] ", " [/ROLE] ", " </s>"
MARK = r"(/?s>|/?INST\]|</?SYS>>|/?ROLE\])"

NODE = "node string, path array<string>, text string, ids binary, part int, part_end long, length long"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARK, "$1$2$3")


def framed(role: Column, text: Column) -> Column:
    """One turn in the template."""
    out = F.concat(F.lit(ROLE), escaped(role), F.lit(ROLE_END), escaped(text), F.lit(TURN_END))
    for name, (before, behind) in FRAMES.items():
        out = F.when(role == name, F.concat(F.lit(before), escaped(text), F.lit(behind))).otherwise(out)
    return out


def loss_span(turn: Column) -> Column:
    """First character and length of the text in a framed turn that the loss covers: an assistant's, else none."""
    before, behind = FRAMES["assistant"]
    return F.when(
        turn.startswith(before), F.struct(F.lit(len(before)).alias("first"), (F.length(turn) - len(before) - len(behind)).alias("length"))
    ).otherwise(F.struct(F.lit(0).alias("first"), F.lit(0).alias("length")))


def read_turn(turn: Column) -> Column:
    """Role and text of a framed turn, as they were."""
    cut = lambda s, before, behind: F.substr(s, F.lit(before + 1), F.length(s) - before - behind)
    end = F.instr(turn, ROLE_END)
    other = F.struct(
        unescaped(F.substr(turn, F.lit(len(ROLE) + 1), end - len(ROLE) - 1)).alias("role"),
        unescaped(F.substr(turn, end + len(ROLE_END), F.length(turn) - end - len(ROLE_END) - len(TURN_END) + 1)).alias("text"),
    )
    for name, (before, behind) in FRAMES.items():
        own = F.struct(F.lit(name).alias("role"), unescaped(cut(turn, len(before), len(behind))).alias("text"))
        other = F.when(turn.startswith(before), own).otherwise(other)
    return other


def _write_sequence(nodes: DataFrame, vocabulary: str) -> DataFrame:
    """Nodes in depth-first order with their token ids and where these end in their part of the sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, end = encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [enc.encode(t) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], "int64")
            ends = end + sizes.cumsum()
            end = int(ends[-1]) if len(ends) else end
            columns = [*batch.columns, pa.array(ids, pa.binary()), pa.array(np.full(len(ids), part, "int32")), pa.array(ends), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in NODE.split(", ")])

    # A path sorts right before all that begin with it: depth first.
    return tables.stored(nodes.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(run, NODE), "nodes")


def prefix_tree(turns: DataFrame, vocabulary: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations (conv_id, turn, role, text) and which conversation passes which.

    Nodes: node, text (the framed turn), ids, start and length in the sequence, position (of the first
    token), ancestors (start and length of each, root first) and loss (characters of text that count).
    Members: conv_id, depth (from 1) and node.

    Turns are taken in ascending order, tied ones by role and text; repeated rows are turns of their own.
    Null roles and texts count as empty. Rows without a conv_id are left out.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    rows = rows.select("conv_id", F.transform("turns", lambda t: framed(t["role"], t["text"])).alias("texts"))
    rows = rows.withColumn("keys", F.transform("texts", F.md5)).select("conv_id", "keys", F.posexplode("texts").alias("depth", "text"))
    path = F.slice("keys", F.lit(1), F.col("depth") + 1)
    rows = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.md5(F.array_join(path, "")).alias("node"), path.alias("path"), "text")
    rows = tables.stored(rows, "turns")

    nodes = _write_sequence(rows.groupBy("node").agg(F.min("path").alias("path"), F.min("text").alias("text")).select("node", "path", "text"), vocabulary)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = nodes.groupBy("part").agg(F.max("part_end").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    start = (F.col("part_start") + F.col("part_end") - F.col("length")).alias("start")
    nodes = nodes.join(F.broadcast(parts), "part").select("node", "path", "text", "ids", start, "length", loss_span(F.col("text")).alias("loss"))

    # An ancestor's path is a beginning of the node's.
    beginnings = F.transform(F.sequence(F.lit(1), F.size("path") - 1), lambda k: F.md5(F.array_join(F.slice("path", F.lit(1), k), "")))
    above = nodes.where("size(path) > 1").select("node", F.explode(beginnings).alias("ancestor"))
    spans = nodes.select(F.col("node").alias("ancestor"), F.struct("start", "length").alias("span"))
    above = above.join(spans, "ancestor").groupBy("node").agg(F.sort_array(F.collect_list("span")).alias("ancestors"))
    nodes = nodes.join(above, "node", "left").withColumn("ancestors", F.coalesce("ancestors", F.array().cast("array<struct<start:long,length:long>>")))
    position = F.aggregate("ancestors", F.lit(0).cast("long"), lambda n, a: n + a["length"])
    return nodes.withColumn("position", position).drop("path"), rows.select("conv_id", "depth", "node")


def read_back(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """For each conversation, digests of what its nodes say: its turns, and the text that the loss covers."""
    loss = F.substr("text", F.col("loss.first") + 1, F.col("loss.length"))
    own = nodes.select("node", read_turn(F.col("text")).alias("turn"), unescaped(loss).alias("loss"), F.length("text").alias("n"))
    found = members.join(own, "node").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "turn", "loss", "n"))).alias("t"))
    turns = F.array_join(F.transform("t", lambda t: F.concat(t["turn"]["role"], F.lit("\n"), t["turn"]["text"], F.lit("\n"))), "")
    covered = F.array_join("t.loss", "")
    return found.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"), F.length(covered).cast("long").alias("loss_chars"),
        F.sha2(covered, 256).alias("loss_sha256"), F.aggregate("t.n", F.lit(0).cast("long"), lambda n, x: n + x).alias("formatted_chars"),
    )
