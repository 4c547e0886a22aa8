"""Removing passages that stand elsewhere in the corpus too, found with suffix arrays.

A passage of ``length`` bytes that occurs twice has the same smallest hash among its shorter strings
both times. Such strings are the anchors: about one in 75 bytes. Only anchors that occur again matter.

* Anchors whose whole surroundings are equal need no more work: everything there is a copy.
* Where the surroundings differ, as at the ends of a copied passage, one text for each different
  surrounding goes to a block with the others of its anchor. The block's suffix array gives the
  longest previous factor of each place, and so exactly the windows with an earlier copy.
* An anchor with very many different surroundings would make one block too large. They are divided by
  where a window starts before the anchor. The windows of a part share a core, which is longer than the
  anchor and takes its place. Parts whose core occurs once have no copies and go no further.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import hashes, suffixes, tables

#: Different surroundings of one anchor that still share a block, and bytes at which a block is closed.
BLOCK_TEXTS, BLOCK_BYTES = 5000, 200_000


def _sliding(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``size`` neighbours."""
    done = 1
    while 2 * done <= size:
        x, done = pick(x[:-done], x[done:]), 2 * done
    return pick(x[: len(x) - (size - done)], x[size - done :]) if size > done else x


def anchors(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of contiguous texts: their text, where their surroundings begin and end in it, and more.

    The surroundings are all windows of ``length`` bytes whose smallest hash is the anchor's; of equal ones
    in a window the first counts, so each window has one anchor. Then the anchor's place, and the hashes of
    the anchor and of its surroundings.
    """
    gram = length // 4
    around, n = length - gram, len(data)
    if n < length:
        return tuple(np.zeros(0, "int64") for _ in range(6))
    sums, down = hashes.running(data), hashes.powers(n + 1)[1]
    keys = hashes.mix((sums[gram:] - sums[:-gram]) * down[: n - gram + 1]) | np.uint64(1)
    least = _sliding(np.minimum, keys, around + 1)
    ends = np.repeat(rows[1:], np.diff(rows))
    least[np.arange(n - length + 1) + length > ends[: n - length + 1]] = 0  # the window runs into the next text
    none = np.zeros(around, "uint64")
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([none, least, none]), around + 1) == keys)
    row = np.searchsorted(rows, at, side="right") - 1
    # Windows with one smallest hash are neighbours, and their runs are in the order of the anchors.
    edges = np.append(np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1), len(least))
    full = least[edges[:-1]] > 0
    new = np.append(True, (np.diff(row) > 0) | (keys[at[1:]] != keys[at[:-1]]))[: len(at)]
    run = np.cumsum(new) - 1
    before = np.where(new, -1, np.append(-1, at[:-1])[: len(at)])  # the same string, where windows may have it too
    first = np.maximum(np.maximum(edges[:-1][full][run], at - around), before + 1)
    behind = np.minimum(edges[1:][full][run] - 1, at) + length
    own = behind - first >= length
    row, at, first, behind = row[own], at[own], first[own], behind[own]
    context = _surrounding_hash(sums, down, at, first, behind)
    return row, first - rows[row], behind - rows[row], at - rows[row], keys[at].view("int64"), context.view("int64")


def _surrounding_hash(sums: np.ndarray, down: np.ndarray, at: np.ndarray, first: np.ndarray, behind: np.ndarray) -> np.ndarray:
    return hashes.mix((sums[behind] - sums[first]) * down[first]) ^ hashes.mix(((at - first) << 20 | behind - first).astype("uint64"))


def parts(data: np.ndarray, at: np.ndarray, first: np.ndarray, behind: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Surroundings in ``data``, divided into the windows that start 0 to ``width`` - 1 bytes before the anchor, and so on.

    For each part: the number of its surroundings, where it begins and ends, and the hashes of its core and
    of the whole part. The core is what all possible windows of the part have in common.
    """
    sums, down = hashes.running(data), hashes.powers(len(data) + 1)[1]
    low, high = at - (behind - length), at - first
    many = high // width - low // width + 1
    which = np.repeat(np.arange(len(at)), many)
    number = np.arange(len(which)) - (many.cumsum() - many)[which] + (low // width)[which]
    at, near, far = at[which], number * width, number * width + width - 1
    core = hashes.mix((sums[at - far + length] - sums[at - near]) * down[at - near]) ^ hashes.mix(number.astype("uint64"))
    first, behind = at - np.minimum(high[which], far), at - np.maximum(low[which], near) + length
    return which, first, behind, core.view("int64"), _surrounding_hash(sums, down, at, first, behind).view("int64")


ANCHOR_ROWS = "gram long, context long, key long, first long, behind long, at long"


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = hashes.text_bytes(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for a, b in hashes.slices(rows):
                row, first, behind, at, gram, context = anchors(data[rows[a] : rows[b]], rows[a : b + 1] - rows[a], length)
                columns = {"gram": gram, "context": context, "key": keys[a + row], "first": first, "behind": behind, "at": at}
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))

    return docs.mapInArrow(run, ANCHOR_ROWS)


def _part_rows(docs: DataFrame, length: int, width: int) -> DataFrame:
    """The surroundings in the column ``many``, divided; a part's core stands for its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = hashes.text_bytes(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for a, b in hashes.slices(rows):
                many = batch.column("many").slice(a, b - a)
                row = np.repeat(np.arange(a, b), many.value_lengths().to_numpy())
                start = rows[row] - rows[a]
                at, first, behind = (many.flatten().field(c).to_numpy() + start for c in ("at", "first", "behind"))
                which, first, behind, core, context = parts(data[rows[a] : rows[b]], at, first, behind, length, width)
                start = start[which]
                columns = {"gram": core, "context": context, "key": keys[row[which]], "first": first - start, "behind": behind - start, "at": at[which] - start}
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))

    return docs.mapInArrow(run, ANCHOR_ROWS)


def _surroundings(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, bytes]]:
    """(anchor, document, start, bytes) of the surroundings listed in the column ``wanted``."""
    for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "wanted"))):
        data = text.encode()
        for w in wanted:
            yield w["gram"], key, w["first"], data[w["first"] : w["behind"]]


def block_copies(texts: list[tuple[int, int, bytes]], length: int, later_only: bool) -> Iterator[tuple[int, int, int]]:
    """Windows of a block's (document, start, bytes) that stand at another (or an earlier) place too, as merged runs."""
    data = np.frombuffer(b"".join(t for *_, t in texts), "uint8")
    sizes = np.array([len(t) for *_, t in texts])
    ends = sizes.cumsum()
    order, rank = suffixes.prefix_order(data, length)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(rank)]
    inside = np.arange(len(rank)) + length <= ends[text]
    order = order[inside[order]]
    number = np.unique([k for k, *_ in texts], return_inverse=True)[1]
    start = np.array([s for _, s, _ in texts]) - (ends - sizes)
    place = (number[text] << 32) + start[text] + np.arange(len(rank))
    # leave out the windows that are not whole; the others keep their order
    slot = np.cumsum(inside) - 1
    copied = suffixes.has_earlier_copy(slot[order], rank[inside], place[inside])
    if not later_only:
        copied |= suffixes.has_earlier_copy(slot[order], rank[inside], -place[inside])
    hit = np.flatnonzero(inside)[copied]
    if len(hit):
        new = np.append(True, (np.diff(hit) > 1) | (np.diff(text[hit]) > 0))
        for a, b in zip(hit[new], hit[np.append(new[1:], True)]):
            yield texts[text[a]][0], int(a + start[text[a]]), int(b + start[text[a]] + length)


def repeated_spans(docs: DataFrame, length: int, later_only: bool) -> DataFrame:
    """(key, spans) of the documents (key, text) with repeated bytes; spans may overlap and are in no order."""
    found, width, spans = _anchor_rows(docs, length), length - length // 4 + 1, []
    while True:
        some, docs = _settled(docs, found, length, later_only)
        spans += some
        if docs.isEmpty():
            break
        # In parts of one window all surroundings of a core are equal, so the last round leaves nothing.
        width = -(-width // 4)
        found = _part_rows(docs, length, width)
    return functools.reduce(DataFrame.union, spans).groupBy("key").agg(F.collect_set(F.struct("first", "behind")).alias("spans"))


def _settled(docs: DataFrame, found: DataFrame, length: int, later_only: bool) -> tuple[list[DataFrame], DataFrame]:
    """Repeated (key, first, behind) among the surroundings ``found``, and the documents (key, text, many) with
    those surroundings whose anchor has too many different ones.
    """
    again = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("x"), F.max("context").alias("y"))
    # Written first, so that Spark can split the join where one anchor has very many rows.
    again = tables.stored(again.where("n > 1").select("gram", F.expr("x <> y").alias("mixed")), "repeated")
    found = tables.stored(found.join(again, "gram"), "anchors")

    place = "struct(key, first, behind, at)"
    contexts = found.groupBy("gram", "context", "mixed").agg(F.count(F.lit(1)).alias("n"), F.min(F.expr(place)).alias("earliest"))
    contexts = tables.stored(contexts, "contexts")
    copies = found.join(contexts.where("n > 1").select("gram", "context", "earliest"), ["gram", "context"])
    if later_only:
        copies = copies.where(f"{place} <> earliest")

    mixed = contexts.where("mixed").select("gram", "earliest.*")
    large = mixed.groupBy("gram").count().where(F.col("count") > BLOCK_TEXTS).select("gram", F.lit(True).alias("large"))
    wanted = mixed.join(large, "gram", "left").groupBy("key").agg(
        F.collect_list(F.when(F.col("large").isNull(), F.struct("gram", "first", "behind"))).alias("wanted"),
        F.collect_list(F.when(F.col("large"), F.struct("first", "behind", "at"))).alias("many"),
    )
    wanted = tables.stored(docs.select("key", "text").join(tables.stored(wanted, "wanted"), "key"), "surroundings")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = list(zip(*_surroundings(batch.slice(at, 200))))
                if some:
                    yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in some[:3]), pa.array(some[3], pa.binary())], names=["gram", "key", "start", "data"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None

        def close() -> pa.RecordBatch:
            rows = list(block_copies(waiting, length, later_only))
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["key", "first", "behind"])

        for batch in batches:
            for gram, key, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BLOCK_BYTES and gram != last:
                    yield close()
                    waiting, size = [], 0
                waiting.append((key, start, data))
                size, last = size + len(data), gram
        if waiting:
            yield close()

    in_blocks = wanted.select("key", "text", "wanted").where("size(wanted) > 0").mapInArrow(texts, "gram long, key long, start long, data binary")
    in_blocks = in_blocks.repartition("gram").sortWithinPartitions("gram").mapInArrow(blocks, "key long, first long, behind long")

    return [copies.select("key", "first", "behind"), in_blocks], wanted.select("key", "text", "many").where("size(many) > 0")


def merged(spans: list | None, size: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, none beyond ``size``."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["first"], min(s["behind"], size)) for s in spans or ()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def kept_bytes(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for s in spans for x in s), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_spans(docs: DataFrame, length: int = 200, later_only: bool = True) -> DataFrame:
    """``docs`` (doc_id, text, ...) with a column spans: the bytes in windows of ``length`` that occur again.

    With ``later_only`` the first copy, by doc_id and place, stays. Matches never cross documents; texts
    are UTF-8, and null or short ones have no spans (null). If a doc_id is null or not unique, each row
    counts as a document of its own; rows are numbered in a written copy for that.
    """
    keyed = docs.withColumn("key", F.col("doc_id").cast("long"))
    ids = docs.groupBy("doc_id").count()
    if not ids.where("doc_id IS NULL OR count > 1").isEmpty():
        keyed = tables.stored(docs.withColumn("key", F.monotonically_increasing_id()), "numbered")
    spans = repeated_spans(keyed.select("key", "text"), length, later_only)
    return keyed.join(spans, "key", "left").drop("key")


def remove(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without later copies of passages of ``length`` bytes; n_chars, where it exists, follows the text.

    A character of which only some bytes belong to a copy goes too.
    """
    own, names = tables.with_own_names(docs), docs.columns
    columns = own.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new: dict[str, list] = {"text": batch.column("text").to_pylist()}
            sizes = batch.column("n_chars").to_pylist() if "n_chars" in columns else [None] * batch.num_rows
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    data = new["text"][i].encode()
                    new["text"][i] = kept_bytes(data, merged(spans, len(data))).decode(errors="ignore")
                    sizes[i] = len(new["text"][i])
            new["n_chars"] = sizes
            fields = [batch.schema.field(c) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in fields], names=names)

    return with_spans(own, length).mapInArrow(run, docs.schema)


def corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands elsewhere in the corpus, and a digest of what does not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = (text or "").encode()
                runs = merged(spans, len(data))
                rest = kept_bytes(data, runs)
                rows.append((doc_id, len(data), len(data) - len(rest), len(runs), hashlib.sha256(rest).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema([*((n, pa.int64()) for n in names[:4]), (names[4], pa.string())]))

    found = with_spans(tables.read(spark, root, "documents", "doc_id", "text"), later_only=False)
    return found.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
