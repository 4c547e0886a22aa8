"""Finding and removing passages of benchmark items in training texts.

Every thousand documents are one shard with its own FM-index over words. Runs of words that
no item has are left out first, which loses no occurrence. The items' windows are then searched
backwards, located, and merged to spans. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costflow.llm import tables
from costflow.llm.suffixes import FMIndex

#: A word is a run of digits, letters and all characters beyond ASCII; A-Z count as a-z.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SPACED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

#: Most item rows whose windows one pass over the documents searches; more take more passes.
ITEMS_A_PASS = 20_000
SHARD_DOCUMENTS = 1000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(SPACED).split()


class Windows:
    """The items' windows as arrays of word numbers, one array for each length. Number 1 separates runs."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.number: dict[bytes, int] = {}
        found: dict[int, dict[tuple, None]] = {}
        for item, text in items:
            w = [self.number.setdefault(x, len(self.number) + 2) for x in words(text)]
            n = min(size, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                found.setdefault(n, {})[(item, *w[i : i + n])] = None
        self.items = {n: [x[0] for x in rows] for n, rows in found.items()}
        self.patterns = {n: np.array([x[1:] for x in rows], "int64") for n, rows in found.items()}
        self.shortest = min(found, default=0)

    def search(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(window length, window, position) of all occurrences; 0 in ``numbers`` stands for other words and ends."""
        known = np.concatenate([[False], numbers > 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= max(self.shortest, 1)
        kept = np.append(numbers, 0) > 0
        short = np.zeros(len(numbers) + 1, "int64")
        np.add.at(short, starts[~long], 1)
        np.add.at(short, ends[~long], -1)
        kept &= short.cumsum() == 0
        kept[ends[long]] = True  # one separator behind each run
        places = np.flatnonzero(kept)
        if not self.shortest or not long.any():
            return
        index = FMIndex(np.maximum(np.append(numbers, 0)[places], 1))
        for n, patterns in self.patterns.items():
            which, at = index.find(patterns)
            yield n, which, places[at]


def mark(docs: DataFrame, items: DataFrame, size: int = 10, finish: Callable | None = None, schema: StructType | None = None) -> DataFrame:
    """``docs`` (with a column text) and three columns: n_words, hits and items.

    ``items`` has item_id and text. A window is ``size`` consecutive words of an item, or all words of
    a shorter one; an item without words has none. ``hits`` are the document's merged runs of words
    inside any occurrence, as structs of the first word and the one behind the last; ``items`` are the
    ids with an occurrence, as sorted distinct strings. Null texts have no words. Repeated items count
    once; a null item_id counts as the text "null".

    ``finish`` turns marked batches into those of ``schema``. It runs in the Python process that marks them,
    as a second operator would need a second process for each task, and Spark keeps those for later steps.
    """
    passes = max(1, -(-items.count() // ITEMS_A_PASS))
    ids = F.coalesce(F.col("item_id").cast("string"), F.lit("null"))
    found = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hits": F.lit([]).cast("array<struct<first:int,behind:int>>"),
        "items": F.lit([]).cast("array<string>"),
    })
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select(ids.alias("i"), "text")
        windows = Windows(sorted((r.i, r.text) for r in some.collect() if r.text), size)
        marker = _marker(windows)
        if finish and k == passes - 1:
            return found.mapInArrow(lambda batches: finish(marker(batches)), schema)
        found = found.mapInArrow(marker, found.schema)
        if passes > 1:
            found = tables.stored(found, "marked")  # frees the windows of this pass
    return found


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few enough documents that their words and index need little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_DOCUMENTS):
            yield batch.slice(at, SHARD_DOCUMENTS)


def _marker(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _shards(batches):
            texts = [words(t) for t in batch.column("text").to_pylist()]
            counts = np.array([len(w) for w in texts], "int64")
            starts = np.append(0, (counts + 1).cumsum())  # one place between documents
            get = windows.number.get
            numbers = np.fromiter((n for w in texts for n in (*(get(x, 0) for x in w), 0)), "int64", int(starts[-1]))
            edges, met = np.zeros(len(numbers) + 1, "int64"), [set(x or ()) for x in batch.column("items").to_pylist()]
            for n, which, at in windows.search(numbers):
                np.add.at(edges, at, 1)
                np.add.at(edges, at + n, -1)
                doc = np.searchsorted(starts, at, side="right") - 1
                for d, w in set(zip(doc.tolist(), which.tolist())):
                    met[d].add(windows.items[n][w])
            hits = batch.column("hits").to_pylist()
            for d in {d for d, x in enumerate(hits) if x}:
                for h in hits[d]:
                    edges[starts[d] + h["first"]] += 1
                    edges[starts[d] + h["behind"]] -= 1
            hit = np.concatenate([[False], edges.cumsum() > 0])
            turns = np.flatnonzero(hit[1:] != hit[:-1])
            merged: list[list] = [[] for _ in texts]
            for first, behind in turns.reshape(-1, 2):
                d = int(np.searchsorted(starts, first, side="right")) - 1
                merged[d].append({"first": int(first - starts[d]), "behind": int(behind - starts[d])})
            new = {"n_words": counts, "hits": merged, "items": [sorted(x) for x in met]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(i) for i, f in enumerate(batch.schema)],
                schema=batch.schema,
            )

    return run


def without_hits(text: str, hits: list) -> str:
    """``text`` without its runs of hit words, each with all that stands between its words."""
    spans = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for h in hits:
        out.append(text[at : spans[h["first"]][0]])
        at = spans[h["behind"] - 1][1]
    return "".join([*out, text[at:]])


def remove(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with all benchmark passages cut out of text; n_chars, where it exists, follows the new text."""
    own, names = tables.with_own_names(docs), docs.columns
    columns = own.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _shards(batches):
            texts, hits = batch.column("text").to_pylist(), batch.column("hits").to_pylist()
            new = {"text": [without_hits(t, h) if h else t for t, h in zip(texts, hits)]}
            if "n_chars" in batch.schema.names:
                old = batch.column("n_chars").to_pylist()
                new["n_chars"] = [len(t) if h else n for t, h, n in zip(new["text"], hits, old)]
            fields = [batch.schema.field(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in fields], names=names
            )

    return mark(own, items, size, run, docs.schema)


def corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For each document of the corpus, how much of it stands in benchmark items and in which."""
    found = mark(tables.read(spark, root, "documents", "doc_id", "text"), tables.read(spark, root, "benchmark", "item_id", "text"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["behind"] - h["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
