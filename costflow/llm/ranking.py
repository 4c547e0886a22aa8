"""Ranked search: the documents that score highest for each item's words, by lists read in order of impact.

A first pass counts how many documents have each sought word. In the second, a task turns its documents into
small indexes one after another: for each sought word a list of documents, those that it adds most to first.
For an item, its words' lists are read side by side from the top. What has been read is a document's least
score; the most it can still get is what comes next in the lists that have not shown it. A document is out
once its most is below the best ones' least, and reading ends when the scores of all others are final. The
best of earlier indexes count as well, so later ones are often left after a glance.

Documents are never shuffled. Scores are whole numbers, so that their order is the same everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costflow.llm import tables
from costflow.llm.decontamination import words

#: One pass over the documents searches items of about so many bytes; more take more passes.
BYTES_A_PASS = 4_000_000
#: An index is closed at so many entries (a word in a document) or documents.
ENTRIES, DOCUMENTS = 500_000, 8192
#: Entries read from each list at first; each further step reads twice as many.
FIRST_STEP = 32


def _matches(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[tuple]:
    """Row, number of words, and the sought words (with how often they occur) of each document that has words."""
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for doc, text in zip(ids, batch.column("text")):
            w = words(text.as_py())
            if w:
                at = np.fromiter((number[x] for x in w if x in number), "int64")
                yield doc, len(w), *np.unique(at, return_counts=True)


def _counts(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and for each sought word the documents that have it."""
    size = len(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size + 2, "int64")
        for _, length, found, _ in _matches(batches, number):
            n[found] += 1
            n[size:] += (1, length)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["at", "n"])

    sums = docs.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size + 2, "int64")
    out[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return int(out[size]), int(out[size + 1]), out[:size]


class Index:
    """For each word the documents that have it, those with the greatest share in a score first."""

    def __init__(self, lengths: list[int], found: list[np.ndarray], times: list[np.ndarray], docs: int, total: int, size: int):
        self.n = len(lengths)
        doc = np.repeat(np.arange(self.n), [len(f) for f in found])
        word, tf = np.concatenate(found), np.concatenate(times)
        scale = 75 + 25 * np.array(lengths, "int64") * docs // total
        share = 1_000_000_000 * tf // (1000 * tf + 12 * scale[doc])
        order = np.lexsort((doc, -share, word))
        self.doc, self.share = doc[order], np.append(share[order], 0)
        self.starts = np.searchsorted(word[order], np.arange(size + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and final scores of all that can be among the ``k`` best, ties included.

        ``known`` are ``k`` scores reached elsewhere (0 if fewer).
        """
        at, ends = self.starts[terms], self.starts[terms + 1]
        least = np.zeros(self.n, "int64")
        shown = np.zeros((len(terms), self.n), bool)
        step = FIRST_STEP
        while True:
            # The next entry of each list; a list that has ended adds nothing more.
            ahead = np.where(at < ends, self.share[at], 0) * weights
            bar = np.partition(np.append(known, least), -k)[-k]
            most = least + ahead.sum() - ahead @ shown
            open_ = (most >= max(bar, 1)) & (most > least)
            if not open_.any():
                found = np.flatnonzero(least >= max(bar, 1))
                return found, least[found]
            reach = np.minimum(ends - at, step)
            which = np.repeat(np.arange(len(terms)), reach)
            entry = np.arange(len(which)) - np.repeat(reach.cumsum() - reach, reach) + np.repeat(at, reach)
            doc = self.doc[entry]
            np.add.at(least, doc, self.share[entry] * weights[which])
            shown[which, doc] = True
            at, step = at + reach, 2 * step


def rank(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents that score highest for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. A word is a run of digits, letters and characters
    beyond ASCII; A-Z count as a-z. A word that is rare among the documents weighs more, one that is frequent
    in a document counts more, and long documents count less. A word that an item repeats counts each time.
    Documents without any of the words are not listed; equal scores are in order of doc_id.

    Null texts have no words. Documents without a doc_id count in the statistics but are not listed; a repeated
    row is listed once for each copy. Equal items count once; an id with several texts has a ranking for each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // BYTES_A_PASS))
    results = []
    for p in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p).collect()
        results.append(_pass(docs, [(r.item_id, words(r.text)) for r in some], k, kind))
        if passes > 1:
            results[-1] = tables.stored(results[-1], "ranked")  # frees the words of this pass
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out


def _pass(docs: DataFrame, items: list[tuple], k: int, kind: str) -> DataFrame:
    number: dict[bytes, int] = {}
    sought = [np.unique([number.setdefault(x, len(number)) for x in w], return_counts=True) for _, w in items if w]
    n, total, having = _counts(docs, number)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in having.tolist()], "int64")
    sought = [(terms, times * weight[terms]) for terms, times in sought]
    size = len(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, "int64"), np.zeros(0, "int64"))] * len(sought)

        def search(part: list[tuple]) -> None:
            ids = np.array([p[0] for p in part], "int64")
            index = Index(*([p[i] for p in part] for i in (1, 2, 3)), n, total, size)
            for i, (terms, weights) in enumerate(sought):
                docs_, scores = best[i]
                found, new = index.best(terms, weights, k, np.append(scores, np.zeros(k - len(scores), "int64")))
                if len(found):
                    docs_, scores = np.append(docs_, ids[found]), np.append(scores, new)
                    order = np.lexsort((docs_, -scores))[:k]
                    best[i] = docs_[order], scores[order]

        part, entries = [], 0
        for match in _matches(batches, number):
            if match[0] is not None and len(match[2]):
                part.append(match)
                entries += len(match[2])
            if entries >= ENTRIES or len(part) >= DOCUMENTS:
                search(part)
                part, entries = [], 0
        if part:
            search(part)
        item = np.repeat(np.arange(len(best)), [len(d) for d, _ in best])
        columns = [item, *(np.concatenate([b[i] for b in best] or [np.zeros(0, "int64")]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = docs.mapInArrow(run, "item long, doc_id long, score long").withColumn("rank", F.row_number().over(order))
    names = docs.sparkSession.createDataFrame([(i, x) for i, x in enumerate(x for x, w in items if w)], f"item long, item_id {kind}")
    return ranked.where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def corpus_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents of the corpus that fit each benchmark item best."""
    return rank(tables.read(spark, root, "documents", "doc_id", "text"), tables.read(spark, root, "benchmark", "item_id", "text"))
