"""Quality rules: statistics of each text, two fixed rules and boosted trees fitted to labelled documents.

The trees are fitted on the driver to a bounded number of labelled documents. After that, one
pass over the corpus computes the statistics of each text and its verdict; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import boosting, tables

SYMBOLS = "#*$%&|<>"
WORD = re.compile("[^\x20\x09-\x0d]+")
WORDY_LINE = re.compile("[^\x20\x09-\x0d]")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and whether quality may only fall (-1) as it grows.
FEATURES = {
    "symbols_per_word": -1, "repeated_share": -1, "duplicate_line_share": -1, "distinct_share": 0, "mean_word_length": 0,
    "log_words": 0, "digit_share": 0, "sentence_ends_per_word": 0, "words_per_line": 0,
}


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    hit = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(windows)] |= hit
    return int(covered.sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """COUNTS and FEATURES of one whole text; a null text counts as empty."""
    text = text or ""
    words = WORD.findall(text)
    n, chars = len(words), sum(map(len, words))
    lines = [x for x in text.split("\n") if WORDY_LINE.search(x)]
    symbols = sum(map(text.count, SYMBOLS))
    duplicates, repeated = len(lines) - len(set(lines)), repeated_words(words)
    many = max(n, 1)
    ends, digits = sum(map(text.count, ".!?")), sum(map(text.count, "0123456789"))
    return [n, chars, symbols, duplicates, repeated], [
        symbols / many, repeated / many, duplicates / max(len(lines), 1), len(set(words)) / many, chars / many,
        float(np.log1p(n)), digits / max(chars, 1), ends / many, n / max(len(lines), 1),
    ]


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> boosting.Trees | None:
    """Trees for ``labels.quality`` (1 is good) from the texts of at most ``most_rows`` labelled documents.

    Rows are chosen by a hash of their id. None if no labelled document exists or all have one label.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t)[1] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "quality", "x"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    found = sorted(found.mapInArrow(run, "doc_id long, quality int, x array<double>").collect())
    y = np.array([r.quality for r in found], float)
    if len(set(y)) < 2:
        return None
    return boosting.fit(np.array([r.x for r in found]), y, np.array(list(FEATURES.values())))


def judge(texts: list[str | None], trees: boosting.Trees | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """COUNTS of each text, whether a fixed rule fails, the trees' probability of good quality, and the verdict."""
    both = [statistics(t) for t in texts]
    counts = np.array([c for c, _ in both], "int64").reshape(-1, len(COUNTS))
    failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
    good = trees.probability(np.array([x for _, x in both]).reshape(-1, len(FEATURES))) if trees else np.ones(len(both))
    return counts, failed, good, ~failed & (good >= threshold)


def report(docs: DataFrame, trees: boosting.Trees | None, threshold: float = 0.5) -> DataFrame:
    """One row for each document: doc_id, COUNTS, base_failed, kept and the trees' probability.

    Null and empty texts have no words, so they fail the fixed rules. Repeated rows are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, good, kept = judge(batch.column("text").to_pylist(), trees, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(kept), pa.array(good)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "probability"],
            )

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, probability double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def keep_good(docs: DataFrame, trees: boosting.Trees | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column("text").to_pylist(), trees, threshold)[3]))

    return docs.mapInArrow(run, docs.schema)


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Fit the trees to the labelled documents and judge the whole corpus."""
    docs = tables.read(spark, root, "documents", "doc_id", "text")
    return report(docs, fit(docs, tables.read(spark, root, "labels", "doc_id", "quality")))
