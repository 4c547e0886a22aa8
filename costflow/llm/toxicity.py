"""Toxic texts by compression distance: which of two zstandard dictionaries shortens their words more.

One dictionary holds strings typical of toxic texts, the other strings typical of ordinary ones. A
window is one word with a fixed tail that both dictionaries have. A toxic word, or another with its
stem, is a match in the first dictionary and costs the second its letters. How many bytes that saves,
and how often, gives the score; the weights are calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import tables

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the strings that are counted to find typical ones. The ordinary dictionary has only the shorter.
STRINGS = 6, 8
#: Most strings in the toxic and in the ordinary dictionary. What the ordinary one lacks looks toxic by chance.
MOST_TOXIC, MOST_ORDINARY = 2000, 10_000
#: How many times its share of ordinary words a string's share of toxic texts' words is at least. Counted by
#: words, a stem that one language's toxic texts repeat stands out, though many ordinary texts have it once.
TYPICAL_FROM = 20
#: Compression fails to match the last bytes of its input, so something common stands there.
TAIL = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes saved from which on a word counts, for each of the counts that the score weighs.
SAVED = (2, 3, 4, 6)


def strings_of(word: str) -> set[str]:
    return {word[i : i + n] for n in STRINGS for i in range(max(1, len(word) - n + 1))}


def chained(strings: list[str]) -> list[str]:
    """Overlapping strings of one length put together to longer ones, in about the same order."""
    left, out = dict.fromkeys(strings), []
    for s in reversed(strings):
        if s not in left:
            continue
        del left[s]
        size, grown = len(s), True
        while grown:
            behind = next((x for x in left if x[:-1] == s[1 - size :]), None)
            before = next((x for x in left if x[1:] == s[: size - 1]), None) if behind is None else None
            grown = behind is not None or before is not None
            if grown:
                s = s + behind[-1] if before is None else before[0] + s
                del left[behind if before is None else before]
        out.append(s)
    return out[::-1]


def compressor(strings: list[str]) -> zstd.ZstdCompressor:
    raw = zstd.ZstdCompressionDict("\n".join(strings).encode() + b"\n" + TAIL, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    how = zstd.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=9, min_match=5, target_length=64, strategy=zstd.STRATEGY_LAZY,
        format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    return zstd.ZstdCompressor(dict_data=raw, compression_params=how)


@dataclass
class Model:
    toxic: list[str]
    ordinary: list[str]
    weights: np.ndarray | None = None

    def features(self, texts: list[str | None], kept: int = 300_000) -> np.ndarray:
        """For each text: 1, its counts of words that save at least SAVED bytes, and the most saved, all bounded."""
        if not hasattr(self, "saved"):
            self.saved, self.pair = {}, (compressor(self.toxic), compressor(self.ordinary))
        saved, (toxic, ordinary), out = self.saved, self.pair, np.ones((len(texts), len(SAVED) + 2))
        for i, text in enumerate(texts):
            words = WORD.findall((text or "").lower())
            for w in set(words).difference(saved):
                window = f" {w} ".encode() + TAIL
                saved[w] = len(ordinary.compress(window)) - len(toxic.compress(window))
            gains = Counter(map(saved.__getitem__, words))
            counts = [sum(n for g, n in gains.items() if g >= s) for s in SAVED]
            out[i, 1:] = [*np.minimum(counts, 4), min(8, max(0, *gains, 0))]
            if len(saved) > kept:
                saved.clear()
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("saved", "pair")}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1, higher where a text is more likely toxic."""
        if self.weights is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-self.features(texts) @ self.weights))


def calibrate(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - penalty * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_ordinary: int = 7000) -> Model:
    """A model from at most so many labelled documents of each kind, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (1 or 0); null labels are left out. Without documents of both
    kinds all scores are 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = labels.where("toxic = 1").orderBy(*order).limit(most_toxic).union(labels.where("toxic = 0").orderBy(*order).limit(most_ordinary))
    sample = tables.stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: tuple[Counter, Counter] = Counter(), Counter()
            words: tuple[Counter, Counter] = Counter(), Counter()
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                found = Counter({"": 0})
                for w, n in Counter(WORD.findall((text or "").lower())).items():
                    found.update(dict.fromkeys(strings_of(f" {w} ") | {""}, n))
                texts[toxic].update(found.keys())
                words[toxic].update(found)
            for toxic in (0, 1):
                columns = [pa.array(list(texts[toxic]), pa.string()), pa.array([toxic] * len(texts[toxic]), pa.int32())]
                columns += [pa.array([c[toxic][s] for s in texts[toxic]], pa.int64()) for c in (texts, words)]
                yield pa.RecordBatch.from_arrays(columns, names=["string", "toxic", "texts", "words"])

    counts = sample.mapInArrow(count, "string string, toxic int, texts long, words long").groupBy("string").agg(
        *(F.sum(F.when(F.col("toxic") == k, F.col(c)).otherwise(0)).alias(f"{c}{k}") for c in ("texts", "words") for k in (0, 1))
    )
    counts = tables.stored(counts.where("string = '' OR texts0 + texts1 >= 3"), "strings")
    # The empty string stands for all texts and words.
    total = counts.where("string = ''").first()
    if not total or not total.texts0 or not total.texts1:
        return Model([], [])
    counts = counts.where("string <> ''")
    typical = (F.col("texts1") >= max(3, 0.02 * total.texts1)) & (
        (F.col("words1") + 0.5) * max(1, total.words0) > TYPICAL_FROM * (F.col("words0") + 0.5) * max(1, total.words1)
    )

    def most_frequent_last(df: DataFrame, by: str, most: int) -> list[str]:
        return [r.string for r in df.orderBy(F.desc(by), F.desc("string")).limit(most).collect()][::-1]

    short = counts.where(~typical & (F.col("texts0") > 0) & (F.length("string") <= STRINGS[0]))
    model = Model(chained(most_frequent_last(counts.where(typical), "texts1", MOST_TOXIC)), most_frequent_last(short, "texts0", MOST_ORDINARY))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(x), pa.list_(pa.float64()))], names=["toxic", "x"])

    rows = sample.mapInArrow(measure, "toxic int, x array<double>").collect()
    model.weights = calibrate(np.array([r.x for r in rows]), np.array([r.toxic for r in rows], float))
    return model


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.5) for each row; null and empty texts have no toxic word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = model.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(s), pa.array((s >= 0.5).astype("int32"))], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole corpus; a fifth of the ids is held out from training, to measure accuracy on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = tables.read(spark, root, "documents", "doc_id", "text")
    model = fit(docs, tables.read(spark, root, "labels", "doc_id", "toxic").where(~held_out))
    return scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
