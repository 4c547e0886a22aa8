"""Packing documents into training sequences of one length with hardly any padding.

A document longer than the window first fills whole windows of its own. What is left of
each document is packed in blocks of rows as they are read, so nothing is shuffled:

1. The lengths are counted in classes of a fraction of the window.
2. All combinations of up to :data:`DEPTH` classes that add up to the window are columns of
   a non-negative least squares problem against these counts. Its solution says how often to
   use each combination. Rounded down, it places most documents whole.
3. The documents left over are cut to fill the gaps and then further windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import tables
from costflow.llm.tokens import encoder, tokenizer_file

#: Length classes to a window, and the most documents in a planned combination.
CLASSES, DEPTH = 32, 4

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length long, ids binary"
)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x`` of no negative entry with the smallest ``|a x - b|``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= tolerance:
            break
        used[best] = True
        while True:
            wanted = np.zeros_like(x)
            wanted[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (wanted <= tolerance)
            if not low.any():
                x = wanted
                break
            step = np.min(x[low] / np.maximum(x[low] - wanted[low], 1e-300))
            x = x + min(step, 1.0) * (wanted - x)
            used &= x > tolerance
            x[~used] = 0
    return x


@functools.cache
def combinations() -> np.ndarray:
    """One column for each way to fill a window with up to DEPTH classes: how often it has each class."""

    def fill(left: int, depth: int, most: int) -> Iterator[list[int]]:
        if not left:
            yield []
        elif depth:
            for c in range(min(left, most), 0, -1):
                yield from ([c, *rest] for rest in fill(left - c, depth - 1, c))

    return np.stack([np.bincount(x, minlength=CLASSES + 1)[1:] for x in fill(CLASSES, DEPTH, CLASSES)], axis=1)


def plan(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of indexes into ``lengths`` that fit one window each, and the indexes left over."""
    classes = np.ceil(lengths * CLASSES / window).astype(int)
    waiting = [list(np.flatnonzero(classes == c)[::-1]) for c in range(1, CLASSES + 1)]
    columns = combinations()
    repeats = np.floor(nonnegative_least_squares(columns.astype(float), np.array([len(w) for w in waiting], float)) + 1e-6)
    groups = []
    for k in np.flatnonzero(repeats):
        members = np.repeat(np.arange(CLASSES), columns[:, k])
        for _ in range(int(repeats[k])):
            if any(len(waiting[c]) < columns[c, k] for c in members):
                break
            groups.append([waiting[c].pop() for c in members])
    rest = [i for w in reversed(waiting) for i in w[::-1]]
    # The rest has to fill the gaps of the groups; where it is too short, give up some groups.
    gaps = np.array([window - lengths[g].sum() for g in groups], int)
    spare = int(lengths[rest].sum())
    while groups and gaps.sum() > spare:
        spare += window - int(gaps[-1])
        gaps = gaps[:-1]
        rest += groups.pop()
    return groups, rest


def _pieces(lengths: np.ndarray, window: int, last: bool) -> tuple[list[tuple[int, int, int, int, int, int]], list[tuple[int, int]]]:
    """Cut and place documents of ``lengths``: (document, start, length, sequence, offset, sequence length).

    Also the (document, start) from which ends were left for the next block; none if ``last``:
    then the last ids form sequences whose lengths are powers of two, which need no padding.
    """
    out, sequence = [], 0
    for d in np.flatnonzero(lengths >= window):
        for start in range(0, lengths[d] - window + 1, window):
            out.append((d, start, window, sequence, 0, window))
            sequence += 1
    ends = np.flatnonzero(lengths % window)
    left = lengths[ends] % window
    groups, rest = plan(left, window)
    queue = [(ends[i], int(lengths[ends[i]] - left[i]), int(left[i])) for i in reversed(rest)]

    def fill(offset: int, size: int) -> None:
        while offset < size:
            d, start, n = queue.pop()
            take = min(n, size - offset)
            out.append((d, start, take, sequence, offset, size))
            offset += take
            if take < n:
                queue.append((d, start + take, n - take))

    for g in groups:
        offset = 0
        for i in g:
            out.append((ends[i], int(lengths[ends[i]] - left[i]), int(left[i]), sequence, offset, window))
            offset += int(left[i])
        fill(offset, window)
        sequence += 1
    total = sum(n for _, _, n in queue)
    while total >= window or last and total:
        size = min(window, 1 << (total.bit_length() - 1)) if total < window else window
        fill(0, size)
        sequence += 1
        total -= size
    return out, [(d, start) for d, start, _ in reversed(queue)]


def pack(docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Sequences of at most ``window`` token ids from ``docs`` (doc_id, text), one row for each piece.

    A document is its ids and ``end_id``; a null or empty text is that id alone. Each id lies in one
    piece. A piece starts at ``start`` of its document's ``doc_tokens`` ids and at ``offset`` of its
    sequence, and holds its ids as little-endian unsigned 32-bit integers. All sequences are full
    windows but for the last few of each input partition, whose lengths are powers of two. Repeated
    rows and ids are packed as separate documents. Other columns are ignored; no rows give no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        kept: list[tuple] = []  # (doc_id, start, its ids from there on, doc_tokens) that wait for the next block

        def block(rows: list[tuple], last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, kept
            found, later = _pieces(np.array([len(ids) // 4 for _, _, ids, _ in rows], int), window, last)
            kept = [(rows[d][0], rows[d][1] + start, rows[d][2][4 * start :], rows[d][3]) for d, start in later]
            for at in range(0, len(found), 4000):
                some = found[at : at + 4000]
                d, start, length, number, offset, size = (np.array(x, "int64") for x in zip(*some))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([rows[i][0] for i in d], pa.int64()),
                        pa.array(start + [rows[i][1] for i in d]),
                        pa.array(length),
                        pa.array([rows[i][3] for i in d], pa.int64()),
                        pa.array(number + sequence),
                        pa.array(offset),
                        pa.array(size),
                        pa.array([rows[i][2][4 * s : 4 * (s + n)] for i, s, n in zip(d, start, length)], pa.binary()),
                    ],
                    names=[x.split()[0] for x in PIECES.split(", ")],
                )
            sequence += max((x[3] for x in found), default=-1) + 1

        for batch in batches:
            rows = kept
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = enc.encode(text) + end
                rows.append((doc_id, 0, ids, len(ids) // 4))
            yield from block(rows, False)
        if kept:
            yield from block(kept, True)
        enc.cache.clear()  # the worker outlives this task and may go on with other work

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packed_corpus(spark: SparkSession, root: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Pack the whole corpus and return each piece's place and the CRC-32 of its ids."""
    docs = tables.read(spark, root, "documents", "doc_id", "text")
    return pack(docs, tokenizer_file("word_bpe_49k.json", vocabulary_folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length"
    )
