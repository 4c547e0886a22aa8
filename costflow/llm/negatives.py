"""Hard negatives for contrastive training: vectors of another label that are nearly as close as a positive.

Anchors are compared with all vectors in blocks. A block keeps only the few pairs of each anchor that can
matter: first its best positives, then, once these are known for the whole table, the best negatives under
each of them. The pairs are then sorted by anchor and falling score while they are shuffled. One pass over
the sorted pairs opens a window at each positive and hands out the negatives that follow to the open ones,
so it holds a few numbers of a single anchor at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costflow.llm import tables, vectors

#: Vectors in a block, on average, and anchors compared at once with a block.
BLOCK_ROWS, SLICE = 8192, 512
#: A vector's components count as whole numbers of this fraction, rounded down, so scores are exact.
PARTS = 256

PAIR = "anchor_id long, score long, negative boolean, vec_id long"


def _pairs(rows: DataFrame, anchors: DataFrame, blocks: int, dims: int, select) -> DataFrame:
    """The pairs that ``select`` keeps in each block of vectors.

    It gets scores (anchors by vectors), a mark where the labels are equal, and the anchors' ``limits``.
    Scores of an anchor with itself are missing. It yields row, column of pairs, and whether they are negatives.
    """
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("query"),
                         "vec_id", "label", "embedding", F.array().cast("array<long>").alias("limits"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                            F.lit(True).alias("query"), "vec_id", "label", "embedding", "limits")

    def match(held: pa.RecordBatch, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        whole = lambda batch: np.floor(PARTS * vectors.matrix(batch.column("embedding"), dims))
        y, others, labels = whole(held), held.column("vec_id").to_numpy(), held.column("label").to_numpy()
        for at in range(0, asked.num_rows, SLICE):
            some = asked.slice(at, SLICE)
            ids = some.column("vec_id").to_numpy()
            scores = whole(some) @ y.T
            scores[ids[:, None] == others] = -np.inf
            alike = some.column("label").to_numpy()[:, None] == labels
            for q, r, negative in select(scores, alike, some.column("limits")):
                columns = [ids[q], scores[q, r].astype("int64"), np.full(len(q), negative), others[r]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "score", "negative", "vec_id"])

    # Vectors stand in a block by id, so that of equal scores the first are those with the smallest ids.
    return vectors.past_blocks(stored.unionAll(asking), ["vec_id"], match, PAIR)


def _top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    q, r = vectors.best(scores, k)
    order = np.lexsort((r, -scores[q, r], q))
    order = order[vectors.first_of_each(q[order], k)]
    return q[order], r[order]


def _hand_out(negatives: int, percent: int):
    """Read pairs sorted by anchor and falling score, and yield the negatives of each positive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, open_windows = None, []
        for batch in batches:
            out: list[tuple] = []
            for pair in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "vec_id"))):
                if pair == last:
                    continue
                anchor, score, negative, vec = pair
                if last is None or anchor != last[0]:
                    open_windows = []
                last = pair
                if not negative:
                    open_windows.append([vec, score, 0])
                    continue
                for w in open_windows:
                    if percent * w[1] <= 100 * score:
                        w[2] += 1
                        out.append((anchor, w[0], w[2], vec, w[1], score))
                open_windows = [w for w in open_windows if w[2] < negatives and percent * w[1] <= 100 * score]
            yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, row)) for row in out], schema=FOUND)

    return run


FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                   ("positive_score", pa.int64()), ("negative_score", pa.int64())])


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best negatives close below the positive.

    ``rows`` has vec_id, label and embedding; ``anchors`` tells which rows are anchors. Scores are inner
    products of the components as whole numbers (1/256, rounded down), ties go to the smaller vec_id. An
    anchor's positives are its first other rows of the same label. A negative has another label and at
    least ``percent`` of the positive's score, but no more than it. A positive without any gives no row.

    Rows without an id or label, and vectors that are null or have a null or non-finite component, take
    no part; shorter vectors are filled up with zeros. Equal rows count once; an id with different labels
    or vectors counts once for each. Other columns are ignored. Scores are exact up to 2**53.
    """
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vectors.usable("embedding"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                       F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = tables.stored(rows.distinct(), "vectors")
    n, dims = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = max(1, -(-n // BLOCK_ROWS))
    asked = rows.where("asked")

    def alike_only(scores, alike, limits):
        yield *_top(np.where(alike, scores, -np.inf), positives), False

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = _pairs(rows, asked.withColumn("limits", F.array().cast("array<long>")), blocks, dims or 1, alike_only)
    kept = tables.stored(found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).drop("n"), "positives")

    def below_positives(scores, alike, limits):
        others = np.where(alike, -np.inf, scores)
        ends = limits.to_pylist()
        pairs = []
        for k in range(max(map(len, ends), default=0)):
            top = np.array([e[k] if k < len(e) else -np.inf for e in ends])[:, None]
            pairs.append(np.stack(_top(np.where((others <= top) & (100 * others >= percent * top), others, -np.inf), negatives)))
        if pairs:
            yield *np.unique(np.concatenate(pairs, axis=1), axis=1), True

    limits = kept.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("limits"))
    under = _pairs(rows, asked.join(limits, "vec_id"), blocks, dims or 1, below_positives)
    # At equal scores positives come first, so that their windows are open for the negatives.
    order = ["anchor_id", F.desc("score"), "negative", "vec_id"]
    pairs = kept.unionAll(under).repartition("anchor_id").sortWithinPartitions(*order)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return pairs.mapInArrow(_hand_out(negatives, percent), schema)


def corpus_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector. One row in seven gets a wrong label, as real labels have errors."""
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = tables.read(spark, root, "embeddings", "vec_id", "embedding", "label").withColumn("label", wrong)
    return mine(rows, F.col("vec_id") % 100 == 0)
