"""Approximate nearest neighbours by inner product with a forest of sorted hash strings.

In each tree a vector has a string of bits, the sides of random planes on which it lies. Vectors with a
long common prefix are likely close. A tree is the array of all strings in sorted order, cut into blocks:
the vectors below any prefix stand side by side. A query starts at its longest prefixes and goes up in
all trees at the same time, one bit a step, until the vectors below its prefixes are enough. These are
then compared exactly.

How many are enough is measured, not set: for a bounded sample of queries the true neighbours among all
vectors are found, and the least number is taken that reaches the wanted recall. So clustered vectors
need few comparisons, and vectors without structure need many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import tables, vectors

TREES = 8
#: The longest strings. Their counts are the only thing kept of the whole forest: TREES * 2**16 numbers at most.
LONGEST = 16
#: About so many vectors stand below one of the longest strings, and at most about so many in a block.
CELL_ROWS, BLOCK_ROWS = 64, 8192
#: Queries whose true neighbours are found to measure recall, and the recall to reach on them.
SAMPLE, RECALL = 200, 0.95
#: Queries compared at once with a block.
SLICE = 512

FOUND = "array<struct<away:double,vec_id:long>>"


@dataclass
class Forest:
    """The planes of all trees, the number of vectors below each string, and how the trees are cut into blocks."""

    dims: int
    longest: float
    depth: int
    enough: int = 0
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self):
        self.planes = np.random.default_rng(11).standard_normal((self.dims + 1, TREES * self.depth))

    def strings(self, x: np.ndarray, query: bool) -> np.ndarray:
        """One string (as a number) for each row and tree.

        Stored vectors get one more component that makes all of them equally long, queries a zero. This
        changes no inner product, and now the nearest by angle is the nearest by inner product.
        """
        more = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(axis=1)))
        sides = (x @ self.planes[:-1] + more[:, None] * self.planes[-1] > 0).reshape(len(x), TREES, self.depth)
        return sides @ (1 << np.arange(self.depth)[::-1])

    def below(self, strings: np.ndarray) -> np.ndarray:
        """For each row, how many vectors stand below its prefixes of 0, 1, ... bits in all trees together."""
        out = np.zeros((len(strings), self.depth + 1), "int64")
        for x in range(self.depth + 1):
            sums = self.sizes.reshape(TREES, 1 << x, -1).sum(axis=2)
            out[:, x] = sums[np.arange(TREES), strings >> (self.depth - x)].sum(axis=1)
        return out

    def levels(self, below: np.ndarray, enough: int) -> np.ndarray:
        """The longest prefix of each row that has enough vectors below it, or none of its bits."""
        return np.maximum(0, (below >= enough).sum(axis=1) - 1)

    def cut(self) -> None:
        """Deal neighbouring strings to leaves of about BLOCK_ROWS vectors, and a larger leaf to several blocks."""
        before = self.sizes.cumsum(axis=1) - self.sizes
        self.leaf = before // BLOCK_ROWS
        self.leaf += (np.arange(TREES) * (self.leaf.max() + 1))[:, None]
        rows = np.bincount(self.leaf.ravel(), self.sizes.ravel())
        self.parts = np.maximum(1, -(-rows.astype("int64") // BLOCK_ROWS))
        self.first = self.parts.cumsum() - self.parts


def _sizes(rows: DataFrame, forest: Forest) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(TREES << forest.depth, "int64")
        for batch in batches:
            strings = forest.strings(vectors.matrix(batch.column("embedding"), forest.dims), False)
            n += np.bincount((strings + (np.arange(TREES) << forest.depth)).ravel(), minlength=len(n))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["at", "n"])

    sums = rows.select("embedding").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(TREES << forest.depth, "int64")
    out[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return out.reshape(TREES, -1)


def _nearest(x: np.ndarray, ids: np.ndarray, y: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of x, row of y, inner product) of the ``k`` nearest y of each x, nearest first; a row is no neighbour of its own id."""
    scores = x @ y.T
    scores[ids[:, None] == others] = -np.inf
    # Products of matrices round differently from place to place, so equal vectors are told by a sum in fixed order.
    q, r = vectors.best(scores, k, slack=1e-9 * (1 + np.abs(scores[np.isfinite(scores)]).max(initial=0)))
    exact = (x[q] * y[r]).sum(axis=1)
    order = np.lexsort((others[r], -exact, q))
    order = order[vectors.first_of_each(q[order], k)]
    return q[order], r[order], exact[order]


def _lists(ids: np.ndarray, q: np.ndarray, exact: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    """One row for each query with its neighbours as a list."""
    found = pa.StructArray.from_arrays([pa.array(0.0 - exact), pa.array(others)], names=["away", "vec_id"])
    ends = np.searchsorted(q, np.arange(len(ids) + 1)).astype("int32")
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(ends, found)], names=["query_id", "found"])


def _merged(found: DataFrame, k: int, *keys: str) -> DataFrame:
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k)
    return found.groupBy("query_id", *keys).agg(best.alias("found"))


def _enough(rows: DataFrame, queries: Column, forest: Forest, k: int) -> int:
    """The least number of vectors to look at for the wanted recall on a sample of queries."""
    sample = rows.where(queries).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    if not sample.num_rows or not forest.depth:
        return 0
    ids = sample["vec_id"].to_numpy()
    x = vectors.matrix(sample["embedding"].combine_chunks(), forest.dims)
    places = np.arange(len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, others = vectors.matrix(batch.column("embedding"), forest.dims), batch.column("vec_id").to_numpy()
            q, r, exact = _nearest(x, ids, y, others, k)
            common = np.zeros(len(q), "int64")
            strings = forest.strings(x, True)[q] ^ forest.strings(y, False)[r]
            for bits in range(1, forest.depth + 1):
                common[(strings >> (forest.depth - bits) == 0).any(axis=1)] = bits
            # The length of the common prefix takes the place of the id, which the sample does not need.
            yield _lists(places, q, exact, common)

    # Equal pairs of distance and length may stand for several neighbours; one of each is enough to measure by.
    truth = _merged(_merged(rows.select("vec_id", "embedding").mapInArrow(run, f"query_id long, found {FOUND}")
                            .withColumn("part", F.spark_partition_id() % 64), k, "part"), k)
    lengths = [(r.query_id, f.vec_id) for r in truth.collect() for f in r.found]
    if not lengths:
        return 0
    q, common = np.array(lengths).T
    below = forest.below(forest.strings(x, True))
    for enough in np.unique(below):
        if (common >= forest.levels(below, enough)[q]).mean() >= RECALL:
            return int(enough)
    return int(below.max()) + 1


def _entries(rows: DataFrame, forest: Forest) -> DataFrame:
    """Each vector once a tree in its block, and each query in all blocks below its prefixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = np.arange(TREES)
        for batch in batches:
            x, ids = vectors.matrix(batch.column("embedding"), forest.dims), batch.column("vec_id").to_numpy()
            strings = forest.strings(x, False)
            leaf = forest.leaf[trees, strings]
            block = forest.first[leaf] + ids[:, None] % forest.parts[leaf]
            yield entry(batch, np.repeat(np.arange(len(ids)), TREES), block.ravel(), False, strings.ravel(), strings.ravel())
            asked = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False))
            strings = forest.strings(x[asked], True)
            up = forest.depth - forest.levels(forest.below(strings), forest.enough)[:, None]
            lo = strings >> up << up
            hi = lo + (1 << up) - 1
            a, b = forest.leaf[trees, lo], forest.leaf[trees, hi]
            first, n = forest.first[a].ravel(), (forest.first[b] + forest.parts[b] - forest.first[a]).ravel()
            block = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + np.repeat(first, n)
            yield entry(batch, np.repeat(np.repeat(asked, TREES), n), block, True, np.repeat(lo.ravel(), n), np.repeat(hi.ravel(), n))

    def entry(batch: pa.RecordBatch, at: np.ndarray, block: np.ndarray, query: bool, lo: np.ndarray, hi: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(block, pa.int64()), pa.array(np.full(len(at), query)), pa.array(lo, pa.int64()), pa.array(hi, pa.int64())]
        taken = [batch.column(c).take(pa.array(at)) for c in ("vec_id", "embedding")]
        return pa.RecordBatch.from_arrays(columns + taken, names=["block", "query", "lo", "hi", "vec_id", "embedding"])

    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(run, f"block long, query boolean, lo long, hi long, vec_id long, embedding {kind}")


def nearest(rows: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest vectors found for each query.

    ``rows`` has vec_id and embedding; ``queries`` tells which rows are queries, and a query is not its
    own neighbour. Nearness is the inner product in double precision, ties go to the smaller vec_id.
    Rows without an id and vectors that are null, zero or have a null or non-finite component take no
    part; shorter vectors are filled up with zeros. Equal rows count once; an id with different vectors
    may be found once for each. Other columns are ignored. No rows give no result.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda n, x: n + x.cast("double") * x))
    rows = rows.where(vectors.usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = tables.stored(rows.distinct(), "vectors")
    n, dims, longest = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(norm)).first()
    forest = Forest(dims or 1, longest or 1.0, min(LONGEST, max(0, n // CELL_ROWS).bit_length()))
    forest.sizes = _sizes(rows, forest)
    forest.enough = _enough(rows, F.col("asked"), forest, k)
    forest.cut()
    dims = forest.dims

    def match(held: pa.RecordBatch, asking: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        strings, others = held.column("lo").to_numpy(), held.column("vec_id").to_numpy()
        y = vectors.matrix(held.column("embedding"), dims)
        lo, hi, ids = (asking.column(c).to_numpy() for c in ("lo", "hi", "vec_id"))
        x = vectors.matrix(asking.column("embedding"), dims)
        for a, b in vectors.runs(lo, hi):
            some = slice(np.searchsorted(strings, lo[a]), np.searchsorted(strings, hi[a], side="right"))
            for at in range(a, b if some.stop > some.start else a, SLICE):
                q = slice(at, min(at + SLICE, b))
                i, r, exact = _nearest(x[q], ids[q], y[some], others[some], k)
                yield _lists(ids[q], i, exact, others[some][r])

    found = vectors.past_blocks(_entries(rows, forest), ["lo", "hi"], match, f"query_id long, found {FOUND}")
    # Two steps, so that no task gathers what all blocks have found for a query.
    parts = _merged(found.withColumn("part", F.spark_partition_id() % 64), k, "part")
    ranked = _merged(parts, k).select("query_id", F.posexplode("found").alias("at", "f"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", (0.0 - F.col("f.away")).alias("score"))


def corpus_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(tables.read(spark, root, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
