"""Vectors in Arrow batches, and blocks of them that a stream of queries passes.

Where many queries are compared with many vectors, the vectors are cut into blocks of bounded size.
Rows are dealt by block and sorted with a block's vectors first. A task then holds the vectors of one
block at a time, while any number of queries streams past.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    inf = float("inf")
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (x > -inf) & (x < inf)), F.lit(False))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """One row of doubles for each vector; shorter vectors are filled up with zeros."""
    values, lengths = column.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return values.reshape(-1, dims).astype("float64")
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = values
    return out


def runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, behind the last) of each run of rows that are equal in all columns."""
    turns = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    edges = [0, *(np.flatnonzero(turns) + 1).tolist(), len(columns[0])]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def best(scores: np.ndarray, k: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest finite scores, all that equal the last of them included."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        return np.nonzero((scores >= least - slack) & (scores > -np.inf))
    return np.nonzero(scores > -np.inf)


def first_of_each(group: np.ndarray, k: int) -> np.ndarray:
    """Marks the first ``k`` rows of each run of equal numbers."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[: len(group)]
    return np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group)))) < k


def past_blocks(rows: DataFrame, order: list[str], match: Callable, schema: str) -> DataFrame:
    """What ``match(vectors, queries)`` returns for the queries of each block.

    ``rows`` has ``block`` and ``query`` (false for a block's own vectors); rows are sorted by ``order``
    within both. ``match`` gets two record batches, all vectors of a block and some of its queries, and
    yields record batches. A block without vectors has no matches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, whole = None, [], None
        for batch in batches:
            block, query = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "query"))
            for a, b in runs(block, query):
                if block[a] != now:
                    now, held, whole = block[a], [], None
                if not query[a]:
                    held.append(batch.slice(a, b - a))
                elif held:
                    whole = whole or pa.Table.from_batches(held).combine_chunks().to_batches(max_chunksize=None)[0]
                    yield from match(whole, batch.slice(a, b - a))

    return rows.repartition("block").sortWithinPartitions("block", "query", *order).mapInArrow(run, schema)
