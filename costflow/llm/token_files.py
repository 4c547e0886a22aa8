"""Token ids of a corpus as ORC files, in document order.

ORC stores integer columns run-length encoded in stripes. Each stripe carries row
indexes and a Bloom filter on the document id, so a lookup of one document skips all
other stripes, and readers split a file at its stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costflow.llm import tables
from costflow.llm.tokens import encoder, tokenizer_file

#: Columns of the files: the document, the file's part number, ids in that part up to its end, its ids.
FILE_SCHEMA = "doc_id long, part int, part_end long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending order of doc_id.

    Each document's ids end with ``end_id``; a null or empty text has that id alone. Rows that
    share an id stay apart and follow each other by text; a null id comes first. Other columns
    of ``docs`` are ignored. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, before = encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [enc.encode(t) + end for t in rows.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.full(len(ids), part, "int32")),
                        pa.array(before + ends[1:], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                    ],
                    names=["doc_id", "part", "part_end", "ids"],
                )
                before += int(ends[-1])

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "lz4")  # the integer encoding leaves little that a slower codec could save
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of such files: doc_id, start (ids of all documents before it) and ids.

    Only one sum for each part is gathered, and that table has as many rows as there are files.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = files.groupBy("part").agg(F.max("part_end").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("part_end") - F.size("ids")).alias("start"), "ids"
    )


def checksums(ids: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return ids.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, root: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Write the whole corpus as token files, read them back and return each document's place and checksum."""
    path = tables.new_folder(spark, "token-files")
    write_token_files(
        tables.read(spark, root, "documents", "doc_id", "text"), path, tokenizer_file("byte_bpe_50k.json", vocabulary_folder)
    )
    return checksums(read_token_files(spark, path))
