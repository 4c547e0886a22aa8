"""From raw documents to packed training sequences, one written table after another.

Each stage takes the session, the documents that its predecessor kept and the folder of tables.
All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.llm import decontamination, packing, quality, repeats, similar, tables
from costflow.llm.tokens import tokenizer_file


#: Documents are long rows, so Spark hands them to Python in smaller batches than its default of 10000.
ROWS_A_BATCH = 2000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_A_BATCH)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts fail them, and repeated rows are judged alike."""
    _small_batches(spark)
    return quality.keep_good(docs, quality.fit(docs, tables.read(spark, root, "labels", "doc_id", "quality")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, each row counting as a document.

    Null texts and those without words are like no other, so all of them stay. Of repeated rows one stays.
    """
    _small_batches(spark)
    own = tables.with_own_names(docs)
    keyed = similar.with_keys(own)
    groups = similar.keyed_groups(keyed.select(F.col("key").alias("doc_id"), "text"))
    # Fewer documents go than stay, so this list is more often small enough to be sent to all tasks.
    copies = tables.stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")), "later-copies")
    return keyed.join(copies, "key", "left_anti").select(own.columns).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier document or place has. Null and empty texts stay as they are;
    of repeated rows the first keeps its text.
    """
    _small_batches(spark)
    return repeats.remove(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of benchmark items. Null and empty texts have none; repeated rows are cut alike."""
    _small_batches(spark)
    return decontamination.remove(docs, tables.read(spark, root, "benchmark", "item_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences. A null or empty text is the end mark
    alone; repeated rows are packed as documents of their own.
    """
    _small_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table documents; each result is written and read again before the next."""
    docs = tables.read(spark, root, "documents", "*")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
