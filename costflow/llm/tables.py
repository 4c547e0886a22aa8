"""Where the corpus tables are read and where results between two steps are written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from costflow import tables
from costflow.session import checkpoint_root


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the table ``{root}/{name}.parquet``."""
    return tables.read(spark, root, name).select(*columns)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under the folder that all executors share.

    Only Spark's writers and readers open it, so any file system that they know will do.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    This cuts the lineage: what follows survives the loss of executors and repeats no earlier work.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id, text and n_chars renamed, so that none clashes with a column that a step adds."""
    return docs.toDF(*[c if c in ("doc_id", "text", "n_chars") else f"column {i}" for i, c in enumerate(docs.columns)])
