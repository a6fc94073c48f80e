"""What several corpus operators need: where shared files go, and cutting lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as spark.checkpoint.dir names it.

    A session without that setting gets a new temporary folder, which suits one machine only.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        folder = "file://" + tempfile.mkdtemp(prefix="cairn-corpus-")
        spark.sparkContext.setCheckpointDir(folder)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of this run alone under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def kept(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared folder: later steps neither recompute them nor depend on an executor."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def salt(*columns: str, into: int = 64):
    """A number below `into` that spreads the rows of a frequent key."""
    return F.pmod(F.xxhash64(*columns), F.lit(into)).cast("int")


def as_table(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder as a table, so that Spark knows their size and picks joins by it."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
