"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import run_folder

#: White space between words: the ASCII space and the controls from tab to carriage return.
SPACE = r"\x20\x09-\x0D"
BLANKS = " \t\n\x0b\f\r"
WORD = f"[^{SPACE}]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps neither repeat the work nor depend on executors that are
    gone, and Spark knows the size of the result before it plans a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session hands Python few rows at a time: whole texts can be long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df


def ascii_lower(column):
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(column, UPPER, UPPER.lower())
