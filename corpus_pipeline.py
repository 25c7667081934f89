"""From raw documents to training tokens: five stages, each written before the next reads it.

``STAGES`` lists name and function of each stage.  A function takes the
session, the documents that the stage before kept, and the folder of the raw
tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.bpe import decode, encode
from storepulse.llm.language import UNKNOWN, identify_language, learn_prototypes
from storepulse.llm.lines import drop_repeated_lines
from storepulse.llm.mixing import mix_sources
from storepulse.llm.near_duplicates import near_duplicates
from storepulse.llm.shared import read_table, settle
from storepulse.session import prepare


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language, and label those that had no label.

    Where no label teaches a language, every document with a letter stays, unlabelled.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, prototypes).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; a document can be left empty."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    dropped = settle(near_duplicates(docs).filter("NOT kept").select("doc_id").distinct(), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    mixed = mix_sources(docs)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and a digest of the text that they decode to."""
    return decode(encode(docs)).select("doc_id", "n_tokens", "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", language),
    ("repeated_lines", repeated_lines),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(prepare(spark), data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name)
    return docs
