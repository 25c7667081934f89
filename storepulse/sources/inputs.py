"""Readers for the raw input tables, with declared schemas.

Declaring the schema skips inference and lets Parquet prune columns and push
filters down; each reader takes the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per stream delivery: the broker envelope plus the UTF-8 body.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("partition_id", T.StringType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# One row per file of the older one-event-per-file landing area.
LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("store_format", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("time_zone", T.StringType()),
    ]
)

SCHEMAS = {
    "hub_messages": ENVELOPE_SCHEMA,
    "landed_files": LANDED_FILE_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "store_directory": STORE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def hub_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hub_messages")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_files")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product_catalog")


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "store_directory")
