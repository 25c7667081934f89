"""Writing, reading and registering the lake's tables.

Tables are written by path, partitioned by date, in a format given by the
caller (Parquet by default; Delta where its connector is installed).  A
whole-table replace writes a new folder and only then reads it, so readers
never see a half-written table; date-level replaces use dynamic partition
overwrite, which rewrites only the partitions present in the data written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = "event_date",
    fmt: str = "parquet",
    mode: str = "overwrite",
    gather: bool = True,
    **options: str,
) -> int:
    """Write ``df`` to ``path`` and return the number of rows written (0 if unknown).

    The count is observed while writing, so it costs no second pass.
    Rows are gathered by the partition columns and the tasks rebalanced by
    size: a small date gets one file, and a large one as many tasks as it
    has advisory partition sizes.  Without ``gather`` they are written where
    they are, for rows that lie by the partition columns already.  ``options``
    go to Spark's writer.
    """
    obs = Observation("write")
    parts = [partition_by] if isinstance(partition_by, str) else (partition_by or [])
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if parts and gather:
        out = out.hint("rebalance", *parts)
    if fmt == "parquet":
        options = {"compression": "zstd"} | options
    writer = out.write.format(fmt).mode(mode).options(**options)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        # A plan the optimizer proved empty reports no observed metrics.
        return 0


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Load a table by path; with ``schema`` the partition column keeps its type."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def register_table(
    spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet", schema=None
) -> None:
    """Expose a written table to SQL by name; safe to repeat.

    A table without rows has no file to read a schema from, so callers that
    know the ``schema`` pass it.

    A Parquet table registered over a partitioned folder reads as empty until
    its partitions are recovered, so partitions are recovered on every call,
    which also makes dates written since the last call visible.
    """
    from storepulse.session import lake_root

    location = f"{lake_root(spark).rstrip('/')}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    qualified = f"`{database}`.`{name}`"
    existing = [r for r in spark.catalog.listTables(database) if r.name == name]
    if existing:
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").filter("col_name = 'Location'").collect()
        here = location[0]["data_type"] if location else None
        if here is None or here.rstrip("/").replace("file:", "") != path.rstrip("/").replace("file:", ""):
            spark.sql(f"DROP TABLE {qualified}")
            existing = []
    if not existing:
        schema = schema or spark.read.format(fmt).load(path).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "event_date")
        partitioned = any(f.name == "event_date" for f in schema.fields)
        if partitioned:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}, `event_date` date) USING {fmt} "
                f"PARTITIONED BY (`event_date`) LOCATION '{path}'"
            )
        else:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING {fmt} LOCATION '{path}'")
    if fmt == "parquet":
        try:
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        except Exception as exc:  # an unpartitioned table has nothing to recover
            if "not partitioned" not in str(exc).lower() and "NOT_A_PARTITIONED" not in str(exc):
                raise
    spark.catalog.refreshTable(f"{database}.{name}")
