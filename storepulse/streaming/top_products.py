"""Best-selling products kept continuously, in state that does not grow with the number of products.

Rows are spread over a fixed number of shares by their event id, so that a
product that sells very often is counted by all tasks.  Each share keeps the
units of at most ``COUNTERS`` products (a Misra-Gries summary): when there are
more, all lose the units of the next largest, and the share remembers how many
units a product may have lost.  Adding that up again over the shares gives an
estimate that is never too low and at most units / COUNTERS too high.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storepulse.operators import silver as S
from storepulse.sources.tables import read_table, write_table
from storepulse.streaming.silver_stream import output_schema

COUNTERS = 1000
SHARES = 16
SUMMARY = "share int, product_id string, units bigint, lost bigint"


def add_units(counts: dict[str, int], lost: int, sold: dict[str, int], most: int = COUNTERS) -> tuple[dict[str, int], int]:
    """Add the units ``sold`` to a summary; return its new counts and what any product may have lost."""
    for product, units in sold.items():
        counts[product] = counts.get(product, 0) + units
    if len(counts) > most:
        cut = sorted(counts.values(), reverse=True)[most]
        counts = {product: units - cut for product, units in counts.items() if units > cut}
        lost += cut
    return counts, lost


def _summarise(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring the summary of one share up to date with a batch, and return it whole."""
    text, lost = state.get if state.exists else ("{}", 0)
    counts = json.loads(text)
    for frame in frames:
        sold = frame.groupby("product_id")["quantity"].sum()
        counts, lost = add_units(counts, lost, {product: int(units) for product, units in sold.items()})
    state.update((json.dumps(counts), lost))
    # The row without a product tells what was lost even if no product is left.
    rows = [(key[0], None, 0, lost)] + [(key[0], product, units, lost) for product, units in counts.items()]
    yield pd.DataFrame(rows, columns=["share", "product_id", "units", "lost"])


def run(spark: SparkSession, silver_root: str, root: str, files_per_trigger: int | None = None) -> None:
    """Count the units of all rows that a Silver sales stream has added to ``silver_root`` since the last run."""
    reader = spark.readStream.schema(output_schema(S.SALES))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    sold = reader.parquet(silver_root).filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    summaries = (
        sold.select(F.pmod(F.xxhash64("event_id"), F.lit(SHARES)).cast("int").alias("share"), "product_id", "quantity")
        .groupBy("share")
        .applyInPandasWithState(_summarise, SUMMARY, "counts string, lost long", "update", GroupStateTimeout.NoTimeout)
    )
    # A batch that is repeated after a stop replaces its own rows.
    keep = lambda batch, batch_id: write_table(batch, f"{root}/summaries/batch={batch_id}", None)
    summaries.writeStream.foreachBatch(keep).outputMode("update").option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest estimates after the last batch."""
    write_table(spark.createDataFrame([], SUMMARY + ", batch bigint"), f"{root}/summaries", "batch", mode="append")
    rows = read_table(spark, f"{root}/summaries", schema=SUMMARY + ", batch bigint")
    latest = rows.groupBy("share").agg(F.max("batch").alias("batch"))
    current = rows.join(latest, ["share", "batch"])
    lost = current.filter(F.col("product_id").isNull()).agg(F.sum("lost")).first()[0] or 0
    order = [F.desc("units_estimate"), F.asc("product_id")]
    top = (
        current.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"))
        .select("product_id", (F.col("units") + F.lit(lost)).cast("double").alias("units_estimate"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "product_id", "units_estimate")
