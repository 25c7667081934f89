"""Gold return analysis kept current while returns arrive.

Every micro-batch is merged into a Silver table of returns by event id, and the
Gold table is recomputed for the dates that the merge touched: where a return
is new, and where a corrected one was before.  After each batch both tables are
what a full build over the deliveries read so far would give, whatever the
batches and the order of arrival, and today's returns are included.

A batch that was stopped midway is repeated by Spark with the same number.
The merge gives the same rows again and remembers the dates it touched at the
first attempt, so that the refresh leaves no date behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import gold as G
from storepulse.operators import records as R
from storepulse.operators import silver as S
from storepulse.plans.merge import merge_silver, refresh_gold
from storepulse.sources.tables import read_table, write_table
from storepulse.streaming.bronze import envelope_stream


def update(spark: SparkSession, deliveries: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch of deliveries and refresh the Gold dates that it touched."""
    typed = S.typed_events(R.message_records(deliveries, distinct=False), S.RETURNS)
    touched = merge_silver(spark, f"{root}/silver", typed, S.RETURNS, f"{root}/staging/batch={batch_id}")
    refresh_gold(spark, f"{root}/silver", f"{root}/gold", touched, G.return_analysis,
                 silver_schema=S.stored_schema(S.RETURNS))


def run(spark: SparkSession, data_dir: str, root: str, files_per_trigger: int | None = 100) -> DataFrame:
    """Process the returns that wait in ``data_dir`` and return the Gold table.

    Tables and progress lie below ``root``; a later call with the same folder
    goes on where this one ended.
    """
    silver = spark.createDataFrame([], S.stored_schema(S.RETURNS))
    gold = G.with_gold_stamp(G.return_analysis(silver))
    for table, name in ((silver, "silver"), (gold, "gold")):
        write_table(table, f"{root}/{name}", "event_date", mode="append")  # makes the folder, adds nothing
    source = envelope_stream(spark, data_dir, files_per_trigger).filter(F.col("stream") == "returns")
    query = (
        source.writeStream.foreachBatch(lambda deliveries, batch_id: update(spark, deliveries, batch_id, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, f"{root}/gold", schema=gold.schema).select(*G.RETURN_ANALYSIS_COLUMNS)
