"""Stock-out alerts: a store's product turning low or out of stock.

In batch, each pair's snapshots are ordered by time and compared with the
previous one.  On a stream, each pair keeps its last accepted snapshot as
state, so alerts continue across micro-batches and restarts, and a snapshot
older than the state is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALERT_STATES = ("LOW_STOCK", "OUT_OF_STOCK")
ALERT_COLUMNS = [
    "event_id",
    "store_id",
    "product_id",
    "event_timestamp",
    "stock_on_hand",
    "reorder_level",
    "inventory_status",
    "previous_status",
]


def stockout_alerts(risk: DataFrame) -> DataFrame:
    """Snapshots whose status turns low or out of stock, per store and product."""
    rows = risk.filter(F.col("event_timestamp").isNotNull())
    # One pair's snapshots: bounded by how often a store counts a product.
    w = Window.partitionBy("store_id", "product_id").orderBy("event_timestamp", "event_id")
    with_prev = rows.withColumn("previous_status", F.lag("inventory_status").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    alert = F.col("inventory_status").isin(*ALERT_STATES) & (
        (F.col("_n") == 1) | F.col("previous_status").isNull() | (F.col("previous_status") != F.col("inventory_status"))
    )
    return with_prev.filter(alert).select(*ALERT_COLUMNS)


# --- streaming ---------------------------------------------------------------

ALERT_SCHEMA = (
    "event_id string, store_id string, product_id string, event_timestamp timestamp, stock_on_hand int, "
    "reorder_level int, inventory_status string, previous_status string"
)
# Last accepted snapshot of a pair: its time, id and status.
PAIR_STATE_SCHEMA = "ts_us long, event_id string, status string"


def _pair_alerts(key, frames, state):
    """Alerts for one store and product from the snapshots of one micro-batch.

    Snapshots are taken in (time, id) order; one not newer than the last
    accepted snapshot is ignored.  The last accepted snapshot is the state.
    """
    import pandas as pd

    last = state.get if state.exists else None
    batch = pd.concat(list(frames), ignore_index=True)
    out = []
    if len(batch):
        ts = pd.to_datetime(batch["event_timestamp"], utc=True)
        batch = batch.assign(ts_us=(ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1))
        batch = batch.sort_values(["ts_us", "event_id"], kind="mergesort")
        for row in batch.itertuples(index=False):
            if last is not None and (row.ts_us, row.event_id) <= (last[0], last[1]):
                continue
            previous = last[2] if last is not None else None
            if row.inventory_status in ALERT_STATES and previous != row.inventory_status:
                out.append((row.event_id, row.store_id, row.product_id, row.event_timestamp, row.stock_on_hand,
                            row.reorder_level, row.inventory_status, previous))
            last = (int(row.ts_us), row.event_id, row.inventory_status)
        state.update(last)
    columns = ["event_id", "store_id", "product_id", "event_timestamp", "stock_on_hand", "reorder_level",
               "inventory_status", "previous_status"]
    yield pd.DataFrame(out, columns=columns).astype({"stock_on_hand": "Int32", "reorder_level": "Int32"})


def alert_stream(snapshots: DataFrame) -> DataFrame:
    """Alerts over a stream of classified snapshots, with per-pair state.

    The state of a pair is one small row, so memory grows with the number of
    store and product pairs, never with the number of snapshots.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    rows = snapshots.filter(F.col("event_timestamp").isNotNull()).select(
        "event_id", "store_id", "product_id", "event_timestamp", "stock_on_hand", "reorder_level", "inventory_status"
    )
    return rows.groupBy("store_id", "product_id").applyInPandasWithState(
        _pair_alerts, ALERT_SCHEMA, PAIR_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
