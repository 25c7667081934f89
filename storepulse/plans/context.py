"""Run context shared by the batch jobs: inputs, run time and output folder."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.operators import records as R
from storepulse.operators import silver as S
from storepulse.session import prepare, run_folder
from storepulse.sources import inputs
from storepulse.sources.tables import read_table, write_table


class Lake:
    """Inputs of one data folder and the outputs of one run.

    ``root`` is where this run writes its Bronze, Silver and Gold tables; by
    default a fresh folder under the session's lake.  All tables written in
    one run carry the same processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        fmt: str = "parquet",
        run_ts: datetime | None = None,
    ):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self._root = root
        self.fmt = fmt
        self.run_time = run_ts or datetime.now(timezone.utc)
        self._silver_tables: dict[str, DataFrame] = {}

    @cached_property
    def root(self) -> str:
        return self._root or run_folder(self.spark, "run")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def run_ts(self) -> Column:
        return F.lit(self.run_time).cast("timestamp")

    def hub(self) -> DataFrame:
        return inputs.hub_messages(self.spark, self.data_dir)

    def files(self) -> DataFrame:
        return inputs.landed_files(self.spark, self.data_dir)

    def catalog(self) -> DataFrame:
        return inputs.product_catalog(self.spark, self.data_dir)

    def stores(self) -> DataFrame:
        return inputs.store_directory(self.spark, self.data_dir)

    def deliveries(self) -> DataFrame:
        """Distinct deliveries of the stream, parsed, as Bronze records."""
        return R.message_records(self.hub(), distinct=True)

    def records(self, streams=None, distinct: bool = True) -> DataFrame:
        """Bronze records of both sources (deliveries, each once if ``distinct``, and json files)."""
        return R.bronze_records(self.hub(), self.files(), streams=streams, distinct=distinct)

    def silver(self, kind: str, lineage: bool = False) -> DataFrame:
        """Silver rows of one kind computed from the raw inputs."""
        k = S.KINDS[kind]
        df = S.silver_from_sources(self.hub(), self.files(), k, self.run_ts)
        return df if lineage else df.select(*S.silver_columns(k))

    def silver_table(self, kind: str) -> DataFrame:
        """Silver of one kind written once under this run's root, read back.

        Jobs that scan Silver more than once read the written table, which
        cuts the lineage back to the raw JSON and lets date filters prune
        ``event_date`` partitions.
        """
        if kind not in self._silver_tables:
            df = self.silver(kind, lineage=True)
            path = self.path("silver", kind)
            write_table(df, path, "event_date", self.fmt)
            table = read_table(self.spark, path, self.fmt, schema=df.schema)
            self._silver_tables[kind] = table.select(*S.silver_columns(S.KINDS[kind]))
        return self._silver_tables[kind]

    def sales_dates(self):
        """(first, last) non-null sales event_date, from the Silver partitions."""
        row = self.silver_table("sales").agg(F.min("event_date"), F.max("event_date")).first()
        return row[0], row[1]

    def latest_sales_date(self):
        """Latest non-null sales event_date, without deduplicating.

        The survivor of an id always carries that id's latest event time, so
        the maximum over all sales records equals the maximum over Silver: a
        scan that reads only the two time fields of each payload, no shuffle.
        """
        if "sales" in self._silver_tables:
            return self.sales_dates()[1]
        times = F.from_json(F.col("raw"), "event_time string, event_timestamp string")
        records = R.bronze_records(self.hub(), self.files(), streams=["sales"], distinct=False)
        ts = P.parse_event_time(F.coalesce(times["event_time"], times["event_timestamp"]))
        return records.select(F.to_date(ts).alias("d")).agg(F.max("d")).first()[0]

    def as_of(self, as_of=None):
        return as_of if as_of is not None else self.latest_sales_date()
