"""Demand forecast: smoothed weekly units, with the smoothing chosen by a backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Complete weeks before the cutoff that a forecast looks back on.
WEEKS = 12
#: Shares that the latest week can have in a forecast; each earlier week has that share of the rest.
SHARES = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0)


def smoothed(units: Column, share: float, skip: int = 0) -> Column:
    """Forecast from the weeks in ``units``, latest first, without the first ``skip``.

    Units sold in a week scatter like counts around their weighted mean.  Half
    of such counts lie below the mean plus a third, rounded down, which is
    therefore nearer to most weeks than the mean itself.
    """
    terms = F.transform(units, lambda u, week: F.when(week >= skip, F.pow(F.lit(1 - share), week - skip)).otherwise(0.0))
    weighted = F.zip_with(terms, units, lambda t, u: t * u)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda done, x: done + x)
    return F.greatest(F.floor(total(weighted) / total(terms) + 1 / 3), F.lit(0)).cast("double")


def weekly_units(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """``product_id`` and its ``units`` of each week up to ``cutoff``, latest first.

    Weeks before the first sale of all are left out; the one in which sales
    began counts only if it is complete or the only one.
    """
    age = F.date_diff(F.lit(cutoff), F.col("event_date"))
    past = sales.filter(F.col("product_id").isNotNull() & (age >= 0))
    days = (past.agg(F.max(age)).first()[0] or 0) + 1
    weeks = min(WEEKS, max(1, days // 7))
    week = F.floor(age / 7)
    sums = [F.coalesce(F.sum(F.when(week == n, F.col("quantity"))), F.lit(0)) for n in range(weeks)]
    return past.groupBy("product_id").agg(F.array(*sums).alias("units"))


def demand_forecast(sales: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Units of each product in the week up to ``cutoff``, and forecast for the week after it.

    By default the week after ``cutoff`` is the last complete one in ``sales``,
    so that the forecast can be checked.  The share of the latest week is the one
    that would have forecast that week best from those before it, over all
    products.  Sales after ``cutoff`` are never looked at.
    """
    if cutoff is None:
        last = sales.agg(F.max("event_date")).first()[0]
        cutoff = (last or dt.date(1970, 1, 9)) - dt.timedelta(days=8)
    weekly = weekly_units(sales, cutoff).checkpoint()
    share = 1.0
    if weekly.filter(F.size("units") > 1).limit(1).count():
        misses = [F.sum(F.abs(smoothed(F.col("units"), s, skip=1) - F.col("units")[0])) for s in SHARES]
        share = min(zip(weekly.agg(*misses).first(), SHARES))[1]
    return weekly.select(
        "product_id", F.col("units")[0].alias("last_week_units"), smoothed(F.col("units"), share).alias("forecast_units")
    )
