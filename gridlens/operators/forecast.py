"""Hourly carbon-intensity forecasts per country from its seasonal and daily shape.

A country's forecast is its latest yearly mean, moved by the common trend of all
countries, times how far the month and the hour of day usually lie from the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import hour_of, month_of, strip_space, year_of

#: Readings at the plain mean that each month and hour starts from, so that few readings move it little.
PRIOR = 20


def _shape(relative: DataFrame, period: str) -> DataFrame:
    """(country, shape): each month's or hour's factor, as a map."""
    factor = (F.sum("relative") + PRIOR) / (F.sum("n") + PRIOR)
    each = relative.groupBy(S.COUNTRY, period).agg(factor.alias("factor"))
    return each.groupBy(S.COUNTRY).agg(F.map_from_entries(F.collect_list(F.struct(period, "factor"))).alias(f"by_{period}"))


def hourly_forecast(grid: DataFrame, year: int) -> DataFrame:
    """(country, ts, forecast) for every hour of `year`, from readings that landed before it.

    Countries are folded to lower case without surrounding white space.  Each
    that has a reading by then gets a forecast, which is finite and not negative.
    """
    value = F.col(S.CARBON_COL)
    usable = F.col(S.COUNTRY_COL).isNotNull() & F.col(S.TIME_COL).isNotNull() & value.isNotNull()
    landed = F.col(S.INGESTED_COL) < F.lit(f"{year}-01-01").cast("timestamp_ntz")
    finite = F.when(F.abs(value) < float("inf"), value)
    # One row per country, year, month and hour of day, whatever the number of readings.
    sums = grid.where(usable & landed).groupBy(
        F.lower(strip_space(S.COUNTRY_COL)).alias(S.COUNTRY),
        year_of(S.TIME_COL).alias(S.YEAR),
        month_of(S.TIME_COL).alias(S.MONTH),
        hour_of(S.TIME_COL).alias("hour"),
    ).agg(F.sum(finite).alias("total"), F.count(finite).alias("n")).checkpoint()

    levels = sums.groupBy(S.COUNTRY, S.YEAR).agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean"))

    def mean_of(y: int) -> Column:
        return F.max(F.when(F.col(S.YEAR) == y, F.col("mean")))

    both = levels.groupBy(S.COUNTRY).agg(mean_of(year - 1).alias("last"), mean_of(year - 2).alias("before")).dropna()
    ratio = F.coalesce(F.try_divide(F.sum("last"), F.sum("before")), F.lit(1.0))
    trend = both.agg(F.least(F.greatest(ratio, F.lit(0.5)), F.lit(2.0)).alias("trend"))

    relative = sums.join(levels, [S.COUNTRY, S.YEAR]).withColumn("relative", F.coalesce(F.try_divide("total", "mean"), "n"))
    known = F.col("mean").isNotNull()
    latest = levels.groupBy(S.COUNTRY).agg(
        F.coalesce(F.max_by("mean", F.when(known, F.col(S.YEAR))), F.lit(0.0)).alias("mean"),
        F.least(F.coalesce(F.max(F.when(known, F.col(S.YEAR))), F.lit(year)), F.lit(year)).alias("latest"),
    )
    # `trend` is a single row.
    countries = latest.join(_shape(relative, S.MONTH), S.COUNTRY).join(_shape(relative, "hour"), S.COUNTRY).join(F.broadcast(trend))
    start, end = (F.lit(f"{y}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    hours = countries.withColumn(S.TS, F.explode(F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))))

    def factor(by: str, period: Column) -> Column:
        return F.coalesce(F.try_element_at(by, period), F.lit(1.0))

    level = F.col("mean") * F.pow("trend", F.lit(year) - F.col("latest"))
    forecast = level * factor(f"by_{S.MONTH}", month_of(S.TS)) * factor("by_hour", hour_of(S.TS))
    return hours.select(S.COUNTRY, S.TS, F.greatest(forecast, F.lit(0.0)).alias("forecast"))
