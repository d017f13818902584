"""Chart series: (time, value) points made from yearly and monthly results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import month_start, year_start


def yearly_series(yearly: DataFrame, measure: str, countries: tuple[str, ...] | None = None) -> DataFrame:
    """(country, timestamp, measure) points of yearly results; NULL years are left out."""
    rows = yearly.where(F.col(S.YEAR).isNotNull())
    if countries is not None:
        rows = rows.where(F.col(S.COUNTRY).isin(list(countries)))
    return rows.select(S.COUNTRY, year_start(S.YEAR).alias("timestamp"), measure)


def monthly_series(monthly: DataFrame, measure: str) -> DataFrame:
    """(timestamp, measure) points of monthly results; NULL months are left out."""
    rows = monthly.where(F.col(S.YEAR).isNotNull() & F.col(S.MONTH).isNotNull())
    return rows.select(month_start(S.YEAR, S.MONTH).alias("timestamp"), measure)


def within(series: DataFrame, start: str | None, end: str | None, column: str = "timestamp") -> DataFrame:
    """Points with start <= time <= end, both ends included; None leaves a side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("timestamp_ntz"))
    return series.where(cond)


def side_by_side(points: DataFrame, measure: str, countries: tuple[str, ...]) -> DataFrame:
    """One row per time with a column per country holding its value.

    The pivot values are given, so Spark needs no extra pass to find them;
    a time appears when at least one of the countries has a point there.
    """
    return (
        points.where(F.col(S.COUNTRY).isin(list(countries)))
        .groupBy("timestamp")
        .pivot(S.COUNTRY, list(countries))
        .agg(F.first(measure))
    )


def panel_points(panels: DataFrame, yearly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every dashboard panel's points, with its country filter and time viewport.

    Results are unpivoted to (collection, measure, country, year, month,
    value) and met with the panels by an equality join on (collection,
    measure); the country filter and viewport are then row predicates.
    """
    measures = (S.AVG_CARBON, S.AVG_CFE)

    def long(df: DataFrame, collection: str, country, month) -> DataFrame:
        return df.select(
            F.lit(collection).alias("collection"),
            country.alias("series_country"),
            F.col(S.YEAR).alias("series_year"),
            month.alias("series_month"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])),
        )

    points = long(yearly, "query_1", F.col(S.COUNTRY), F.lit(None).cast("int")).unionByName(
        long(monthly, "query_2", F.lit(None).cast("string"), F.col(S.MONTH))
    )
    joined = panels.join(points, ["collection", "measure"])
    ts = F.when(F.col("grain") == "year", year_start("series_year")).when(
        F.col("grain") == "month", month_start("series_year", "series_month")
    )
    out = joined.select(
        "panel_id",
        F.col("series_country").alias(S.COUNTRY),
        ts.alias("timestamp"),
        "value",
        F.col("country").alias("panel_country"),
        "time_from",
        "time_to",
        "collection",
    )
    keep = (
        F.col("timestamp").isNotNull()
        & (F.col("panel_country").isNull() | (F.col(S.COUNTRY) == F.col("panel_country")))
        & (F.col("time_from").isNull() | (F.col("timestamp") >= F.col("time_from")))
        & (F.col("time_to").isNull() | (F.col("timestamp") <= F.col("time_to")))
    )
    return out.where(keep).select("panel_id", S.COUNTRY, "timestamp", "value")
