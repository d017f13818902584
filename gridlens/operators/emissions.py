"""Emissions of electricity use, from hourly loads and the carbon intensity of their grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import month_of, strip_space, year_of
from gridlens.operators.upsert import current_rows, latest_rows


def site_emissions(loads: DataFrame, grid: DataFrame) -> DataFrame:
    """Monthly use and emissions of each site in `loads` (site_id, country, ts, kwh).

    Each load meets the mean carbon intensity of its country in its hour.  An hour without one
    takes that of the nearest earlier hour, else of the nearest later one; `carried_kwh` is
    what was used in such hours.  `average_based_kg` uses the mean of the calendar year instead.
    Countries match regardless of case and surrounding white space.  Emissions are NULL where a country has no intensity.

    Neighbouring hours are looked up in a table of one row per country and hour, never among loads or readings,
    and loads are added up by site and hour before they meet it.
    """
    hour = F.date_trunc("HOUR", S.TS).cast("timestamp_ntz").alias("hour")
    place = F.lower(strip_space(S.COUNTRY)).alias("place")
    used = loads.groupBy("site_id", S.COUNTRY, place, hour).agg(F.sum("kwh").alias("kwh"))
    readings = latest_rows(current_rows(grid)).where(F.col(S.CARBON).isNotNull()).groupBy(place, hour).agg(
        F.sum(S.CARBON).alias("sum"), F.count("*").alias("n")
    )
    readings = readings.where("place is not null").checkpoint()
    yearly = readings.groupBy("place", year_of("hour").alias(S.YEAR)).agg((F.sum("sum") / F.sum("n")).alias("year_mean"))
    own = readings.select("place", "hour", (F.col("sum") / F.col("n")).alias("own"))
    asked = loads.select(place, hour).distinct()
    earlier = Window.partitionBy("place").orderBy("hour")
    later = Window.partitionBy("place").orderBy(F.desc("hour"))
    hours = own.join(asked, ["place", "hour"], "full").select(
        "place", "hour", "own",
        F.coalesce(F.last("own", ignorenulls=True).over(earlier), F.last("own", ignorenulls=True).over(later)).alias("intensity"),
    )
    matched = used.join(hours, ["place", "hour"], "left").withColumn(S.YEAR, year_of("hour")).join(yearly, ["place", S.YEAR], "left")
    return matched.groupBy("site_id", S.COUNTRY, S.YEAR, month_of("hour").alias(S.MONTH)).agg(
        F.sum("kwh").alias("kwh"),
        F.sum(F.when(F.col("own").isNull(), F.col("kwh")).otherwise(0.0)).alias("carried_kwh"),
        (F.sum(F.col("kwh") * F.col("intensity")) / 1000).alias("emissions_kg"),
        (F.sum(F.col("kwh") * F.col("year_mean")) / 1000).alias("average_based_kg"),
    )
