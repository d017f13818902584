"""Reports on late, restated, repeated, missing and outlying readings.

All but the list of outliers start from the current readings: for each zone
and time the row that landed last.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import hour_of, month_of, year_of
from gridlens.operators.normalize import normalize_stored
from gridlens.operators.quality import country_spellings
from gridlens.operators.summaries import yearly_stats
from gridlens.operators.upsert import current_rows, latest_rows


def _left_join(rows: DataFrame, other: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left join on equal keys, where NULL equals NULL."""
    renamed = other.withColumnsRenamed({k: f"_{k}" for k in keys})
    return rows.join(renamed, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left").drop(*[f"_{k}" for k in keys])


def corrected_readings(grid: DataFrame) -> DataFrame:
    """Current readings, each country under the most frequent of its spellings."""
    names = country_spellings(grid).select(F.col("spelling").alias(S.COUNTRY), "main_spelling")
    return _left_join(latest_rows(current_rows(grid)), names, (S.COUNTRY,)).withColumn(S.COUNTRY, F.col("main_spelling")).drop("main_spelling")


def corrected_yearly(corrected: DataFrame, grid: DataFrame) -> DataFrame:
    """Yearly statistics of corrected readings beside the means of all stored rows."""
    stats = corrected.groupBy(S.COUNTRY, year_of(S.TS).alias(S.YEAR)).agg(
        F.count("*").alias("readings"),
        *[f(m).alias(f"{name}_{m}") for m in S.MEASURES for name, f in (("min", F.min), ("max", F.max), ("avg", F.avg))],
    )
    stored = yearly_stats(normalize_stored(grid)).select(
        S.COUNTRY, S.YEAR, *[F.col(c).alias(f"uncleaned_{c}") for c in (S.AVG_CARBON, S.AVG_CFE)]
    )
    return _left_join(stats, stored, (S.COUNTRY, S.YEAR))


def yearly_revisions(grid: DataFrame) -> DataFrame:
    """Each country's yearly means as they were known at the start of every month.

    A landed row is the known one of its zone and time from the month after its
    landing until the month in which a later one replaces it.  Rows are summed
    by those two months before the months between are filled in, so the readings
    are never repeated month by month.
    """
    landed = grid.where(F.col(S.INGESTED_COL).isNotNull())
    since = F.make_timestamp_ntz(year_of("ingested_at"), month_of("ingested_at"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    since = since + F.expr("INTERVAL 1 MONTH")
    last = current_rows(landed).agg(F.max(since).alias("last"))
    # Dealt by zone and time once, for both the latest row of a month and its successor.
    rows = current_rows(landed).withColumn("since", since).repartition("zone_id", S.TS)
    following = F.lead("since").over(Window.partitionBy("zone_id", S.TS).orderBy("since"))
    spans = latest_rows(rows, "since").withColumn("until", following)
    sums = spans.groupBy(S.COUNTRY, year_of(S.TS).alias(S.YEAR), "since", "until").agg(
        F.count("*").alias("readings"), *[f(m).alias(f"{n}_{m}") for m in S.MEASURES for n, f in (("sum", F.sum), ("count", F.count))]
    )
    # `last` is a single row.
    end = F.coalesce(F.col("until") - F.expr("INTERVAL 1 MONTH"), F.col("last"))
    months = sums.join(F.broadcast(last)).withColumn("as_of", F.explode(F.sequence("since", end, F.expr("INTERVAL 1 MONTH"))))
    means = [F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}")).alias(f"avg_{m}") for m in S.MEASURES]
    return months.groupBy("as_of", S.COUNTRY, S.YEAR).agg(F.sum("readings").alias("readings"), *means)


def complete_hours(grid: DataFrame) -> DataFrame:
    """Both measures for every hour between a zone's first and last reading, gaps filled on a straight line.

    Windows run over one row per zone and hour with a reading, so a zone's share is
    bounded by the calendar however many rows it has.  Each row finds its neighbours
    with a value there; the missing hours after it are then added from that row alone.
    """
    epoch = F.lit("1970-01-01")
    hour = F.datediff(F.to_date(S.TS), epoch) * 24 + hour_of(S.TS)
    known = latest_rows(current_rows(grid)).groupBy("zone_id", hour.alias("hour")).agg(*[F.avg(m).alias(m) for m in S.MEASURES])
    forward = Window.partitionBy("zone_id").orderBy("hour")
    later = Window.partitionBy("zone_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)

    def nearest(measure: str, window) -> Column:
        point = F.when(F.col(measure).isNotNull(), F.struct("hour", F.col(measure).alias("value")))
        return F.last(point, ignorenulls=True).over(window)

    until = F.coalesce(F.lead("hour").over(forward) - 1, F.col("hour"))
    spans = known.select("*", until.alias("until"), *[nearest(m, forward).alias(f"_before_{m}") for m in S.MEASURES])
    spans = spans.select("*", *[nearest(m, later).alias(f"_after_{m}") for m in S.MEASURES])
    every = spans.withColumn("at", F.explode(F.sequence("hour", "until")))
    columns = []
    for m in S.MEASURES:
        a, b = F.col(f"_before_{m}"), F.col(f"_after_{m}")
        value = F.when(F.col("at") == F.col("hour"), F.col(m))
        line = a["value"] + (b["value"] - a["value"]) * (F.col("at") - a["hour"]) / (b["hour"] - a["hour"])
        columns += [
            F.when(value.isNotNull(), value).when(a.isNotNull() & b.isNotNull(), line).alias(m),
            (value.isNull() & a.isNotNull() & b.isNotNull()).alias(f"{m}_filled"),
        ]
    start = epoch.cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("at"))
    return every.select("zone_id", start.alias(S.TS), *columns)


def suspect_readings(grid: DataFrame) -> DataFrame:
    """Rows over twice or under half the median carbon intensity of their zone's month.

    `sets_minimum` and `sets_maximum` say whether the value is the country's
    extreme of that year, as yearly statistics show it.
    """
    rows = current_rows(grid).where(F.col(S.CARBON).isNotNull()).select(
        "zone_id", S.TS, S.COUNTRY, "ingested_at", S.CARBON, year_of(S.TS).alias(S.YEAR), month_of(S.TS).alias(S.MONTH)
    )
    month = ("zone_id", S.YEAR, S.MONTH)
    medians = rows.groupBy(*month).agg(F.median(S.CARBON).alias("median_carbon_intensity"))
    far = (F.col(S.CARBON) > 2 * F.col("median_carbon_intensity")) | (F.col(S.CARBON) < F.col("median_carbon_intensity") / 2)
    extremes = rows.groupBy(S.COUNTRY, S.YEAR).agg(F.min(S.CARBON).alias("least"), F.max(S.CARBON).alias("most"))
    return _left_join(_left_join(rows, medians, month).where(far), extremes, (S.COUNTRY, S.YEAR)).select(
        "zone_id", S.TS, S.COUNTRY, "ingested_at", S.CARBON, "median_carbon_intensity",
        (F.col(S.CARBON) == F.col("least")).alias("sets_minimum"),
        (F.col(S.CARBON) == F.col("most")).alias("sets_maximum"),
    )
