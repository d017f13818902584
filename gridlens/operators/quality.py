"""Data quality reports over stored and delivered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import (
    hours_in_year,
    is_blank,
    is_decimal_text,
    micros_between,
    month_of,
    parse_utc_time,
    strip_space,
    year_of,
)
from gridlens.functions.calendar import HOUR_MICROS
from gridlens.operators.normalize import normalize_text

LATE_AFTER_MICROS = 7 * 24 * HOUR_MICROS


def reading_quality(grid: DataFrame) -> DataFrame:
    """Rows, missing values, estimated values and distinct zones per country and year."""
    keyed = grid.select(
        F.col(S.COUNTRY_COL).alias(S.COUNTRY),
        year_of(S.TIME_COL).alias(S.YEAR),
        S.TIME_COL, S.CARBON_COL, S.CFE_COL, S.ESTIMATED_COL, S.ZONE_ID_COL,
    )
    return keyed.groupBy(S.COUNTRY, S.YEAR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(S.TIME_COL).isNull()).alias("null_time"),
        F.count_if(F.col(S.CARBON_COL).isNull()).alias("null_carbon_intensity"),
        F.count_if(F.col(S.CFE_COL).isNull()).alias("null_cfe"),
        F.count_if(F.col(S.ESTIMATED_COL)).alias("estimated_rows"),
        F.count_distinct(S.ZONE_ID_COL).alias("zones"),
    )


def duplicate_readings(grid: DataFrame) -> DataFrame:
    """Per zone: rows, exact repeats (rows minus distinct rows) and restated hours.

    Copies of a row are first counted by a group-by on every column, which
    Spark combines map-side: however many copies a row has, each input task
    sends one row per distinct row into the shuffle.  The counts per
    hour and zone combine map-side too, so the readings without a time of
    a large zone never meet in one task.
    """
    cols = grid.columns
    distinct_rows = grid.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    landed = F.col(S.INGESTED_COL)
    per_hour = distinct_rows.groupBy(S.ZONE_ID_COL, S.TIME_COL).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        ((F.min(landed) < F.max(landed)) | (F.count(landed).between(1, F.count(F.lit(1)) - 1))).alias("_restated"),
    )
    return per_hour.groupBy(F.col(S.ZONE_ID_COL).alias("zone_id")).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col(S.TIME_COL).isNotNull() & F.col("_restated")).alias("restated_hours"),
    )


def hourly_coverage(grid: DataFrame) -> DataFrame:
    """Share of each year's hours for which a zone has at least one reading."""
    hours = grid.where(F.col(S.TIME_COL).isNotNull()).select(
        F.col(S.ZONE_ID_COL).alias("zone_id"), year_of(S.TIME_COL).alias(S.YEAR), S.TIME_COL
    )
    present = hours.groupBy("zone_id", S.YEAR).agg(F.count_distinct(S.TIME_COL).alias("hours_present"))
    return present.select(
        "zone_id",
        S.YEAR,
        "hours_present",
        hours_in_year(S.YEAR).alias("hours_in_year"),
        (F.col("hours_present") / hours_in_year(S.YEAR)).alias("coverage"),
    )


def country_spellings(grid: DataFrame) -> DataFrame:
    """Country spellings that fold together under trimming and lower-casing.

    Only the distinct spellings (a few hundred at most) reach the window that
    picks each folded name's main spelling.
    """
    counts = grid.where(F.col(S.COUNTRY_COL).isNotNull()).groupBy(
        F.col(S.COUNTRY_COL).alias("spelling")
    ).agg(F.count(F.lit(1)).alias("rows"))
    folded = counts.withColumn("folded", F.lower(strip_space("spelling")))
    w = Window.partitionBy("folded").orderBy(F.col("rows").desc(), F.col("spelling").asc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    main = folded.withColumn("main_spelling", F.first("spelling").over(whole))
    return main.select(
        "spelling", "folded", "rows", "main_spelling",
        (F.col("spelling") != F.col("main_spelling")).alias("is_variant"),
    )


def late_arrivals(grid: DataFrame) -> DataFrame:
    """Per country and month: rows, rows landing over a week after their hour, longest delay."""
    timed = grid.where(F.col(S.TIME_COL).isNotNull()).select(
        F.col(S.COUNTRY_COL).alias(S.COUNTRY),
        year_of(S.TIME_COL).alias(S.YEAR),
        month_of(S.TIME_COL).alias(S.MONTH),
        micros_between(S.TIME_COL, S.INGESTED_COL).alias("_delay"),
    )
    return timed.groupBy(S.COUNTRY, S.YEAR, S.MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > LATE_AFTER_MICROS).alias("late_rows"),
        (F.max("_delay") / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
    )


# Validation of delivered CSV text ------------------------------------------------------------

QUARANTINE_REASONS = ("bad_time", "missing_country", "bad_carbon_intensity", "bad_cfe")


def rejection_reason(
    time: str = "datetime_utc",
    country: str = "country",
    carbon: str = "carbon_intensity_direct",
    cfe: str = "cfe_percentage",
):
    """The first reason a CSV reading is bad, or NULL for a good one."""
    def bad_measure(c: str):
        return F.col(c).isNotNull() & ~F.coalesce(is_decimal_text(c), F.lit(False))

    return (
        F.when(parse_utc_time(time).isNull(), F.lit("bad_time"))
        .when(is_blank(country), F.lit("missing_country"))
        .when(bad_measure(carbon), F.lit("bad_carbon_intensity"))
        .when(bad_measure(cfe), F.lit("bad_cfe"))
    )


def split_valid(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows normalised, bad rows unchanged with a `reason`).

    Both come from one tagged projection, so every input row lands in
    exactly one of them.
    """
    tagged = delivered.withColumn("reason", rejection_reason())
    good = normalize_text(tagged.where(F.col("reason").isNull()))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def zone_gaps(grid: DataFrame) -> DataFrame:
    """Per zone, each stretch of missing hours between two of its readings.

    (zone, hour) pairs are de-duplicated first, combined map-side, so repeats
    and restatements never reach the window.  After that a zone holds at most
    one row per hour of the covered span, so each window partition stays
    bounded by the time span however much data a zone carries.
    """
    hours = (
        grid.where(F.col(S.TIME_COL).isNotNull())
        .select(F.col(S.ZONE_ID_COL).alias("zone_id"), F.col(S.TIME_COL).alias("ts"))
        .distinct()
    )
    prev = F.lag("ts").over(Window.partitionBy("zone_id").orderBy("ts"))
    steps = hours.withColumn("_prev", prev).withColumn("_gap", micros_between("_prev", "ts"))
    gaps = steps.where(F.col("_gap") > HOUR_MICROS)
    one_hour = F.expr("INTERVAL 1 HOUR")
    return gaps.select(
        "zone_id",
        (F.col("_prev") + one_hour).alias("gap_start"),
        (F.col("ts") - one_hour).alias("gap_end"),
        (F.floor(F.col("_gap") / F.lit(HOUR_MICROS)) - 1).cast("bigint").alias("missing_hours"),
    )


def restatement_changes(grid: DataFrame) -> DataFrame:
    """Per (zone, hour) landed at two or more distinct times: first and latest measures and the change.

    The first landing is the earliest Ingested_at (on equal times the smaller
    carbon intensity, then CFE, NULL lowest); the latest is the latest
    Ingested_at (on equal times the greater values).  One aggregation per
    (zone, hour), combined map-side.
    """
    rows = grid.where(F.col(S.TIME_COL).isNotNull())
    order = F.struct(F.col(S.INGESTED_COL).alias("at"), F.col(S.CARBON_COL).alias("ci"), F.col(S.CFE_COL).alias("cfe"))
    per_hour = rows.groupBy(F.col(S.ZONE_ID_COL).alias("zone_id"), F.col(S.TIME_COL).alias("ts")).agg(
        F.count_distinct(S.INGESTED_COL).alias("landings"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    restated = per_hour.where(F.col("landings") > 1)
    return restated.select(
        "zone_id",
        "ts",
        "landings",
        F.col("_first.at").alias("first_ingested_at"),
        F.col("_last.at").alias("last_ingested_at"),
        F.col("_first.ci").alias("first_carbon_intensity"),
        F.col("_last.ci").alias("last_carbon_intensity"),
        (F.col("_last.ci") - F.col("_first.ci")).alias("change_carbon_intensity"),
        F.col("_first.cfe").alias("first_cfe"),
        F.col("_last.cfe").alias("last_cfe"),
        (F.col("_last.cfe") - F.col("_first.cfe")).alias("change_cfe"),
    )


def estimated_share(grid: DataFrame) -> DataFrame:
    """Per country, year and estimation method: estimated rows and their share of all the
    country-year's rows.

    One aggregation per (country, year, estimated, method), combined map-side;
    the country-year totals come from a window over those few aggregated rows.
    """
    counts = grid.groupBy(
        F.col(S.COUNTRY_COL).alias(S.COUNTRY),
        year_of(S.TIME_COL).alias(S.YEAR),
        F.col(S.ESTIMATED_COL).alias("_estimated"),
        F.col(S.ESTIMATION_METHOD_COL).alias("method"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    totals = F.sum("_n").over(Window.partitionBy(S.COUNTRY, S.YEAR))
    with_totals = counts.withColumn("rows", totals.cast("bigint"))
    estimated = with_totals.where(F.col("_estimated"))
    return estimated.select(
        S.COUNTRY,
        S.YEAR,
        "method",
        F.col("_n").alias("estimated_rows"),
        "rows",
        (F.col("_n") / F.col("rows")).alias("share"),
    )


def zone_monthly_coverage(grid: DataFrame) -> DataFrame:
    """Per zone and calendar month: hours with a reading over the hours in the month."""
    hours = grid.where(F.col(S.TIME_COL).isNotNull()).select(
        F.col(S.ZONE_ID_COL).alias("zone_id"),
        year_of(S.TIME_COL).alias(S.YEAR),
        month_of(S.TIME_COL).alias(S.MONTH),
        S.TIME_COL,
    )
    present = hours.groupBy("zone_id", S.YEAR, S.MONTH).agg(F.count_distinct(S.TIME_COL).alias("hours_present"))
    in_month = (F.dayofmonth(F.last_day(F.make_date(S.YEAR, S.MONTH, F.lit(1)))) * 24).cast("int")
    return present.select(
        "zone_id",
        S.YEAR,
        S.MONTH,
        "hours_present",
        in_month.alias("hours_in_month"),
        (F.col("hours_present") / in_month).alias("coverage"),
    )
