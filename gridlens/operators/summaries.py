"""Grouped statistics over normalised readings.

All aggregates here are algebraic (min, max, sum, count), so Spark combines
them map-side before the shuffle: however skewed a country is, only one
partial row per group and input partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens import schema as S

STATS = ("min", "max", "avg")


def exact_mean(c: Column, scale: int) -> Column:
    """Mean of values holding at most `scale` decimals, from an exact decimal sum.

    The sum is exact whatever order rows arrive in, so the mean is the same
    bit for bit on every run and engine; NULL when there are no values.
    """
    total = F.sum(c.cast(f"decimal({38 - scale}, {scale})")).cast("double")
    return F.try_divide(total, F.count(c))


def _stat(stat: str, measure: str, scale: int | None = None) -> Column:
    if stat == "avg" and scale is not None:
        return exact_mean(F.col(measure), scale).alias(f"avg_{measure}")
    fn = {"min": F.min, "max": F.max, "avg": F.avg, "sum": F.sum, "count": F.count}[stat]
    return fn(F.col(measure)).alias(f"{stat}_{measure}")


def summarize(
    readings: DataFrame,
    keys: list[str] | tuple[str, ...],
    measures: tuple[str, ...] = S.MEASURES,
    stats: tuple[str, ...] = STATS,
    row_count: str | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Per group: each statistic of each measure over its non-NULL values.

    Output columns are ``<stat>_<measure>`` in measure-major order; NULL keys
    form their own groups.  `row_count` adds the number of rows per group.
    With `scale`, means come from an exact decimal sum of values holding at
    most that many decimals (see `exact_mean`); by default they are plain
    double means.
    """
    aggs = [F.count(F.lit(1)).alias(row_count)] if row_count else []
    aggs += [_stat(stat, m, scale) for m in measures for stat in stats]
    return readings.groupBy(*keys).agg(*aggs)


def yearly_stats(
    readings: DataFrame, keys: tuple[str, ...] = (S.COUNTRY, S.YEAR), scale: int | None = None
) -> DataFrame:
    """Minimum, maximum and mean of both measures per country and year."""
    return summarize(readings, keys, scale=scale)


def sort_yearly(stats: DataFrame) -> DataFrame:
    """Order yearly statistics by country, then year, ascending, NULLs first."""
    return stats.orderBy(F.col(S.COUNTRY).asc_nulls_first(), F.col(S.YEAR).asc_nulls_first())


def monthly_means(readings: DataFrame, keys: tuple[str, ...] = (S.YEAR, S.MONTH)) -> DataFrame:
    """Mean of both measures per group (year and month by default)."""
    return readings.groupBy(*keys).agg(
        F.avg(S.CARBON).alias(S.AVG_CARBON), F.avg(S.CFE).alias(S.AVG_CFE)
    )


def focus_monthly_means(readings: DataFrame, focus: str = S.FOCUS_COUNTRY) -> DataFrame:
    """Monthly means of the readings whose country equals `focus` exactly."""
    return monthly_means(readings.where(F.col(S.COUNTRY) == F.lit(focus)))


# Mergeable state -----------------------------------------------------------------------------

STATE_STATS = ("min", "max", "sum", "count")


def to_state(readings: DataFrame, keys: list[str] | tuple[str, ...], measures: tuple[str, ...] = S.MEASURES) -> DataFrame:
    """Partial state per group: min, max, sum and count of each measure's non-NULL values.

    Each measure keeps its own count, so a NULL in one measure never changes
    the other's mean.
    """
    return summarize(readings, keys, measures, STATE_STATS)


def merge_state(states: DataFrame, keys: list[str] | tuple[str, ...], measures: tuple[str, ...] = S.MEASURES) -> DataFrame:
    """Merge partial states to coarser (or equal) keys: min of minima, sums of sums and counts."""
    aggs = []
    for m in measures:
        for stat in STATE_STATS:
            name = f"{stat}_{m}"
            if stat not in states.columns and name not in states.columns:
                continue
            merged = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}[stat](name)
            if stat == "count":
                merged = F.coalesce(merged, F.lit(0)).cast("bigint")
            aggs.append(merged.alias(name))
    return states.groupBy(*keys).agg(*aggs)


def finish_state(
    states: DataFrame,
    keys: list[str] | tuple[str, ...],
    measures: tuple[str, ...] = S.MEASURES,
    stats: tuple[str, ...] = STATS,
) -> DataFrame:
    """Turn merged states into statistics; a mean is sum over its own count, NULL when 0."""
    cols = [F.col(k) for k in keys]
    for m in measures:
        for stat in stats:
            if stat == "avg":
                expr = F.try_divide(F.col(f"sum_{m}"), F.col(f"count_{m}"))
            else:
                expr = F.col(f"{stat}_{m}")
            cols.append(expr.cast("double").alias(f"{stat}_{m}"))
    return states.select(*cols)


def monthly_state(readings: DataFrame) -> DataFrame:
    """Mergeable state per country, year and month."""
    return to_state(readings, (S.COUNTRY, S.YEAR, S.MONTH))


def yearly_stats_from_state(states: DataFrame) -> DataFrame:
    """Yearly statistics from monthly states: merge to (country, year), then finish."""
    keys = (S.COUNTRY, S.YEAR)
    return finish_state(merge_state(states, keys), keys)


def monthly_means_from_batches(readings: DataFrame, batch: Column) -> DataFrame:
    """Monthly means from per-batch sum and count states, merged and finished.

    `batch` labels the batch each row arrived in; the result does not depend
    on how rows fall into batches.
    """
    keys = (S.YEAR, S.MONTH)
    per_batch = summarize(readings.withColumn("_batch", batch), ("_batch",) + keys, S.MEASURES, ("sum", "count"))
    merged = merge_state(per_batch, keys)
    return finish_state(merged, keys, stats=("avg",))


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Row count and means per country and UTC hour of day, over readings with a time."""
    timed = readings.where(F.col(S.TS).isNotNull()).withColumn("hour", F.hour(S.TS))
    return timed.groupBy(S.COUNTRY, "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(S.CARBON).alias(S.AVG_CARBON),
        F.avg(S.CFE).alias(S.AVG_CFE),
    )


def yearly_change(readings: DataFrame) -> DataFrame:
    """Each country's yearly means beside those of the previous calendar year."""
    means = monthly_means(
        readings.where(F.col(S.COUNTRY).isNotNull() & F.col(S.YEAR).isNotNull()), (S.COUNTRY, S.YEAR)
    )
    years = Window.partitionBy(S.COUNTRY).orderBy(S.YEAR)
    follows = F.lag(S.YEAR).over(years) == F.col(S.YEAR) - 1
    return means.withColumns(
        {f"prev_{mean}": F.when(follows, F.lag(mean).over(years)) for mean in (S.AVG_CARBON, S.AVG_CFE)}
    ).select(
        S.COUNTRY,
        S.YEAR,
        S.AVG_CARBON,
        "prev_avg_carbon_intensity",
        (F.col(S.AVG_CARBON) - F.col("prev_avg_carbon_intensity")).alias("change_carbon_intensity"),
        S.AVG_CFE,
        "prev_avg_cfe",
        (F.col(S.AVG_CFE) - F.col("prev_avg_cfe")).alias("change_cfe"),
    )


def approx_quantiles(
    readings: DataFrame,
    keys: tuple[str, ...],
    measure: str,
    quantiles: tuple[float, ...] = (0.5, 0.95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of a measure per group, from mergeable sketches.

    Each quantile is a value of the group whose rank is within n / accuracy
    of the exact rank, so the error does not grow with the data.
    """
    q = F.percentile_approx(F.col(measure), list(quantiles), accuracy)
    out = readings.groupBy(*keys).agg(F.count(measure).alias("readings"), q.alias("_q"))
    names = [f"p{round(p * 100)}_{measure}" for p in quantiles]
    return out.select(
        *keys,
        "readings",
        *[F.when(F.col("readings") > 0, F.col("_q")[i]).alias(n) for i, n in enumerate(names)],
    )


def approx_distinct(readings: DataFrame, keys: tuple[str, ...], column: str, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct values per group, capped at the row count."""
    out = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(column, rsd).alias("_d")
    )
    return out.select(*keys, "rows", F.least(F.col("_d"), F.col("rows")).alias("distinct_hours"))
