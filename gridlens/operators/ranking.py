"""Top-k rankings of aggregated periods.

Rankings run on aggregates (months or hours per country), never on raw rows.
A global top-k is a sort plus limit, which Spark plans as a per-partition
top-k merged on one task (``TakeOrderedAndProject``).  A per-group top-k is a
``row_number`` filter, which Spark plans with ``WindowGroupLimit`` so each
partition keeps only k candidates per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens import schema as S

DIRECTIONS = ("highest", "lowest")


def _order(metric: str, direction: str) -> Column:
    if direction == "highest":
        return F.col(metric).desc()
    if direction == "lowest":
        return F.col(metric).asc()
    raise ValueError(f"direction must be one of {DIRECTIONS}, got {direction!r}")


def top_k(
    df: DataFrame,
    metric: str,
    k: int = 5,
    direction: str = "highest",
    ties: tuple[str, ...] = (S.YEAR, S.MONTH),
    required: tuple[str, ...] = (S.YEAR, S.MONTH),
) -> DataFrame:
    """The k rows with the highest (or lowest) metric, with a 1-based rank.

    Rows with a NULL or NaN metric or a NULL tie-breaker are left out; equal metrics go
    to the smaller tie-breakers, in order.
    """
    cond = F.col(metric).isNotNull() & ~F.isnan(metric)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    order = [_order(metric, direction)] + [F.col(c).asc() for c in ties]
    best = df.where(cond).orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", *df.columns
    )


def rank_within(
    df: DataFrame,
    partition: tuple[str, ...],
    metric: str,
    k: int,
    direction: str,
    ties: tuple[str, ...],
) -> DataFrame:
    """Per group of `partition`, the k rows with the highest (or lowest) metric, ranked from 1."""
    w = Window.partitionBy(*partition).orderBy(_order(metric, direction), *[F.col(c).asc() for c in ties])
    return df.where(F.col(metric).isNotNull() & ~F.isnan(metric)).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= k
    )


def extremes(
    monthly: DataFrame,
    k: int = 5,
    metrics: tuple[str, ...] = (S.AVG_CARBON, S.AVG_CFE),
    by: tuple[str, ...] = (),
) -> DataFrame:
    """All highest and lowest rankings of every metric in one table.

    The aggregate is read once: each month is fanned out to one row per
    (metric, direction), and a single windowed rank selects the top k of each
    combination (per group of `by`).  Every row carries all metrics of its month.
    """
    base = monthly.where(F.col(S.YEAR).isNotNull() & F.col(S.MONTH).isNotNull())
    for c in by:
        base = base.where(F.col(c).isNotNull())
    combos = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(d).alias("direction"),
                     (F.col(m) if d == "lowest" else -F.col(m)).alias("_key"))
            for m in metrics
            for d in DIRECTIONS
        ]
    )
    fanned = base.select("*", F.inline(combos))
    ranked = rank_within(fanned, by + ("metric", "direction"), "_key", k, "lowest", (S.YEAR, S.MONTH))
    return ranked.select(*by, "metric", "direction", F.col("rank").cast("int"), S.YEAR, S.MONTH, *metrics)


def peak_per_group(
    df: DataFrame, partition: tuple[str, ...], metric: str, ties: tuple[str, ...]
) -> DataFrame:
    """The one row of each group with the highest metric, the smaller tie-breakers on equal values."""
    ranked = rank_within(df, partition, metric, 1, "highest", ties)
    return ranked.drop("rank")


def cleanest_windows(hourly: DataFrame, hours: int = 4) -> DataFrame:
    """Per country and UTC day, the start of the `hours` consecutive hours of lowest mean.

    `hourly` holds one row per (country, ts) with ``avg_carbon_intensity``.
    Windows lie within one day and need every hour present; equal means go to
    the earlier start.  Each window partition is one country-day, at most 24
    rows, whatever the data volume.
    """
    day = hourly.withColumn("date", F.to_date(S.TS)).withColumn("_hour", F.hour(S.TS))
    frame = Window.partitionBy(S.COUNTRY, "date").orderBy("_hour").rangeBetween(0, hours - 1)
    windows = day.select(
        S.COUNTRY,
        "date",
        F.col(S.TS).alias("window_start"),
        F.count(F.lit(1)).over(frame).alias("_hours"),
        F.avg(S.AVG_CARBON).over(frame).alias(S.AVG_CARBON),
    ).where(F.col("_hours") == hours)
    best = rank_within(windows, (S.COUNTRY, "date"), S.AVG_CARBON, 1, "lowest", ("window_start",))
    return best.select(S.COUNTRY, "date", "window_start", S.AVG_CARBON)
