"""How far reports depend on single feeds and zones, and what could stand in for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import month_of, year_of
from gridlens.operators.quality import country_spellings
from gridlens.operators.upsert import current_rows, latest_rows


def yearly_without_feed(grid: DataFrame) -> DataFrame:
    """Yearly means per country as they are, and as they would be without each feed.

    A feed is the part of the data source before the first ' | '.  Without it, an
    hour that it restated has the best row of another feed, and an hour that only it
    reported is gone.  So each hour needs its best row and the best one of any other feed.
    Both are summed by the feed of the best row; what a report loses and gains
    without a feed follows from these few sums.  The readings are grouped once, however many feeds there are.
    """
    feed = F.substring_index(S.DATA_SOURCE_COL, " | ", 1).alias("feed")
    best = latest_rows(current_rows(grid, feed), "feed")
    # An hour has at most one row per feed here.
    row = F.struct("ingested_at", S.CARBON, S.CFE, "data_estimated", S.COUNTRY, "feed")
    hours = best.groupBy("zone_id", S.TS).agg(F.sort_array(F.collect_list(row), asc=False).alias("rows"))
    two = hours.select(S.TS, F.col("rows")[0]["feed"].alias("of"), F.posexplode(F.slice("rows", 1, 2)).alias("place", "row"))
    values = {f"{stat}_{m}": f(F.col(f"row.{m}")) for m in S.MEASURES for stat, f in (("sum", F.sum), ("count", F.count))}
    sums = two.groupBy("of", "place", F.col("row.country").alias("spelling"), year_of(S.TS).alias(S.YEAR)).agg(
        F.count("*").alias("readings"), *[v.alias(c) for c, v in values.items()]
    )
    names = country_spellings(grid).select("spelling", F.col("main_spelling").alias(S.COUNTRY))
    # A row for every feed: the list of all feeds is a single row.
    feeds = grid.where(F.col(S.TIME_COL).isNotNull()).agg(F.collect_set(feed).alias("feeds"))
    every = sums.join(names, "spelling", "left").join(F.broadcast(feeds)).withColumn("feed", F.explode("feeds"))
    now = F.col("place") == 0
    # The best row stays unless it is the feed's own; then the second one takes its place.
    then = (F.col("of") == F.col("feed")) != now

    def columns(kept, prefix: str) -> list:
        def total(c: str):
            return F.sum(F.when(kept, F.col(c)))

        means = [F.try_divide(total(f"sum_{m}"), total(f"count_{m}")).alias(f"{prefix}avg_{m}") for m in S.MEASURES]
        return [F.coalesce(total("readings"), F.lit(0)).alias(f"{prefix}readings"), *means]

    report = every.groupBy("feed", S.COUNTRY, S.YEAR).agg(*columns(now, ""), *columns(then, "without_"))
    return report.where("readings > 0 OR without_readings > 0")


def similar_zones(grid: DataFrame, top: int = 5, least_months: int = 12) -> DataFrame:
    """For each zone the `top` others whose monthly mean carbon intensity correlates best with its own.

    Two zones are compared over the months that both have, if those are `least_months` or more
    and neither zone's values are all equal.  Readings are reduced to one row per zone and month
    before zones meet, and each pair is compared once.
    """
    months = latest_rows(current_rows(grid)).groupBy("zone_id", year_of(S.TS).alias(S.YEAR), month_of(S.TS).alias(S.MONTH))
    means = months.agg(F.avg(S.CARBON).alias("value")).where(F.col("value").isNotNull()).checkpoint()
    a = means.select(S.YEAR, S.MONTH, F.col("zone_id").alias("a"), F.col("value").alias("x"))
    b = means.select(S.YEAR, S.MONTH, F.col("zone_id").alias("b"), F.col("value").alias("y"))
    pairs = a.join(b, [S.YEAR, S.MONTH]).where("a < b").groupBy("a", "b").agg(
        F.count("*").cast("int").alias("shared_months"),
        # Unlike F.corr, this gives NULL for equal values instead of failing.
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    pairs = pairs.where(F.col("varies") & (F.col("shared_months") >= least_months))
    sides = F.explode(F.array(*[F.struct(F.col(x).alias("zone_id"), F.col(y).alias("other")) for x, y in ("ab", "ba")]))
    both = pairs.select(sides.alias("s"), "correlation", "shared_months").select(
        "s.zone_id", F.col("s.other").alias("similar_zone_id"), "correlation", "shared_months"
    )
    rank = F.row_number().over(Window.partitionBy("zone_id").orderBy(F.desc("correlation"), "similar_zone_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= top).drop("rank")
