"""Summaries and rankings on hand-made readings with edge cases, and their laws."""

from __future__ import annotations

import random

import pytest

from gridlens.operators import ranking as R
from gridlens.operators import summaries as A
from gridlens.operators.normalize import normalize_text
from pyspark.sql import functions as F
from tests.conftest import assert_same_table

# Nine readings made up for the test, as delivered text.
EDGE_ROWS = [
    ("2021-01-01 00:00:00", "A", "100.0", "40.0"),
    ("2021-01-31 23:00:00", "A", "300.0", "60.0"),
    ("2021-02-01 00:00:00", "A", "200.0", "70.0"),
    ("2021-02-01 01:00:00", "A", None, "90.0"),
    ("2021-03-01 00:00:00", "A", "n/a", "10.0"),
    ("2021-12-31 23:00:00", "A", "50.0", "20.0"),
    ("2022-01-01 00:00:00", "A", "400.0", "30.0"),
    ("2024-02-29 12:00:00", "B", "0.25", "99.5"),
    ("junk", "B", "5.0", "95.0"),
]


@pytest.fixture()
def edge(spark):
    df = spark.createDataFrame(EDGE_ROWS, "datetime_utc STRING, country STRING, carbon_intensity_direct STRING, cfe_percentage STRING")
    return normalize_text(df)


def test_yearly_stats_edges(edge):
    got = {(r.country, r.year): r for r in A.yearly_stats(edge).collect()}
    a21 = got[("A", 2021)]
    assert (a21.min_carbon_intensity, a21.max_carbon_intensity, a21.avg_carbon_intensity) == (50.0, 300.0, 162.5)
    assert a21.avg_cfe == pytest.approx(48.333333333333336)
    assert got[("B", None)].avg_carbon_intensity == 5.0
    assert got[("B", 2024)].min_cfe == 99.5
    assert len(got) == 4


def test_merged_state_keeps_one_count_per_measure(edge):
    merged = {(r.country, r.year): r for r in A.yearly_stats_from_state(A.monthly_state(edge)).collect()}
    assert merged[("A", 2021)].avg_carbon_intensity == 162.5


def test_monthly_rankings_edges(edge):
    monthly = A.focus_monthly_means(edge, "A")
    top = [(r.year, r.month) for r in R.top_k(monthly, "avg_carbon_intensity", 5, "highest").orderBy("rank").collect()]
    low = [(r.year, r.month) for r in R.top_k(monthly, "avg_carbon_intensity", 5, "lowest").orderBy("rank").collect()]
    assert top == [(2022, 1), (2021, 1), (2021, 2), (2021, 12)]
    assert low == [(2021, 12), (2021, 1), (2021, 2), (2022, 1)]
    ex = R.extremes(monthly).where("metric = 'avg_carbon_intensity' AND direction = 'highest'").orderBy("rank")
    assert [(r.year, r.month) for r in ex.collect()] == top


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_state_merge_does_not_depend_on_split(spark, small, seed):
    from gridlens.plans.catalog import _readings

    readings = _readings(spark, small)
    direct = {(r.country, r.year, r.month): r for r in A.monthly_state(readings).collect()}
    rng = random.Random(seed)
    parts = rng.randint(2, 6)
    split = readings.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), *readings.columns), F.lit(parts)))
    states = A.to_state(split, ("_part", "country", "year", "month"))
    merged = A.merge_state(states, ("country", "year", "month")).collect()
    assert len(merged) == len(direct)
    for r in merged:
        d = direct[(r.country, r.year, r.month)]
        assert (r.count_carbon_intensity, r.count_cfe) == (d.count_carbon_intensity, d.count_cfe)
        assert (r.min_cfe, r.max_cfe) == (d.min_cfe, d.max_cfe)
        if d.sum_cfe is not None:
            assert r.sum_cfe == pytest.approx(d.sum_cfe, rel=1e-12)


def test_min_le_avg_le_max(spark, odd):
    from gridlens.plans.catalog import yearly_stats

    for r in yearly_stats(spark, odd).collect():
        if r.avg_carbon_intensity is not None:
            assert r.min_carbon_intensity <= r.avg_carbon_intensity * (1 + 1e-12)
            assert r.avg_carbon_intensity <= r.max_carbon_intensity * (1 + 1e-12)


def test_approx_quantiles_positions(spark, small):
    from gridlens.plans.catalog import _readings, approx_yearly_quantiles

    readings = _readings(spark, small)
    values = {}
    for r in readings.select("country", "year", "carbon_intensity").collect():
        if r.carbon_intensity is not None:
            values.setdefault((r.country, r.year), []).append(r.carbon_intensity)
    got = approx_yearly_quantiles(spark, small).collect()
    assert len(got) == readings.select("country", "year").distinct().count()
    for r in got:
        v = sorted(values.get((r.country, r.year), []))
        assert r.readings == len(v)
        if not v:
            assert r.p50_carbon_intensity is None
            continue
        n = len(v)
        for q, value in ((0.5, r.p50_carbon_intensity), (0.95, r.p95_carbon_intensity)):
            target = -(-q * n // 1)
            positions = [i + 1 for i, x in enumerate(v) if x == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_distinct_hours_bounds(spark, small):
    from gridlens.plans.catalog import approx_distinct_hours
    from gridlens.sources.files import read_table

    grid = read_table(spark, small, "grid_readings").where("Datetime__UTC_ IS NOT NULL")
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in grid.groupBy("Country", F.year("Datetime__UTC_")).agg(F.count("*"), F.count_distinct("Datetime__UTC_")).collect()
    }
    got = approx_distinct_hours(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[(r.country, r.year)]
        assert r.rows == rows
        assert r.distinct_hours <= rows
        assert abs(r.distinct_hours - distinct) <= 0.05 * distinct


# Monthly means of the focus country that appear in the published top-5 lists, rounded to two
# decimals: (year, month, avg_carbon_intensity, avg_cfe).
PUBLISHED_MONTHS = [
    (2021, 11, 346.73, 33.08), (2021, 12, 329.30, 37.87), (2022, 1, 326.95, 36.60),
    (2022, 2, 330.49, 38.98), (2022, 3, 347.36, 35.82), (2022, 10, 335.78, 39.17),
    (2022, 12, 360.52, 35.84), (2023, 5, 203.49, 59.88), (2024, 3, 192.85, 60.92),
    (2024, 4, 170.67, 66.25), (2024, 5, 158.24, 68.99), (2024, 6, 171.98, 65.49),
    (2024, 7, 200.60, 57.94),
]
# The published orders of the four top-5 lists.
PUBLISHED_ORDERS = {
    ("avg_carbon_intensity", "highest"): [(2022, 12), (2022, 3), (2021, 11), (2022, 10), (2022, 2)],
    ("avg_carbon_intensity", "lowest"): [(2024, 5), (2024, 4), (2024, 6), (2024, 3), (2024, 7)],
    ("avg_cfe", "highest"): [(2024, 5), (2024, 4), (2024, 6), (2024, 3), (2023, 5)],
    ("avg_cfe", "lowest"): [(2021, 11), (2022, 3), (2022, 12), (2022, 1), (2021, 12)],
}


def test_published_rankings_are_reproduced(spark):
    monthly = spark.createDataFrame(PUBLISHED_MONTHS, "year INT, month INT, avg_carbon_intensity DOUBLE, avg_cfe DOUBLE")
    both = R.extremes(monthly)
    for (metric, direction), expected in PUBLISHED_ORDERS.items():
        single = R.top_k(monthly, metric, 5, direction).orderBy("rank").collect()
        assert [(r.year, r.month) for r in single] == expected
        fanned = both.where((F.col("metric") == metric) & (F.col("direction") == direction)).orderBy("rank").collect()
        assert [(r.year, r.month) for r in fanned] == expected


def test_results_do_not_depend_on_partitioning(spark, odd):
    from gridlens.plans.catalog import _readings

    readings = _readings(spark, odd)
    base = A.yearly_stats(readings).toPandas()
    for parts in (1, 7, 31):
        assert_same_table(A.yearly_stats(readings.repartition(parts)).toPandas(), base)


def test_exact_means_agree_with_plain_means(spark, small):
    from gridlens.plans.catalog import _readings

    readings = _readings(spark, small)
    plain = {(r.country, r.year): r for r in A.yearly_stats(readings).collect()}
    exact = A.yearly_stats(readings, scale=2).collect()
    shuffled = {(r.country, r.year): r for r in A.yearly_stats(readings.repartition(13), scale=2).collect()}
    assert len(exact) == len(plain)
    for r in exact:
        p = plain[(r.country, r.year)]
        assert r == shuffled[(r.country, r.year)]
        if p.avg_cfe is None:
            assert r.avg_cfe is None
        else:
            assert r.avg_cfe == pytest.approx(p.avg_cfe, rel=1e-12)
