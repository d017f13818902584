"""Corrected reports, forecasts, and the files that reports publish."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.operators.corrections import complete_hours
from gridlens.operators.forecast import hourly_forecast
from gridlens.operators.normalize import normalize_stored
from gridlens.operators.summaries import focus_monthly_means, yearly_stats
from gridlens.plans import catalog_sql as Q
from gridlens.plans import jobs as J
from gridlens.sources import files as IO
from tests.conftest import assert_same_table, duck

RANKINGS = {"ca": Q.BOTTOM_CARBON_SQL, "cd": Q.TOP_CARBON_SQL, "cfea": Q.BOTTOM_CFE_SQL, "cfed": Q.TOP_CFE_SQL}


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory):
    """The report over stored readings, landed as one Parquet table and one Avro table."""
    root = str(tmp_path_factory.mktemp("report"))
    grid = IO.read_table(spark, f"{data_root}/sf0.001", "grid_readings")
    early = F.year(S.INGESTED_COL) < 2023
    IO.write_format(grid.where(early), f"{root}/early.avro", "avro")
    IO.write_format(grid.where(~early | early.isNull()), f"{root}/late.parquet", "parquet")
    return root, J.report_from_files(spark, [f"{root}/early.avro", f"{root}/late.parquet"], f"{root}/out").toPandas()


def test_every_published_file_holds_its_result(spark, small, published):
    root, result = published
    con = duck(small)
    yearly = IO.read_csv(spark, f"{root}/out/query_1", J.YEARLY_SCHEMA).toPandas()
    assert_same_table(yearly, con.execute(Q.YEARLY_STATS_SQL).df()[list(yearly.columns)])
    monthly = con.execute(Q.MONTHLY_MEANS_SQL).df()
    assert_same_table(IO.read_csv(spark, f"{root}/out/query_2", J.MONTHLY_SCHEMA).toPandas(), monthly)
    for name, sql in RANKINGS.items():
        ranked = result[result.result == name][["rank", "year", "month", S.AVG_CARBON, S.AVG_CFE]]
        assert list(ranked["rank"]) == [1, 2, 3, 4, 5]
        assert_same_table(ranked, con.execute(sql).df())
    documents = f"{root}/out/documents"
    assert_same_table(IO.read_documents(spark, "query_1", J.YEARLY_SCHEMA, documents).toPandas(), yearly)
    assert_same_table(IO.read_documents(spark, "query_2", J.MONTHLY_SCHEMA, documents).toPandas(), monthly)


def test_single_reports_write_their_collections(spark, small, folder):
    readings = normalize_stored(IO.read_table(spark, small, "grid_readings"))
    J.yearly_report(spark, readings, folder)
    J.monthly_report(spark, readings, folder)
    assert_same_table(
        IO.read_documents(spark, "query_1", J.YEARLY_SCHEMA, f"{folder}/documents").toPandas(),
        yearly_stats(readings).select(*J.YEARLY_SCHEMA.fieldNames()).toPandas(),
    )
    monthly = focus_monthly_means(readings).toPandas()
    assert_same_table(IO.read_csv(spark, f"{folder}/query_2", J.MONTHLY_SCHEMA).toPandas(), monthly)
    for name in RANKINGS:
        assert IO.read_csv(spark, f"{folder}/query_2_rankings/{name}").count() == 5


def test_other_extensions_are_refused(spark):
    with pytest.raises(ValueError, match="csv, avro, parquet"):
        J.load_landed(spark, ["readings.csv", "readings.orc"])


def test_forecast_beats_the_monthly_mean(spark, data_root):
    grid = IO.read_table(spark, f"{data_root}/sf0.01", "grid_readings")
    out = hourly_forecast(grid, 2024)
    assert out.where("forecast is null or isnan(forecast) or forecast < 0 or forecast = double('inf')").count() == 0
    assert {r["count"] for r in out.groupBy(S.COUNTRY).count().collect()} == {8784}
    con = duck(f"{data_root}/sf0.01")
    forecast = out.toPandas()
    con.register("forecast", forecast)
    ours, plain = con.execute("""
WITH u AS (SELECT lower(trim(replace(Country, chr(160), ' '))) AS country, Datetime__UTC_ AS ts, Ingested_at AS landed,
                  Carbon_intensity_gCO_eq_kWh__direct_ AS v
           FROM grid_readings WHERE Country IS NOT NULL AND Datetime__UTC_ IS NOT NULL AND v IS NOT NULL),
     k AS (SELECT * FROM u WHERE landed < TIMESTAMP '2024-01-01'),
     m AS (SELECT country, month(ts) AS month, avg(v) AS p FROM k WHERE year(ts) = 2023 GROUP BY ALL),
     a AS (SELECT country, avg(v) AS p FROM k GROUP BY ALL)
SELECT avg(abs(v - f.forecast)), avg(abs(v - coalesce(m.p, a.p)))
FROM u JOIN forecast f ON f.country = u.country AND f.ts = date_trunc('hour', u.ts)
JOIN a ON a.country = u.country LEFT JOIN m ON m.country = u.country AND m.month = month(u.ts)""").fetchone()
    assert ours <= 0.85 * plain


def test_forecast_of_odd_and_empty_tables(spark, odd):
    grid = IO.read_table(spark, odd, "grid_readings")
    assert hourly_forecast(grid, 2024).where("forecast is null or forecast < 0").count() == 0
    assert hourly_forecast(grid.limit(0), 2024).count() == 0


def test_complete_hours_of_some_zones(spark, odd):
    con = duck(odd)
    zones = [r[0] for r in con.execute("SELECT DISTINCT Zone_Id FROM grid_readings WHERE Zone_Id IS NOT NULL ORDER BY 1 LIMIT 2").fetchall()]
    names = ", ".join(f"'{z}'" for z in zones)
    con.execute(f"CREATE OR REPLACE VIEW grid_readings AS SELECT * FROM '{odd}/grid_readings.parquet' WHERE Zone_Id IN ({names})")
    grid = IO.read_table(spark, odd, "grid_readings").where(F.col("Zone_Id").isin(zones))
    assert_same_table(complete_hours(grid).toPandas(), con.execute(Q.COMPLETE_HOURLY_SERIES_SQL).df())
    assert complete_hours(grid.limit(0)).count() == 0


def test_complete_hours_sorts_each_zone_once_in_each_direction(spark, small):
    from gridlens.sources.files import read_table

    hours = complete_hours(read_table(spark, small, "grid_readings"))
    plan = hours._jdf.queryExecution().optimizedPlan().toString().splitlines()
    windows = [i for i, line in enumerate(plan) if " Window " in line]
    assert len(windows) == 2
    # The missing hours are added after both, so that no window holds them.
    assert next(i for i, line in enumerate(plan) if "Generate explode" in line) < min(windows)
