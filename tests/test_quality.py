"""Validation of delivered CSV text: reasons, their order, and a split that keeps every row once."""

from __future__ import annotations

from gridlens.plans import jobs as J

# Delivered rows made up for the test: (time, country, zone, carbon text, cfe text, source).
ROWS = [
    ("2021-01-01 00:00:00", "Valmora", "Z-1", "100.0", "40.0", "feed"),          # good
    ("2021-01-01T01:00:00.000Z", " Valmora ", "Z-1", " 42.10 ", None, "feed"),   # good: NULL measure is allowed
    ("31/12/2099 25:00", None, "Z-1", "n/a", "-", "feed"),                       # bad_time comes first
    ("2021-02-30 00:00:00", "Valmora", "Z-1", "1", "1", "feed"),                 # bad_time: no such day
    ("2021-01-01 02:00:00", "   ", "Z-1", "n/a", "1", "feed"),                   # missing_country before measures
    ("2021-01-01 03:00:00", "Valmora", "Z-1", "42,10", "--", "feed"),           # bad_carbon_intensity before bad_cfe
    ("2021-01-01 04:00:00", "Valmora", "Z-1", "", "x", "feed"),                  # empty text is bad
    ("2021-01-01 05:00:00", "Valmora", "Z-1", "7", "null", "feed"),              # bad_cfe
    ("2021-01-01 05:00:00", "Valmora", "Z-1", "7", "null", "feed"),              # a repeat stays a repeat
]
EXPECTED = [None, None, "bad_time", "bad_time", "missing_country", "bad_carbon_intensity",
            "bad_carbon_intensity", "bad_cfe", "bad_cfe"]
SCHEMA = "datetime_utc STRING, country STRING, zone_id STRING, carbon_intensity_direct STRING, cfe_percentage STRING, data_source STRING"


def test_quarantine_reasons_and_split(spark, folder):
    delivered = spark.createDataFrame(ROWS, SCHEMA)
    J.quarantine(delivered, f"{folder}/good", f"{folder}/bad")
    bad = spark.read.parquet(f"{folder}/bad")
    good = spark.read.parquet(f"{folder}/good")
    expected_bad = sorted(r for r in EXPECTED if r)
    assert sorted(r.reason for r in bad.collect()) == expected_bad
    assert good.count() == EXPECTED.count(None)
    assert good.columns == ["ts", "country", "carbon_intensity", "cfe", "year", "month"]
    assert {r.carbon_intensity for r in good.collect()} == {100.0, 42.1}
