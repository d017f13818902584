"""Repair of quarantined readings, emissions of sites and reports without a feed, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlens import schema as S
from gridlens.operators import recovery
from gridlens.operators.emissions import site_emissions
from gridlens.operators.feeds import similar_zones, yearly_without_feed
from gridlens.plans.jobs import quarantine

DELIVERED = [
    ("2023-01-01 00:00:00", "Aland", "A", "1.5", "2", "x"),
    ("2023-01-01 01:00:00", None, "A", "3", None, "x"),  # takes the zone's usual country
    ("2023-01-01 02:00:00", "Aland", "A", "42,10", "n/a", "x"),
    ("2023-01-01 02:00:00", "Aland", "A", "42,10", "n/a", "x"),
    ("2023-01-01 03:00:00", "Aland", "A", "1,000,5", "-", "x"),  # no measure can be read
    ("unknown", "Aland", "A", "1", "2", "x"),
    ("2023-01-01 04:00:00", " ", "B", "1", "2", "x"),  # its zone never names a country
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_second_recovery_changes_nothing(spark, folder):
    delivered = spark.createDataFrame(DELIVERED, S.CSV_TEXT_SCHEMA)
    quarantine(delivered, f"{folder}/readings", f"{folder}/quarantine")
    assert recovery.read_recovered(spark, folder).count() == 0
    assert recovery.read_quarantine(spark, folder).count() == 6
    assert recovery.recover(spark, delivered, folder) == 3
    got = _rows(recovery.read_recovered(spark, folder).select("country", "carbon_intensity", "cfe", "reason"))
    assert got == [("Aland", 3.0, None, "missing_country")] + [("Aland", 42.1, None, "bad_carbon_intensity")] * 2
    left, readings = _rows(recovery.read_quarantine(spark, folder)), _rows(recovery.read_readings(spark, folder))
    assert {r[:6] for r in left} == set(DELIVERED[4:]) and len(readings) == 4
    assert recovery.recover(spark, delivered, folder) == 0
    assert (left, readings) == (_rows(recovery.read_quarantine(spark, folder)), _rows(recovery.read_readings(spark, folder)))


def test_a_stopped_recovery_is_not_seen(spark, folder, monkeypatch):
    delivered = spark.createDataFrame(DELIVERED, S.CSV_TEXT_SCHEMA)
    quarantine(delivered, f"{folder}/readings", f"{folder}/quarantine")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(recovery, "commit", stop)
        with pytest.raises(RuntimeError):
            recovery.recover(spark, delivered, folder)
    assert recovery.read_readings(spark, folder).count() == 1
    assert recovery.read_quarantine(spark, folder).count() == 6
    assert recovery.recover(spark, delivered, folder) == 3


def _grid(spark, rows):
    """Readings from (time, country, zone, carbon, feed, landing day)."""
    full = [(t, c, z, z, v, None, None, None, f, False, None, dt.datetime(2024, 1, day)) for t, c, z, v, f, day in rows]
    return spark.createDataFrame(full, S.GRID_SCHEMA)


def _hour(h, day=1, month=1):
    return dt.datetime(2023, month, day, h)


def test_emissions_take_the_nearest_earlier_hour_else_the_next(spark):
    grid = _grid(spark, [(_hour(2), "Aland", "A", 100.0, "f", 1), (_hour(5), "aland ", "A", 300.0, "f", 1), (_hour(5), "Aland", "A", 1.0, "f", 1)])
    # The two rows of hour 5 restate each other: equal landing times, so the greater one stays.
    loads = [(1, "ALAND", _hour(1), 1.0), (1, "ALAND", _hour(2), 2.0), (1, "ALAND", _hour(4), 4.0), (1, "ALAND", _hour(5), 8.0), (2, "Nowhere", _hour(5), 1.0)]
    got = site_emissions(spark.createDataFrame(loads, "site_id long, country string, ts timestamp_ntz, kwh double"), grid)
    expected = [(1, "ALAND", 2023, 1, 15.0, 5.0, (1 + 2 + 4) * 0.1 + 8 * 0.3, 15 * 0.2), (2, "Nowhere", 2023, 1, 1.0, 1.0, None, None)]
    assert [tuple(pytest.approx(v) for v in r) for r in expected] == _rows(got)


def test_without_a_feed_hours_fall_back_or_go(spark):
    rows = [
        (_hour(0), "Aland", "A", 10.0, "old | v1", 1),
        (_hour(0), "Aland", "A", 30.0, "new | v2", 2),  # restates the hour above
        (_hour(1), "Aland", "A", 50.0, "new", 2),  # only this feed has it
    ]
    report = yearly_without_feed(_grid(spark, rows * 2)).select("feed", "readings", S.AVG_CARBON, "without_readings", f"without_{S.AVG_CARBON}")
    assert _rows(report) == [("new", 2, 40.0, 1, 10.0), ("old", 2, 40.0, 2, 40.0)]


def test_similar_zones_need_shared_and_varying_months(spark):
    values = {"up": lambda m: m, "steeper": lambda m: 3 * m + 1, "down": lambda m: -m, "flat": lambda m: 5}
    rows = [(_hour(0, month=m), "Aland", z, float(f(m)), "f", 1) for z, f in values.items() for m in range(1, 13)]
    rows += [(_hour(0, month=m), "Aland", "short", float(m), "f", 1) for m in range(1, 12)]
    got = {(r.zone_id, r.similar_zone_id): r.correlation for r in similar_zones(_grid(spark, rows), top=1).collect()}
    assert got == {("up", "steeper"): pytest.approx(1), ("steeper", "up"): pytest.approx(1), ("down", "steeper"): pytest.approx(-1)} or got == {
        ("up", "steeper"): pytest.approx(1), ("steeper", "up"): pytest.approx(1), ("down", "up"): pytest.approx(-1)
    }
