"""Stored tables: idempotent merges, exactly-once state batches and resumable backfill."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.operators import upsert as U
from gridlens.operators.normalize import normalize_stored
from gridlens.operators.summaries import monthly_state, yearly_stats
from gridlens.sources.files import read_table
from tests.conftest import assert_same_table

H = dt.datetime(2022, 3, 1, 5)


def _rows(spark, rows):
    return spark.createDataFrame(rows, U.CURRENT_SCHEMA)


@pytest.mark.parametrize("grain, buckets", [("month", 1), ("day", 4)])
def test_restatement_replaces_and_rerun_changes_nothing(spark, folder, grain, buckets):
    # Readings of one made-up zone and hour, landed three times.
    first = _rows(spark, [("Z-1", H, "Valmora", 100.0, 40.0, True, dt.datetime(2022, 3, 1, 6))])
    later = _rows(spark, [("Z-1", H, "Valmora", 120.0, 41.0, False, dt.datetime(2022, 5, 1))])
    earlier = _rows(spark, [("Z-1", H, "Valmora", 999.0, 1.0, False, dt.datetime(2022, 2, 1))])
    tie = _rows(spark, [
        ("Z-2", H, "Valmora", None, 50.0, False, dt.datetime(2022, 3, 2)),
        ("Z-2", H, "Valmora", 10.0, 20.0, False, dt.datetime(2022, 3, 2)),
    ])
    for batch in (first, later, earlier, tie):
        U.merge_current(spark, batch, folder, grain, buckets)
    once = U.read_current(spark, folder).orderBy("zone_id").collect()
    assert [(r.zone_id, r.carbon_intensity) for r in once] == [("Z-1", 120.0), ("Z-2", 10.0)]
    U.merge_current(spark, later.union(tie), folder, grain, buckets)
    assert U.read_current(spark, folder).orderBy("zone_id").collect() == once


def test_stopped_merge_leaves_the_table_whole(spark, folder, monkeypatch):
    # Readings of made-up zones: the second batch touches the first one's month.
    first = _rows(spark, [("Z-1", H, "Valmora", 100.0, 40.0, True, H), ("Z-2", H, "Valmora", 90.0, 41.0, True, H)])
    second = _rows(spark, [("Z-1", H, "Valmora", 120.0, 41.0, False, dt.datetime(2022, 5, 1))])
    U.merge_current(spark, first, folder)
    before = U.read_current(spark, folder).orderBy("zone_id").collect()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(U, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            U.merge_current(spark, second, folder)
    assert U.read_current(spark, folder).orderBy("zone_id").collect() == before

    U.merge_current(spark, second, folder)
    after = U.read_current(spark, folder).orderBy("zone_id").collect()
    assert [(r.zone_id, r.carbon_intensity) for r in after] == [("Z-1", 120.0), ("Z-2", 90.0)]
    assert U.replaced_partitions(spark, folder).count() == 1


def test_another_layout_is_refused_before_writing(spark, folder):
    batch = _rows(spark, [("Z-1", H, "Valmora", 100.0, 40.0, True, H), ("Z-1", None, "Valmora", 1.0, 2.0, True, H)])
    U.merge_current(spark, batch, folder, "month")
    with pytest.raises(ValueError, match="grain='month'"):
        U.merge_current(spark, batch, folder, "day")
    assert U.read_current(spark, folder).count() == 2


def test_state_batches_merge_exactly_once(spark, small, folder):
    grid = read_table(spark, small, "grid_readings")
    states = U.daily_states(grid).withColumn("_g", F.substring("batch", 1, 4))
    years = sorted(r[0] for r in states.select("_g").distinct().collect())
    for y in years[:2]:
        U.merge_state_batches(spark, states.where(F.col("_g") == y).drop("_g"), folder)
    # A restart that replays every batch, including those already merged.
    for y in years:
        U.merge_state_batches(spark, states.where(F.col("_g") == y).drop("_g"), folder)
    expected = monthly_state(normalize_stored(grid)).toPandas()
    assert_same_table(U.read_state(spark, folder).toPandas(), expected)


def test_backfill_resumes_after_stop(spark, odd, folder):
    readings = normalize_stored(read_table(spark, odd, "grid_readings"))
    done = U.backfill_yearly(spark, readings, folder, stop_after=2)
    assert len(done) == 2
    rest = U.backfill_yearly(spark, readings, folder)
    assert not set(done) & set(rest)
    assert rest[-1] == "null"
    assert_same_table(U.read_backfill(spark, folder).toPandas(), yearly_stats(readings).toPandas())
    assert U.backfill_yearly(spark, readings, folder) == []


def test_upsert_batches_equal_latest_rows(spark, odd, folder):
    grid = read_table(spark, odd, "grid_readings")
    U.upsert_in_batches(spark, grid, folder)
    got = U.read_current(spark, folder)
    assert got.count() == grid.where("Datetime__UTC_ IS NOT NULL").select("Zone_Id", "Datetime__UTC_").distinct().count()


def test_rows_without_a_batch_label_are_merged_first(spark, small, folder):
    grid = read_table(spark, small, "grid_readings").limit(200)
    unlabelled = grid.withColumn(S.INGESTED_COL, F.lit(None).cast("timestamp_ntz"))
    U.upsert_in_batches(spark, unlabelled, f"{folder}/current")
    keys = unlabelled.where(F.col(S.TIME_COL).isNotNull()).select(S.ZONE_ID_COL, S.TIME_COL).distinct().count()
    assert U.read_current(spark, f"{folder}/current").count() == keys


def test_corrections_do_not_depend_on_batches(spark, folder, monkeypatch):
    # Made-up readings of two zones: restated measures, a changed country, a repeated row and a late old landing.
    def at(day, month=3):
        return dt.datetime(2022, month, day, 6)

    rows = [
        ("Z-1", H, "Valmora", 5.0, 40.0, True, at(1)),
        ("Z-1", H, "Valmora", 90.0, None, False, at(20)),
        ("Z-1", H, "Valmora", 1.0, 99.0, False, dt.datetime(2022, 2, 1)),
        ("Z-2", H, "Valmora", 20.0, 30.0, False, at(2)),
        ("Z-2", H, "Valmora", 20.0, 30.0, False, at(2)),
        ("Z-2", H, "Kasveth", 20.0, 31.0, False, at(3, 4)),
        ("Z-3", H, None, None, 10.0, False, at(2)),
        ("Z-1", H + dt.timedelta(hours=1), "Valmora", 7.0, 50.0, False, at(1)),
    ]
    days = sorted({r[-1].date() for r in rows})
    by_day = [[r for r in rows if r[-1].date() == d] for d in days]
    expected = [
        (None, 2022, 3, 1, None, None, None, 0, 10.0, 10.0, 10.0, 1),
        ("Kasveth", 2022, 3, 1, 20.0, 20.0, 20.0, 1, 31.0, 31.0, 31.0, 1),
        ("Valmora", 2022, 3, 2, 7.0, 90.0, 97.0, 2, 50.0, 50.0, 50.0, 1),
    ]

    def state(table):
        return [tuple(r) for r in U.read_corrected_state(spark, table).orderBy("country").collect()]

    for name, batches in {"forward": by_day, "backward": by_day[::-1], "at_once": [rows]}.items():
        table = f"{folder}/{name}"
        for batch in batches:
            assert U.merge_corrections(spark, _rows(spark, batch), table) > 0
        assert state(table) == expected
        assert U.merge_corrections(spark, _rows(spark, rows), table) == 0

    # A merge that stops before its commit leaves the state as it was, and can be repeated.
    table = f"{folder}/stopped"
    U.merge_corrections(spark, _rows(spark, by_day[0]), table)
    before = state(table)
    with monkeypatch.context() as stopped:
        stopped.setattr(U, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            U.merge_corrections(spark, _rows(spark, rows), table)
    assert state(table) == before
    U.merge_corrections(spark, _rows(spark, rows), table)
    assert state(table) == expected
