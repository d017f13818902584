"""Scalar expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.functions import (
    hours_in_year,
    micros_between,
    month_start,
    parse_date_text,
    parse_measure,
    parse_utc_time,
    sanitize_name,
    sanitized_names,
    year_start,
)

# Measure and time texts of the kinds delivered CSV files hold, including bad ones.
MEASURE_TEXTS = [
    "42.10", " 42.10 ", "42,10", "", "n/a", "N/A", "-", "--", "null", None, "0", "-3.5", "+7", ".5", "5.",
    "1e3", " 42.10 ", "\t8\n", "12.34.5", "abc",
]
TIME_TEXTS = [
    "2021-03-04 05:00:00", "2021-03-04T05:00:00.000Z", "2024-02-29 12:00:00", "2023-02-29 12:00:00",
    "", "n/a", "unknown", "31/12/2099 25:00", None, "2021-03-04 24:00:00", "2021-03-04T05:00:00Z",
    "2021-03-04 05:00", " 2021-03-04 05:00:00", "2021-12-31T23:59:59.999Z", "2021-13-01 00:00:00",
]


def expected_measure(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def expected_time(text):
    if text is None:
        return None
    for pattern, fmt in (
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", "%Y-%m-%dT%H:%M:%S.%fZ"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def expected_date(text):
    if text is None:
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?", text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    return [r[0] for r in df.select(expr("t")).collect()]


def test_parse_measure(spark):
    assert _apply(spark, MEASURE_TEXTS, parse_measure) == [expected_measure(t) for t in MEASURE_TEXTS]


def test_parse_utc_time(spark):
    assert _apply(spark, TIME_TEXTS, parse_utc_time) == [expected_time(t) for t in TIME_TEXTS]


def test_parse_date_text(spark):
    assert _apply(spark, TIME_TEXTS, parse_date_text) == [expected_date(t) for t in TIME_TEXTS]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789.,+-en/a ", max_size=8)), min_size=1, max_size=30))
def test_parse_measure_never_fails(spark, texts):
    assert _apply(spark, texts, parse_measure) == [expected_measure(t) for t in texts]


def test_sanitize_names():
    assert sanitize_name("Datetime (UTC)") == "Datetime__UTC_"
    assert sanitize_name("Carbon intensity gCO₂eq/kWh (direct)") == "Carbon_intensity_gCO_eq_kWh__direct_"
    assert sanitize_name("Carbon-free energy percentage (CFE%)") == "Carbon_free_energy_percentage__CFE__"
    assert sanitize_name("9lives") == "_9lives"
    with pytest.raises(ValueError, match="'a b'.*'a-b'"):
        sanitized_names(["a b", "a-b"])


def test_calendar_starts(spark):
    df = spark.createDataFrame([(2024, 2), (2021, 12), (None, 1)], "y INT, m INT")
    rows = df.select(year_start("y"), month_start("y", "m"), hours_in_year("y")).collect()
    assert rows[0] == (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), 8784)
    assert rows[1] == (dt.datetime(2021, 1, 1), dt.datetime(2021, 12, 1), 8760)
    assert rows[2][0] is None and rows[2][1] is None


def test_parse_measure_as_float(spark):
    df = spark.createDataFrame([(" 121.24 ",), ("n/a",)], "t STRING")
    row = df.select(parse_measure("t", "float").alias("f")).collect()
    assert df.select(parse_measure("t", "float")).schema[0].dataType.typeName() == "float"
    assert row[0].f == pytest.approx(121.24, rel=1e-6) and row[1].f is None
    with pytest.raises(ValueError):
        parse_measure("t", "decimal")


def test_micros_between_ignores_the_session_time_zone(spark):
    # 02:00 on 2021-03-14 does not exist in New York; UTC readings must not notice.
    df = spark.sql(
        "SELECT timestamp_ntz'2021-03-14 02:00:00' AS a, timestamp_ntz'2021-05-01 12:00:44.5' AS b"
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(micros_between("a", "b")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == int((dt.datetime(2021, 5, 1, 12, 0, 44, 500000) - dt.datetime(2021, 3, 14, 2)).total_seconds() * 1e6)
