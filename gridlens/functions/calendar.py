"""Calendar expressions on TIMESTAMP_NTZ values holding UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(ts: Column | str) -> Column:
    """Calendar year, NULL for a NULL time."""
    return F.year(_col(ts))


def month_of(ts: Column | str) -> Column:
    """Calendar month 1-12, NULL for a NULL time."""
    return F.month(_col(ts))


def hour_of(ts: Column | str) -> Column:
    """Hour of day 0-23."""
    return F.hour(_col(ts))


def year_start(year: Column | str) -> Column:
    """Midnight on 1 January of the year, as TIMESTAMP_NTZ."""
    one = F.lit(1)
    zero = F.lit(0)
    return F.make_timestamp_ntz(_col(year), one, one, zero, zero, zero)


def month_start(year: Column | str, month: Column | str) -> Column:
    """Midnight on the first day of the month, as TIMESTAMP_NTZ."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(_col(year), _col(month), F.lit(1), zero, zero, zero)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end of two TIMESTAMP_NTZ values.

    Built from the day-time interval of the subtraction, which ignores the
    session time zone; ``timestamp_diff`` would pass through it and lose or
    gain an hour across a daylight-saving change.
    """
    interval = _col(end) - _col(start)

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), interval)

    return (
        part("DAY").cast("long") * 86_400_000_000
        + part("HOUR").cast("long") * HOUR_MICROS
        + part("MINUTE").cast("long") * 60_000_000
        + (part("SECOND") * 1_000_000).cast("long")
    )


def hours_in_year(year: Column | str) -> Column:
    """8784 in leap years, else 8760."""
    y = _col(year)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(8784)).otherwise(F.lit(8760))
