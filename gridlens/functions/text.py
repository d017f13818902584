"""Column expressions that turn delivered text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them can make a job fail on bad text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including the no-break space U+00A0.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional point, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# The two shapes of UTC time text the readings feed produces.
SPACED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_UTC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

# A date followed by a space or 'T' and a time of day.
DATED_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]"
    r"(:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or holds only white space."""
    return _col(c).isNull() | (strip_space(c) == F.lit(""))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; NULL for NULL input."""
    return strip_space(c).rlike(DECIMAL_PATTERN)


def parse_measure(c: Column | str, dtype: str = "double") -> Column:
    """Read measure text as DOUBLE (or ``dtype="float"`` for 32-bit floats).

    Bad text ('n/a', '-', '42,10', '') gives NULL.  Keep one type per job:
    a float widened to double carries binary noise (121.24 becomes
    121.23999786376953), so floats and doubles of the same reading differ.
    """
    if dtype not in ("double", "float"):
        raise ValueError(f"dtype must be 'double' or 'float', got {dtype!r}")
    trimmed = strip_space(c)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(dtype))


def is_utc_time_text(c: Column | str) -> Column:
    """True when the text has one of the two UTC shapes (validity not checked)."""
    c = _col(c)
    return c.rlike(SPACED_TIME_PATTERN) | c.rlike(ISO_UTC_TIME_PATTERN)


def parse_utc_time(c: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss.SSSZ' as a UTC TIMESTAMP_NTZ.

    The digits are taken as they stand, so no session time zone or daylight
    saving rule can shift them.  Other text, and impossible dates or times,
    give NULL.
    """
    c = _col(c)
    iso = c.rlike(ISO_UTC_TIME_PATTERN)
    seconds = F.when(iso, F.substring(c, 18, 6)).otherwise(F.substring(c, 18, 2))
    seconds = seconds.try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        F.substring(c, 1, 4).try_cast("int"),
        F.substring(c, 6, 2).try_cast("int"),
        F.substring(c, 9, 2).try_cast("int"),
        F.substring(c, 12, 2).try_cast("int"),
        F.substring(c, 15, 2).try_cast("int"),
        seconds,
    )
    hour_ok = F.substring(c, 12, 2).try_cast("int") < 24
    second_ok = seconds < 60
    return F.when((c.rlike(SPACED_TIME_PATTERN) | iso) & hour_ok & second_ok, stamp)


def parse_date_text(c: Column | str) -> Column:
    """Calendar date of text that starts with yyyy-MM-dd, then a space or 'T' and a time.

    A trailing 'Z' or offset is not applied: the date is the one written.
    """
    c = _col(c)
    return F.when(c.rlike(DATED_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def sanitize_name(name: str) -> str:
    """Avro-safe column name: each character outside ASCII [A-Za-z0-9_] becomes one '_'.

    Nothing is collapsed or trimmed; a leading digit gets a '_' in front.
    """
    safe = _UNSAFE.sub("_", name)
    if safe[:1].isdigit():
        safe = "_" + safe
    return safe


def sanitized_names(names: list[str]) -> list[str]:
    """Sanitise every name, failing when two columns would share a name."""
    out: list[str] = []
    seen: dict[str, str] = {}
    for name in names:
        safe = sanitize_name(name)
        if safe in seen:
            raise ValueError(
                f"columns {seen[safe]!r} and {name!r} both sanitise to {safe!r}"
            )
        seen[safe] = name
        out.append(safe)
    return out
