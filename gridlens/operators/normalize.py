"""Normalise every delivery of readings to one schema.

The common reading is ``ts, country, carbon_intensity, cfe, year, month``.
Each function is a single projection, so Catalyst prunes the scan to the four
source columns it needs and pushes later filters down to the files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import month_of, parse_measure, parse_utc_time, sanitize_name, sanitized_names, year_of


def _find(df: DataFrame, sanitized: str) -> str:
    """Name of the input column whose sanitised name is `sanitized`."""
    for name in df.columns:
        if sanitize_name(name) == sanitized:
            return name
    raise ValueError(f"no column sanitises to {sanitized!r}; columns are {df.columns}")


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumn(S.YEAR, year_of(S.TS)).withColumn(S.MONTH, month_of(S.TS))


def normalize_stored(df: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Map readings stored under sanitised names to the common schema, without casting.

    Source columns are found by their sanitised names wherever they stand, so
    files written with the original CSV headers also resolve.  `extra` maps
    output names to further sanitised source columns to carry along.
    """
    cols = [
        F.col(f"`{_find(df, S.TIME_COL)}`").alias(S.TS),
        F.col(f"`{_find(df, S.COUNTRY_COL)}`").alias(S.COUNTRY),
        F.col(f"`{_find(df, S.CARBON_COL)}`").alias(S.CARBON),
        F.col(f"`{_find(df, S.CFE_COL)}`").alias(S.CFE),
    ]
    out = _with_calendar(df.select(*cols, *[F.col(f"`{_find(df, src)}`").alias(dst) for dst, src in (extra or {}).items()]))
    return out.select(*S.READING_COLUMNS, *(extra or {}).keys())


def normalize_text(
    df: DataFrame,
    time: str = "datetime_utc",
    country: str = "country",
    carbon: str = "carbon_intensity_direct",
    cfe: str = "cfe_percentage",
    dtype: str = "double",
) -> DataFrame:
    """Map readings delivered as CSV text to the common schema.

    Time text is read as UTC when shaped ``yyyy-MM-dd HH:mm:ss`` or
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``; measure text is trimmed and read as a plain
    decimal number (DOUBLE, or FLOAT with ``dtype="float"``).  Anything else
    becomes NULL instead of failing the job.  The country is kept exactly as
    delivered.
    """
    out = df.select(
        parse_utc_time(F.col(f"`{time}`")).alias(S.TS),
        F.col(f"`{country}`").alias(S.COUNTRY),
        parse_measure(F.col(f"`{carbon}`"), dtype).alias(S.CARBON),
        parse_measure(F.col(f"`{cfe}`"), dtype).alias(S.CFE),
    )
    return _with_calendar(out)


def normalize_csv_headers(df: DataFrame) -> DataFrame:
    """Normalise CSV files read with the provider's original headers."""
    return normalize_text(df, S.TIME_HEADER, S.COUNTRY_HEADER, S.CARBON_HEADER, S.CFE_HEADER)


def combine(*frames: DataFrame) -> DataFrame:
    """Append normalised readings by column name, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def combine_tagged(**frames: DataFrame) -> DataFrame:
    """Append normalised readings, tagging each row with the keyword it came under."""
    tagged = [f.select(F.lit(tag).alias("source"), *S.READING_COLUMNS) for tag, f in frames.items()]
    return combine(*tagged)


def keep_countries(readings: DataFrame, countries: list[str] | tuple[str, ...]) -> DataFrame:
    """Readings whose country equals one of `countries` exactly (case and spaces matter)."""
    return readings.where(F.col(S.COUNTRY).isin(list(countries)))


def keep_period(readings: DataFrame, start: str | None, end: str | None, column: str = S.TS) -> DataFrame:
    """Readings with start <= time < end; an open bound is None.

    Written as a range on the raw time so the bound reaches the Parquet
    row-group statistics.
    """
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end).cast("timestamp_ntz"))
    return readings.where(cond)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its Avro-safe name, keeping positions.

    Fails, naming both source columns, when two names would collide.
    """
    return df.toDF(*sanitized_names(df.columns))


def column_names(df: DataFrame) -> DataFrame:
    """(position, source_name, sanitized_name) for each column of `df`, collisions rejected."""
    safe = sanitize_columns(df).columns
    rows = [(i + 1, src, dst) for i, (src, dst) in enumerate(zip(df.columns, safe))]
    return df.sparkSession.createDataFrame(rows, "position INT, source_name STRING, sanitized_name STRING")
