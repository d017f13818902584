"""Repair of delivered readings that validation has set aside.

Recovered rows leave the quarantine table and join the readings table in one step: a run
writes both parts beside the tables and then commits them with one small record.  Readers see
the parts of committed runs only, so a run that stops half way changes neither table and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.functions import is_blank, parse_measure, parse_utc_time
from gridlens.operators.upsert import commit, commits, latest_version

QUARANTINE_SCHEMA = T.StructType([*S.CSV_TEXT_SCHEMA.fields, T.StructField("reason", T.StringType())])
RECOVERED_SCHEMA = T.StructType(
    [
        T.StructField(S.TS, T.TimestampNTZType()),
        T.StructField(S.COUNTRY, T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField(S.CARBON, T.DoubleType()),
        T.StructField(S.CFE, T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _runs(spark: SparkSession, table: str) -> list[str]:
    """Folders of the committed runs, oldest first."""
    done = commits(spark, table)
    return [] if done is None else [f"{table}/runs/{r.key}" for r in done.orderBy("version").collect()]


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The rows that are still set aside."""
    runs = _runs(spark, table)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{runs[-1]}/left" if runs else f"{table}/quarantine")


def read_recovered(spark: SparkSession, table: str) -> DataFrame:
    """All recovered rows, with their zone and the reason that they were set aside for."""
    runs = [f"{run}/recovered" for run in _runs(spark, table)]
    return spark.read.schema(RECOVERED_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], RECOVERED_SCHEMA)


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    """Good and recovered rows in the common reading schema."""
    recovered = read_recovered(spark, table)
    dated = recovered.withColumns({S.YEAR: F.year(S.TS), S.MONTH: F.month(S.TS)})
    return spark.read.schema(S.READING_SCHEMA).parquet(f"{table}/readings").unionByName(dated.select(*S.READING_COLUMNS))


def _measure(text: str) -> Column:
    """Measure text as a number, where a single comma without a point is a decimal point."""
    comma = F.col(text).rlike("^[^,.]*,[^,.]*$")
    return parse_measure(F.when(comma, F.replace(F.col(text), F.lit(","), F.lit("."))).otherwise(F.col(text)))


def usual_countries(delivered: DataFrame) -> DataFrame:
    """(zone_id, usual): the country that most rows of a zone name, the smaller name on ties."""
    counts = delivered.where(~is_blank(S.COUNTRY)).groupBy("zone_id", S.COUNTRY).count()
    return counts.groupBy("zone_id").agg(F.min(F.struct(-F.col("count"), S.COUNTRY))[S.COUNTRY].alias("usual"))


def recover(spark: SparkSession, delivered: DataFrame, table: str) -> int:
    """Load the rows of `table`/quarantine that can be repaired beside `table`/readings; returns how many there were.

    A row without a country gets the usual one of its zone in `delivered`, and decimal commas are read
    as points.  It is recovered if it then has a time, a country and a measure.
    """
    aside = read_quarantine(spark, table).join(usual_countries(delivered), "zone_id", "left")
    repaired = {
        "_ts": parse_utc_time("datetime_utc"),
        "_country": F.when(is_blank(S.COUNTRY), F.col("usual")).otherwise(F.col(S.COUNTRY)),
        "_carbon": _measure("carbon_intensity_direct"),
        "_cfe": _measure("cfe_percentage"),
    }
    run = uuid.uuid4().hex
    folder = f"{table}/runs/{run}"
    # Stored with the repaired values, so that both parts are taken from one reading of the text.
    aside.withColumns(repaired).write.parquet(f"{folder}/repaired")
    rows = spark.read.parquet(f"{folder}/repaired")
    good = F.col("_ts").isNotNull() & F.col("_country").isNotNull() & F.coalesce("_carbon", "_cfe").isNotNull()
    fixed = rows.where(good).select(
        F.col("_ts").alias(S.TS), F.col("_country").alias(S.COUNTRY), "zone_id", F.col("_carbon").alias(S.CARBON), F.col("_cfe").alias(S.CFE), "reason"
    )
    loaded = fixed.count()
    if loaded:
        fixed.write.parquet(f"{folder}/recovered")
        rows.where(~good).select(*QUARANTINE_SCHEMA.fieldNames()).write.parquet(f"{folder}/left")
        commit(spark, table, latest_version(spark, table) + 1, run)
    return loaded
