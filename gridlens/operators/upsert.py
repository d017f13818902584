"""Stored tables kept current by merging batches of arriving readings.

Spark's file sources have no MERGE, so each table uses the layout that makes
its merge cheap and safe to repeat:

* current readings are partitioned by the month (or day) of the reading hour;
  a batch writes new copies of the partitions it touches beside the old ones,
  and one commit record switches readers to them;
* the monthly state is small and written as numbered versions, each carrying
  a ledger of the batches it includes, so a batch is merged exactly once even
  when a run is repeated after a stop;
* the corrected monthly state keeps a log of the readings that each merge changed,
  with the values that they replaced, and takes those out of the state;
* the yearly backfill is partitioned by year and records each committed year,
  so a restarted run resumes at the first year not yet committed.

Commits are small JSON records written after the data they describe, so a
run stopped half way leaves no visible partial state.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.operators.normalize import normalize_stored
from gridlens.operators.summaries import merge_state, monthly_state, to_state, yearly_stats_from_state

# Current readings -----------------------------------------------------------------------------

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField(S.TS, T.TimestampNTZType()),
        T.StructField(S.COUNTRY, T.StringType()),
        T.StructField(S.CARBON, T.DoubleType()),
        T.StructField(S.CFE, T.DoubleType()),
        T.StructField("data_estimated", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


#: Every partition of the current table, the folder that holds it, and the table's layout.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)


def _partition_key(grain: str, buckets: int) -> Column:
    """Name of a reading's partition: its year and month (and day), and a hash bucket of its zone."""
    if grain not in ("month", "day"):
        raise ValueError(f"grain must be 'month' or 'day', got {grain!r}")
    fields = [F.coalesce(F.year(S.TS).cast("string"), F.lit("none")), F.month(S.TS)]
    if grain == "day":
        fields.append(F.dayofmonth(S.TS))
    if buckets > 1:
        fields.append(F.pmod(F.xxhash64("zone_id"), F.lit(buckets)))
    return F.concat_ws("-", *[f.cast("string") for f in fields])


def latest_rows(rows: DataFrame, *also: str) -> DataFrame:
    """One row per zone_id, ts and the columns `also`: the latest landing wins; on equal landing times the
    greater carbon intensity, then the greater CFE (NULL lowest), then the rest."""
    best = F.max(F.struct("ingested_at", S.CARBON, S.CFE, "data_estimated", S.COUNTRY)).alias("w")
    return rows.groupBy("zone_id", S.TS, *also).agg(best).select(
        "zone_id", S.TS, *also, "w." + S.COUNTRY, "w." + S.CARBON, "w." + S.CFE, "w.data_estimated", "w.ingested_at"
    )


def current_rows(grid: DataFrame, *also: Column) -> DataFrame:
    """Stored readings with a time, in the current table's columns and the columns `also`."""
    return grid.where(F.col(S.TIME_COL).isNotNull()).select(
        F.col(S.ZONE_ID_COL).alias("zone_id"),
        F.col(S.TIME_COL).alias(S.TS),
        F.col(S.COUNTRY_COL).alias(S.COUNTRY),
        F.col(S.CARBON_COL).alias(S.CARBON),
        F.col(S.CFE_COL).alias(S.CFE),
        F.col(S.ESTIMATED_COL).alias("data_estimated"),
        F.col(S.INGESTED_COL).alias("ingested_at"),
        *also,
    )


def _read_or_none(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", recursive: bool = False
) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema).format(fmt)
        if recursive:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _manifest(spark: SparkSession, table: str) -> dict[str, Row]:
    """The committed manifest rows by partition: one per calendar period and zone bucket."""
    committed = commits(spark, table)
    latest = committed.orderBy(F.desc("version")).first() if committed is not None else None
    if latest is None:
        return {}
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table}/manifests/{latest.key}").collect()
    return {row.part: row for row in rows}


def _read_partitions(spark: SparkSession, table: str, partitions: list[Row]) -> DataFrame:
    if not partitions:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(CURRENT_SCHEMA).parquet(*[f"{table}/data/{p.folder}/part={p.part}" for p in partitions])


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current readings table as last committed (empty when nothing was merged yet)."""
    return _read_partitions(spark, table, list(_manifest(spark, table).values()))


def merge_current(spark: SparkSession, batch: DataFrame, table: str, grain: str = "month", buckets: int = 1) -> None:
    """Merge a batch of current-table rows into the table stored at `table`.

    The table is partitioned by the reading's year and month (``grain="day"``
    adds the day) and, with ``buckets`` > 1, by a hash bucket of the zone.  The
    first merge fixes this layout; another one raises ValueError.  On large
    tables a finer layout keeps a batch of late restatements from rewriting
    whole months.

    Only the partitions holding a key of the batch are read, and their merged
    rows go to a new folder.  Readers see them once the commit record is
    written, so a merge stopped at any point leaves the table as it was and
    can be run again.  Merging the same batch again leaves the rows unchanged.
    Replaced partitions stay on disk for readers that still use them;
    `replaced_partitions` lists them.  Only one merge may run at a time.
    """
    key = _partition_key(grain, buckets)
    manifest = _manifest(spark, table)
    for held in manifest.values():
        if (held.grain, held.buckets) != (grain, buckets):
            raise ValueError(
                f"{table} is laid out by grain={held.grain!r}, buckets={held.buckets}; got {grain!r}, {buckets}"
            )
    touched = [r[0] for r in batch.select(key).distinct().collect()]
    if not touched:
        return
    stored = _read_partitions(spark, table, [manifest[part] for part in touched if part in manifest])
    merged = latest_rows(stored.unionByName(batch.select(*CURRENT_SCHEMA.fieldNames()))).withColumn("part", key)
    folder = uuid.uuid4().hex
    # Rebalancing gives each partition few files, and splits a large one over several tasks.
    merged.hint("rebalance", "part").write.partitionBy("part").parquet(f"{table}/data/{folder}")
    kept = [tuple(held) for part, held in manifest.items() if part not in set(touched)]
    rows = kept + [(part, folder, grain, buckets) for part in touched]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{table}/manifests/{folder}")
    commit(spark, table, latest_version(spark, table) + 1, folder)


def replaced_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Folders below `table` that earlier commits used and the latest one does not."""
    committed = commits(spark, table)
    if committed is None:
        return spark.createDataFrame([], "path string")
    # One short key per merge.
    keys = [r.key for r in committed.orderBy("version").collect()]
    path = F.concat(F.lit("data/"), "folder", F.lit("/part="), "part").alias("path")
    every = spark.read.schema(MANIFEST_SCHEMA).parquet(*[f"{table}/manifests/{key}" for key in keys])
    latest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table}/manifests/{keys[-1]}")
    return every.select(path).distinct().join(latest.select(path), "path", "left_anti")


def upsert_in_batches(spark: SparkSession, grid: DataFrame, table: str, grain: str = "month", buckets: int = 1) -> None:
    """Merge stored readings into the current table one landing year at a time, oldest first.

    Readings without a landing time are the oldest batch.  Each batch is a
    range of landing times, which the scan can use to skip row groups.
    """
    landed = F.col(S.INGESTED_COL)
    timed = grid.where(F.col(S.TIME_COL).isNotNull())
    years = sorted((r[0] for r in timed.select(F.year(landed)).distinct().collect()), key=lambda y: (y is not None, y))
    for year in years:
        if year is None:
            rows = timed.where(landed.isNull())
        else:
            start, end = (F.expr(f"make_timestamp_ntz({y}, 1, 1, 0, 0, 0)") for y in (year, year + 1))
            rows = timed.where((landed >= start) & (landed < end))
        merge_current(spark, current_rows(rows), table, grain, buckets)


# Versioned tables with commit records ---------------------------------------------------------

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("key", T.StringType())])


def commits(spark: SparkSession, table: str) -> DataFrame | None:
    return _read_or_none(spark, f"{table}/_commits", _COMMIT_SCHEMA, "json", recursive=True)


def commit(spark: SparkSession, table: str, version: int, key: str) -> None:
    spark.createDataFrame([(version, key)], _COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{table}/_commits/{version}"
    )


def latest_version(spark: SparkSession, table: str) -> int:
    committed = commits(spark, table)
    if committed is None:
        return 0
    latest = committed.agg(F.max("version")).first()[0]
    return int(latest or 0)


# Monthly state --------------------------------------------------------------------------------

STATE_KEYS = (S.COUNTRY, S.YEAR, S.MONTH)
STATE_SCHEMA = T.StructType(
    [T.StructField(S.COUNTRY, T.StringType()), T.StructField(S.YEAR, T.IntegerType()), T.StructField(S.MONTH, T.IntegerType())]
    + [
        T.StructField(f"{stat}_{m}", T.LongType() if stat == "count" else T.DoubleType())
        for m in S.MEASURES
        for stat in ("min", "max", "sum", "count")
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("batch", T.StringType())])


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed monthly state (empty before the first commit)."""
    version = latest_version(spark, table)
    if version == 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{table}/v={version}/state")


def _ledger(spark: SparkSession, table: str, version: int) -> DataFrame:
    if version == 0:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{table}/v={version}/ledger")


def merge_state_batches(spark: SparkSession, batch_states: DataFrame, table: str) -> int:
    """Merge per-batch monthly states (column `batch` names each batch) into the stored state.

    Batches already in the ledger are skipped, so repeating a run after a
    stop merges nothing twice.  Returns the committed version.
    """
    version = latest_version(spark, table)
    ledger = _ledger(spark, table, version)
    fresh = batch_states.withColumn("batch", F.col("batch").cast("string")).join(ledger, "batch", "left_anti")
    merged = merge_state(read_state(spark, table).unionByName(fresh.drop("batch")), STATE_KEYS)
    merged = merged.select(*STATE_SCHEMA.fieldNames())
    new_ledger = ledger.unionByName(fresh.select("batch").distinct())
    nxt = version + 1
    merged.write.mode("overwrite").parquet(f"{table}/v={nxt}/state")
    new_ledger.write.mode("overwrite").parquet(f"{table}/v={nxt}/ledger")
    commit(spark, table, nxt, "state")
    return nxt


def daily_states(grid: DataFrame) -> DataFrame:
    """Monthly state of each landing day's readings, labelled by the day ("none" without a landing time)."""
    readings = normalize_stored(grid, extra={"ingested_at": S.INGESTED_COL})
    return to_state(readings.withColumn("batch", F.coalesce(F.to_date("ingested_at").cast("string"), F.lit("none"))), ("batch",) + STATE_KEYS)


def merge_daily_states(spark: SparkSession, grid: DataFrame, table: str, group: str = "year") -> None:
    """Merge every landing day's state into the stored table, oldest days first.

    Days are merged a landing year (or month, with ``group="month"``) at a
    time; each commit records the days it holds.
    """
    # The readings are scanned once: their per-day states (one row per landing
    # day, country and month, bounded by the calendar, not by the data volume)
    # are checkpointed to the shared folder, and every merge reads from there.
    states = daily_states(grid).withColumn("_group", F.substring("batch", 1, 4 if group == "year" else 7))
    states = states.checkpoint(eager=True)
    # One group per landing year (or month): a few dozen values at most.
    groups = sorted(r[0] for r in states.select("_group").distinct().collect() if r[0] is not None)
    for g in groups:
        merge_state_batches(spark, states.where(F.col("_group") == g).drop("_group"), table)


# Monthly state with corrections ---------------------------------------------------------------

#: What decides which landing of a reading is current, in this order.
_RANKED = ("ingested_at", S.CARBON, S.CFE, "data_estimated", S.COUNTRY)
_READING = T.StructType([CURRENT_SCHEMA[c] for c in _RANKED])
#: A reading that became current, and the one it replaced if there was one.
CHANGE_SCHEMA = T.StructType(
    [CURRENT_SCHEMA["zone_id"], CURRENT_SCHEMA[S.TS], T.StructField("new", _READING), T.StructField("old", _READING), T.StructField("part", T.StringType())]
)
CORRECTED_SCHEMA = T.StructType(STATE_SCHEMA.fields[:3] + [T.StructField("readings", T.LongType())] + STATE_SCHEMA.fields[3:])


def _changes(spark: SparkSession, table: str, folders: list[str], parts: list[str]) -> DataFrame:
    """Logged changes of some calendar months."""
    if not folders:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    base = f"{table}/changes"
    log = spark.read.schema(CHANGE_SCHEMA).option("basePath", base).parquet(*[f"{base}/merge={folder}" for folder in folders])
    return log.select(*CHANGE_SCHEMA.fieldNames()).where(F.col("part").isin(parts))


def _extremes(table_rows: DataFrame, reading: str) -> DataFrame:
    """Least and greatest measures per country and month of the struct column `reading`."""
    keys = [F.col(f"{reading}.{S.COUNTRY}").alias(S.COUNTRY), F.year(S.TS).alias(S.YEAR), F.month(S.TS).alias(S.MONTH)]
    return table_rows.groupBy(*keys).agg(
        *[f(f"{reading}.{m}").alias(f"{stat}_{m}") for m in S.MEASURES for stat, f in (("min", F.min), ("max", F.max))]
    )


def read_corrected_state(spark: SparkSession, table: str) -> DataFrame:
    """The corrected monthly state as last committed (empty before the first merge)."""
    committed = commits(spark, table)
    if committed is None:
        return spark.createDataFrame([], CORRECTED_SCHEMA)
    latest = committed.orderBy(F.desc("version")).first().key
    return spark.read.schema(CORRECTED_SCHEMA).parquet(f"{table}/states/{latest}")


def merge_corrections(spark: SparkSession, batch: DataFrame, table: str) -> int:
    """Merge the readings of whole landing days into the monthly state stored at `table`; returns the number of new days.

    `batch` has current-table rows.  A reading that replaces the current one of its zone and hour also takes
    the replaced values out of the state, and one that ranks lower changes nothing, so the result does not
    depend on the order or size of batches.  Sums and counts are corrected by the difference.  A
    country's month is read again only when it lost its least or greatest value.

    Landing days merged before are skipped.  Changes, state and days become visible with one commit record, so a
    merge that stopped can be run again.  Only one merge may run at a time.
    """
    committed = commits(spark, table)
    # One short key for each merge.
    folders = [r.key for r in committed.orderBy("version").collect()] if committed is not None else []
    batch = batch.withColumn("batch", F.coalesce(F.to_date("ingested_at").cast("string"), F.lit("none")))
    done = spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{table}/days/{f}" for f in folders]) if folders else spark.createDataFrame([], LEDGER_SCHEMA)
    days = [r.batch for r in batch.select("batch").distinct().join(done, "batch", "left_anti").collect()]
    if not days:
        return 0
    part = F.date_format(S.TS, "yyyy-MM")
    rows = batch.where(F.col("batch").isin(days)).withColumn("part", part)
    # Calendar months of the batch: bounded by the span of the readings.
    months = [r.part for r in rows.select("part").distinct().collect()]
    best = rows.groupBy("zone_id", S.TS, "part").agg(F.max(F.struct(*_RANKED)).alias("new"))
    keys = best.select(F.col("zone_id").alias("zone"), F.col(S.TS).alias("hour"))
    same = F.col("zone_id").eqNullSafe(F.col("zone")) & (F.col(S.TS) == F.col("hour"))
    before = _changes(spark, table, folders, months).join(keys, same, "left_semi")
    before = before.groupBy(F.col("zone_id").alias("zone"), F.col(S.TS).alias("hour")).agg(F.max("new").alias("old"))
    changed = best.join(before, same, "left").where("old is null or new > old").select(*CHANGE_SCHEMA.fieldNames())
    folder = uuid.uuid4().hex
    changed.write.partitionBy("part").parquet(f"{table}/changes/merge={folder}")

    sides = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("r")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("r"))))
    moved = _changes(spark, table, [folder], months).select(S.TS, sides.alias("side")).select(S.TS, "side.*").where("r is not null")
    added, gone = F.col("sign") > 0, F.col("sign") < 0
    parts = [F.sum("sign").alias("readings")]
    for m in S.MEASURES:
        value = F.col(f"r.{m}")
        parts += [
            F.min(F.when(added, value)).alias(f"min_{m}"),
            F.max(F.when(added, value)).alias(f"max_{m}"),
            F.sum(F.col("sign") * value).alias(f"sum_{m}"),
            F.sum(F.when(value.isNotNull(), F.col("sign")).otherwise(0)).alias(f"count_{m}"),
            F.min(F.when(gone, value)).alias(f"least_gone_{m}"),
            F.max(F.when(gone, value)).alias(f"greatest_gone_{m}"),
        ]
    delta = moved.groupBy(F.col(f"r.{S.COUNTRY}").alias(S.COUNTRY), F.year(S.TS).alias(S.YEAR), F.month(S.TS).alias(S.MONTH)).agg(*parts)
    merge = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum, "least_gone": F.min, "greatest_gone": F.max}
    both = read_corrected_state(spark, table).unionByName(delta, allowMissingColumns=True).groupBy(*STATE_KEYS)
    state = both.agg(F.sum("readings").alias("readings"), *[f(f"{k}_{m}").alias(f"{k}_{m}") for m in S.MEASURES for k, f in merge.items()])
    lost = [F.col(f"least_gone_{m}") <= F.col(f"min_{m}") for m in S.MEASURES] + [F.col(f"greatest_gone_{m}") >= F.col(f"max_{m}") for m in S.MEASURES]
    state = state.where("readings > 0").withColumn("lost", F.coalesce(F.greatest(*lost), F.lit(False))).checkpoint(eager=True)

    again = [f"{r.year:04d}-{r.month:02d}" for r in state.where("lost").select(S.YEAR, S.MONTH).distinct().collect()]
    current = _changes(spark, table, [*folders, folder], again).groupBy("zone_id", S.TS).agg(F.max("new").alias("new"))
    found = _extremes(current, "new").select(*[F.col(c).alias(f"found_{c}") for c in STATE_KEYS], F.struct("*").alias("found"))
    whole = state.join(found, reduce(and_, [F.col(c).eqNullSafe(F.col(f"found_{c}")) for c in STATE_KEYS]) & F.col("lost"), "left")
    for m in S.MEASURES:
        some = F.col(f"count_{m}") > 0
        for stat in ("min", "max", "sum"):
            value = F.col(f"{stat}_{m}") if stat == "sum" else F.when(F.col("lost"), F.col(f"found.{stat}_{m}")).otherwise(F.col(f"{stat}_{m}"))
            whole = whole.withColumn(f"{stat}_{m}", F.when(some, value))
    whole.select(*CORRECTED_SCHEMA.fieldNames()).write.parquet(f"{table}/states/{folder}")
    spark.createDataFrame([(d,) for d in days], LEDGER_SCHEMA).coalesce(1).write.parquet(f"{table}/days/{folder}")
    commit(spark, table, len(folders) + 1, folder)
    return len(days)


def merge_corrections_by_day(spark: SparkSession, grid: DataFrame, table: str) -> None:
    """Merge stored readings into the corrected state, landing day by landing day; days of one year share a merge."""
    timed = current_rows(grid)
    years = sorted((r[0] for r in timed.select(F.year("ingested_at")).distinct().collect()), key=lambda y: (y is not None, y))
    for year in years:
        merge_corrections(spark, timed.where(F.year("ingested_at").eqNullSafe(F.lit(year))), table)


# Yearly backfill ------------------------------------------------------------------------------

YEARLY_SCHEMA = T.StructType(
    [T.StructField(S.COUNTRY, T.StringType())]
    + [T.StructField(f"{s}_{m}", T.DoubleType()) for m in S.MEASURES for s in ("min", "max", "avg")]
    + [T.StructField(S.YEAR, T.IntegerType())]
)


def committed_years(spark: SparkSession, table: str) -> set[str]:
    committed = commits(spark, table)
    if committed is None:
        return set()
    # One commit record per calendar year of the data.
    return {r[0] for r in committed.select("key").collect()}


def backfill_yearly(spark: SparkSession, readings: DataFrame, table: str, stop_after: int | None = None) -> list[str]:
    """Recompute yearly statistics one year at a time, ascending with the NULL year last.

    The readings are scanned once per run, into the mergeable monthly state
    (one row per country and month, bounded by the calendar), which is
    checkpointed to the shared folder.  Each year's statistics are then merged
    from that state, replace the year's own partition of the table at
    `table`/data, and are committed; a later run skips committed years.
    `stop_after` ends the run after that many years (a planned stop).
    Returns the years done now.
    """
    state = monthly_state(readings).checkpoint(eager=True)
    # Distinct years are bounded by the calendar span of the data.
    years = sorted({r[0] for r in state.select(S.YEAR).distinct().collect()}, key=lambda y: (y is None, y or 0))
    todo = ["null" if y is None else str(y) for y in years]
    done = committed_years(spark, table)
    ran = []
    for key in todo:
        if key in done:
            continue
        if stop_after is not None and len(ran) >= stop_after:
            break
        year = F.col(S.YEAR).isNull() if key == "null" else F.col(S.YEAR) == int(key)
        stats = yearly_stats_from_state(state.where(year))
        (
            stats.select(*YEARLY_SCHEMA.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(S.YEAR)
            .parquet(f"{table}/data")
        )
        commit(spark, table, len(done) + len(ran) + 1, key)
        ran.append(key)
    return ran


def read_backfill(spark: SparkSession, table: str) -> DataFrame:
    """The backfilled yearly statistics."""
    df = _read_or_none(spark, f"{table}/data", YEARLY_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], YEARLY_SCHEMA)
    return df.select(S.COUNTRY, S.YEAR, *[f"{s}_{m}" for m in S.MEASURES for s in ("min", "max", "avg")])


__all__ = [
    "backfill_yearly",
    "current_rows",
    "daily_states",
    "latest_rows",
    "merge_current",
    "merge_daily_states",
    "merge_state_batches",
    "read_backfill",
    "read_current",
    "read_state",
    "replaced_partitions",
    "upsert_in_batches",
]
