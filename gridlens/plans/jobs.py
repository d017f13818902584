"""End-to-end jobs: landing, cross-format checks, report publishing and dashboard refresh.

Each job reads its inputs once, keeps only the small aggregates in memory
while several outputs are written from them, and releases them at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.operators.corrections import corrected_readings, corrected_yearly
from gridlens.operators.normalize import combine, normalize_csv_headers, normalize_stored, normalize_text
from gridlens.operators.quality import rejection_reason
from gridlens.operators.ranking import top_k
from gridlens.operators.series import panel_points
from gridlens.operators.summaries import (
    finish_state,
    focus_monthly_means,
    merge_state,
    monthly_state,
    sort_yearly,
    yearly_stats,
    yearly_stats_from_state,
)
from gridlens.sources.files import (
    CSV_READ_OPTIONS,
    SUPPORTED_FORMATS,
    landed_format,
    read_csv,
    read_documents,
    read_format,
    write_csv,
    write_documents,
    write_format,
)

YEARLY_SCHEMA = T.StructType(
    [T.StructField(S.COUNTRY, T.StringType()), T.StructField(S.YEAR, T.IntegerType())]
    + [T.StructField(f"{s}_{m}", T.DoubleType()) for m in S.MEASURES for s in ("min", "max", "avg")]
)
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField(S.YEAR, T.IntegerType()),
        T.StructField(S.MONTH, T.IntegerType()),
        T.StructField(S.AVG_CARBON, T.DoubleType()),
        T.StructField(S.AVG_CFE, T.DoubleType()),
    ]
)
# Ascending order puts NULLs first in Spark.
YEARLY_ORDER = (S.COUNTRY, S.YEAR)

# Names of the four ranking results: lowest and highest carbon intensity,
# lowest and highest carbon-free share.
RANKINGS = {
    "ca": (S.AVG_CARBON, "lowest"),
    "cd": (S.AVG_CARBON, "highest"),
    "cfea": (S.AVG_CFE, "lowest"),
    "cfed": (S.AVG_CFE, "highest"),
}


# Landing ---------------------------------------------------------------------------------------

CSV_HEADERS = {
    S.TIME_COL: S.TIME_HEADER,
    S.COUNTRY_COL: S.COUNTRY_HEADER,
    S.CARBON_COL: S.CARBON_HEADER,
    S.CFE_COL: S.CFE_HEADER,
}


#: Names the folders of landed datasets.  The country itself stays in the files, since
#: a folder name cannot tell an empty text from NULL.
COUNTRY_FOLDER = "country_folder"


def csv_layout(grid: DataFrame) -> DataFrame:
    """Stored readings under the provider's CSV headers for time, country and both measures."""
    return grid.select(*[F.col(c).alias(CSV_HEADERS.get(c, c)) for c in grid.columns])


def landed_schema(fmt: str) -> T.StructType:
    """Schema of landed readings as each format names them."""
    if fmt == "csv":
        return T.StructType([T.StructField(CSV_HEADERS.get(f.name, f.name), f.dataType) for f in S.GRID_SCHEMA])
    return S.GRID_SCHEMA


#: Country files that a task keeps open at once when it copies landed files to another format.
OPEN_FILES = 100
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _written_unsorted(spark: SparkSession) -> Iterator[None]:
    """Tasks write to several country files at once, instead of sorting their rows by country first."""
    before = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, before)


def land(
    grid: DataFrame,
    root: str,
    formats: tuple[str, ...] = SUPPORTED_FORMATS,
    max_rows_per_file: int = 5_000_000,
) -> dict[str, str]:
    """Land readings as one dataset per country in each format under ``<root>/<format>``.

    Rows are rebalanced by country once: adaptive execution hash-partitions
    them, joins small countries into shared tasks and splits a country (or
    a group of identical copies) holding a large share of rows over several
    tasks.  The partitioning is deterministic, so a lost executor's share is
    simply recomputed.  Each task sorts its rows by (country, time), so every
    file holds one country's readings in time order (tight min/max statistics
    for later time filters).  The first format is written from that layout;
    the others are copied from the landed files, which are already one
    country per file, so the shuffle happens once and copies need no sort.
    CSV is stored with gzip, since as plain text it takes more room than all the
    rest together.  File sizes are bounded by `max_rows_per_file`.
    """
    spark = grid.sparkSession
    clustered = grid.hint("rebalance", S.COUNTRY_COL).sortWithinPartitions(S.COUNTRY_COL, S.TIME_COL)
    paths: dict[str, str] = {}
    source = clustered
    # Parquet goes first, since the other formats are cheapest to copy from it.
    for fmt in sorted(formats, key=lambda f: f != "parquet"):
        path = f"{root.rstrip('/')}/{fmt}"
        data = csv_layout(source) if fmt == "csv" else source
        data = data.withColumn(COUNTRY_FOLDER, F.col(CSV_HEADERS[S.COUNTRY_COL] if fmt == "csv" else S.COUNTRY_COL))
        how = {"partition_by": [COUNTRY_FOLDER], "max_rows_per_file": max_rows_per_file, "compression": "gzip" if fmt == "csv" else None}
        with nullcontext() if source is clustered else _written_unsorted(spark):
            write_format(data, path, fmt, **how)
        paths[fmt] = path
        if source is clustered and fmt != "csv":
            source = read_landed_format(spark, path, fmt)
    return paths


def read_landed_format(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read a landed dataset back under its own column names."""
    schema = landed_schema(fmt)
    # The folder column is named as text, so that its values are not taken for numbers or dates.
    with_folder = T.StructType([*schema, T.StructField(COUNTRY_FOLDER, T.StringType())])
    if fmt == "csv":
        df = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(with_folder).csv(path)
    else:
        df = read_format(spark, path, fmt, with_folder)
    return df.select(*[f.name for f in schema])


def land_formats(spark: SparkSession, grid: DataFrame, root: str) -> DataFrame:
    """Land in CSV, Avro and Parquet, then count the rows read back per format and country."""
    paths = land(grid, root)
    counts = [
        read_landed_format(spark, path, fmt)
        .groupBy(F.col(S.COUNTRY_COL).alias(S.COUNTRY))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(fmt).alias("format"), S.COUNTRY, "rows")
        for fmt, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Cross-format parity -------------------------------------------------------------------------


def _close(a: Column, b: Column, rel_tol: float) -> Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return both_null | (a.isNotNull() & b.isNotNull() & ((a == b) | near))


def mismatches(left: DataFrame, right: DataFrame, keys: tuple[str, ...], rel_tol: float = 1e-9) -> DataFrame:
    """Rows of either answer with no equal partner in the other.

    Keys are unique on both sides, so partners pair by a null-safe full outer
    join on the keys; values must agree within `rel_tol`, relative, and two
    NULLs agree.  Returns one row: (result_rows of `left`, mismatched_rows).
    """
    values = [c for c in left.columns if c not in keys]
    mine = left.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.col(v).alias(f"l_{v}") for v in values],
        F.lit(True).alias("_l"),
    )
    theirs = right.select(
        *[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
        *[F.col(v).alias(f"r_{v}") for v in values],
        F.lit(True).alias("_r"),
    )
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_k{i}").eqNullSafe(F.col(f"_r{i}"))
        cond = c if cond is None else cond & c
    joined = mine.join(theirs, cond, "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & _close(F.col(f"l_{v}"), F.col(f"r_{v}"), rel_tol)
    paired = F.col("_l").isNotNull() & F.col("_r").isNotNull() & same
    return joined.agg(
        F.count_if(F.col("_l").isNotNull()).alias("result_rows"),
        (F.count_if(F.col("_l").isNotNull() & ~paired) + F.count_if(F.col("_r").isNotNull() & ~paired)).alias("mismatched_rows"),
    )


def format_parity(spark: SparkSession, grid: DataFrame, root: str, focus: str = S.FOCUS_COUNTRY) -> DataFrame:
    """Land in every format, rerun the yearly and monthly queries on each, and count disagreements.

    Both queries of one input are merged from the same monthly state, which is
    checkpointed, so each format (and the direct input) is scanned once.
    """
    paths = land(grid, root)

    def answers_of(readings: DataFrame) -> dict[str, DataFrame]:
        state = monthly_state(readings).checkpoint()
        keys = (S.YEAR, S.MONTH)
        focus_state = state.where(F.col(S.COUNTRY) == F.lit(focus))
        return {
            "yearly_stats": yearly_stats_from_state(state),
            "monthly_means": finish_state(merge_state(focus_state, keys), keys, stats=("avg",)),
        }

    direct = answers_of(normalize_stored(grid))
    keys_of = {"yearly_stats": (S.COUNTRY, S.YEAR), "monthly_means": (S.YEAR, S.MONTH)}
    parts = []
    for fmt, path in paths.items():
        mine = answers_of(normalize_stored(read_landed_format(spark, path, fmt)))
        for query, keys in keys_of.items():
            expected = direct[query]
            parts.append(
                mismatches(mine[query], expected, keys).select(
                    F.lit(fmt).alias("format"), F.lit(query).alias("query"), "result_rows", "mismatched_rows"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Publishing ----------------------------------------------------------------------------------


def publish_yearly(
    stats: DataFrame, out: str, documents: str, fmt: str = "json", options: dict[str, str] | None = None
) -> None:
    """Yearly statistics as one ordered CSV file and as document collection query_1."""
    write_csv(stats, f"{out}/query_1", single_file=True, order_by=YEARLY_ORDER)
    write_documents(stats, "query_1", documents, fmt=fmt, options=options)


def publish_monthly(
    monthly: DataFrame, out: str, documents: str, k: int = 5, fmt: str = "json", options: dict[str, str] | None = None
) -> None:
    """Monthly means as CSV, the four top-k rankings as ordered CSV files, and collection query_2."""
    write_csv(monthly, f"{out}/query_2")
    for name, (metric, direction) in RANKINGS.items():
        ranked = top_k(monthly, metric, k, direction)
        write_csv(ranked, f"{out}/query_2_rankings/{name}", single_file=True, order_by=("rank",))
    write_documents(monthly, "query_2", documents, fmt=fmt, options=options)


def yearly_report(spark: SparkSession, readings: DataFrame, out: str) -> DataFrame:
    """Yearly statistics per country and year, published as CSV and documents, returned ordered."""
    stats = yearly_stats(readings).persist()
    publish_yearly(stats, out, f"{out}/documents")
    result = read_csv(spark, f"{out}/query_1", YEARLY_SCHEMA)
    stats.unpersist()
    return sort_yearly(result)


def monthly_report(spark: SparkSession, readings: DataFrame, out: str, focus: str = S.FOCUS_COUNTRY, k: int = 5) -> DataFrame:
    """Monthly means of the focus country with four top-k rankings, published as CSV and documents."""
    monthly = focus_monthly_means(readings, focus).persist()
    publish_monthly(monthly, out, f"{out}/documents", k)
    monthly.unpersist()
    return read_documents(spark, "query_2", MONTHLY_SCHEMA, f"{out}/documents")


def publish_report(spark: SparkSession, delivered: DataFrame, out: str, focus: str = S.FOCUS_COUNTRY, k: int = 5) -> DataFrame:
    """From delivered CSV text: yearly statistics of every country and the focus country's
    monthly means and rankings, all published; returns the yearly statistics read back."""
    stats, monthly, state = yearly_and_focus_monthly(normalize_text(delivered), focus)
    stats, monthly = stats.persist(), monthly.persist()
    publish_yearly(stats, out, f"{out}/documents")
    publish_monthly(monthly, out, f"{out}/documents", k)
    for cached in (stats, monthly, state):
        cached.unpersist()
    return read_csv(spark, f"{out}/query_1", YEARLY_SCHEMA)


def load_landed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Readings of landed CSV, Avro and Parquet files in the common schema, each read by its extension."""
    by_format: dict[str, list[str]] = {}
    for path in paths:
        by_format.setdefault(landed_format(path), []).append(path)
    read = {fmt: read_format(spark, files, fmt) for fmt, files in by_format.items()}
    return combine(*[normalize_csv_headers(df) if fmt == "csv" else normalize_stored(df) for fmt, df in read.items()])


def report_from_files(
    spark: SparkSession,
    paths: list[str],
    out: str,
    focus: str = S.FOCUS_COUNTRY,
    k: int = 5,
    document_format: str = "json",
    document_options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the whole report from landed files below `out`, and return all its CSV results.

    Both document collections go to the store that `document_format` and
    `document_options` name, by default JSON folders below `out`/documents.
    """
    stats, monthly, state = yearly_and_focus_monthly(load_landed(spark, paths), focus)
    stats, monthly = stats.persist(), monthly.persist()
    publish_yearly(stats, out, f"{out}/documents", document_format, document_options)
    publish_monthly(monthly, out, f"{out}/documents", k, document_format, document_options)
    for cached in (stats, monthly, state):
        cached.unpersist()
    return read_report(spark, out)


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """Every published CSV result, named in `result`; columns that a result lacks are NULL."""
    ranking = T.StructType([T.StructField("rank", T.IntegerType()), *MONTHLY_SCHEMA])
    results = {"query_1": read_csv(spark, f"{out}/query_1", YEARLY_SCHEMA), "query_2": read_csv(spark, f"{out}/query_2", MONTHLY_SCHEMA)}
    results |= {name: read_csv(spark, f"{out}/query_2_rankings/{name}", ranking) for name in RANKINGS}
    named = [df.select(F.lit(name).alias("result"), "*") for name, df in results.items()]
    statistics = [f.name for f in YEARLY_SCHEMA if f.name not in (S.COUNTRY, S.YEAR)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(
        "result", "rank", S.COUNTRY, S.YEAR, S.MONTH, *statistics
    )


def corrected_yearly_report(spark: SparkSession, grid: DataFrame, out: str) -> DataFrame:
    """Write corrected readings to `out`/readings and their yearly statistics as CSV; returns the latter."""
    corrected_readings(grid).write.mode("overwrite").parquet(f"{out}/readings")
    report = corrected_yearly(spark.read.parquet(f"{out}/readings"), grid)
    write_csv(report, f"{out}/yearly")
    return read_csv(spark, f"{out}/yearly", report.schema)


def yearly_and_focus_monthly(readings: DataFrame, focus: str = S.FOCUS_COUNTRY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Yearly statistics of every country and the focus country's monthly means from one scan.

    The readings are reduced once to the mergeable monthly state per
    (country, year, month) -- a few rows per country and month however large
    the input -- which is kept in memory; both results are merged from it.
    Returns (yearly, monthly, state); unpersist the state when done.
    """
    state = monthly_state(readings).persist()
    yearly = yearly_stats_from_state(state)
    keys = (S.YEAR, S.MONTH)
    focus_state = state.where(F.col(S.COUNTRY) == F.lit(focus))
    monthly = finish_state(merge_state(focus_state, keys), keys, stats=("avg",))
    return yearly, monthly, state


def dashboard_refresh(readings: DataFrame, panels: DataFrame, focus: str = S.FOCUS_COUNTRY) -> DataFrame:
    """Every panel's chart points from the yearly (query_1) and focus monthly (query_2) results,
    both merged from one monthly state of the readings."""
    # Checkpointed, since both answers would else scan the readings, each with its own filter.
    state = monthly_state(readings).checkpoint()
    keys = (S.YEAR, S.MONTH)
    focus_state = state.where(F.col(S.COUNTRY) == F.lit(focus))
    monthly = finish_state(merge_state(focus_state, keys), keys, stats=("avg",))
    return panel_points(panels, yearly_stats_from_state(state), monthly)



def quarantine(delivered: DataFrame, readings_table: str, quarantine_table: str) -> None:
    """Validate delivered CSV text: good rows to `readings_table` normalised, bad rows with
    their reason to `quarantine_table`, every input row in exactly one of them.

    The text is read once for each table, so none of it has to be kept in between.
    """
    tagged = delivered.withColumn("reason", rejection_reason())
    normalize_text(tagged.where(F.col("reason").isNull())).write.mode("overwrite").parquet(readings_table)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_table)
