"""Named queries over a folder of readings tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``grid_readings``, ``csv_readings``, ``landing_log``, ``dataset_plan``,
``dashboard_panels``) and returns a DataFrame.  Queries that write files
(sinks, landing, reports) write below a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens import schema as S
from gridlens.functions import (
    month_of,
    month_start,
    parse_date_text,
    parse_measure,
    year_of,
    year_start,
)
from gridlens.operators import corrections as K
from gridlens.operators import feeds as D
from gridlens.operators import landing as L
from gridlens.operators import normalize as N
from gridlens.operators import quality as Q
from gridlens.operators import ranking as R
from gridlens.operators import recovery as X
from gridlens.operators import series as V
from gridlens.operators import summaries as A
from gridlens.operators import upsert as U
from gridlens.operators.forecast import hourly_forecast
from gridlens.plans import jobs as J
from gridlens.session import job_folder
from gridlens.sources import files as IO


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return IO.read_table(spark, root, "grid_readings")


def _csv(spark: SparkSession, root: str) -> DataFrame:
    return IO.read_table(spark, root, "csv_readings")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return N.normalize_stored(_grid(spark, root))


def _focus_monthly(spark: SparkSession, root: str) -> DataFrame:
    return A.focus_monthly_means(_readings(spark, root))


# Sources and landing ------------------------------------------------------------------------


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings with their stored schema."""
    return IO.read_parquet(spark, f"{root.rstrip('/')}/grid_readings.parquet")


def scan_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """The reader each landed file's extension selects (NULL when unsupported)."""
    return L.file_readers(IO.read_table(spark, root, "landing_log"))


def land_formats(spark: SparkSession, root: str) -> DataFrame:
    """Land readings per country in CSV, Avro and Parquet; rows read back per format and country."""
    return J.land_formats(spark, _grid(spark, root), job_folder(spark, "land_formats"))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether every planned (country, format) dataset landed; unplanned landings flagged."""
    return L.landing_audit(IO.read_table(spark, root, "landing_log"), IO.read_table(spark, root, "dataset_plan"))


def landing_retries(spark: SparkSession, root: str) -> DataFrame:
    """Files landed more than once."""
    return L.landing_retries(IO.read_table(spark, root, "landing_log"))


def format_parity(spark: SparkSession, root: str) -> DataFrame:
    """Answers of the yearly and monthly queries per storage format against the direct answer."""
    return J.format_parity(spark, _grid(spark, root), job_folder(spark, "format_parity"))


# Sinks --------------------------------------------------------------------------------------


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics written as CSV over an earlier publish of the same folder, read back."""
    stats = A.yearly_stats(_readings(spark, root))
    out = job_folder(spark, "sink_csv")
    IO.write_csv(stats.where(F.col(S.YEAR).isNull() | (F.col(S.YEAR) % 2 == 0)), out)
    IO.write_csv(stats, out, mode="overwrite")
    return IO.read_csv(spark, out, J.YEARLY_SCHEMA)


def sink_single_csv(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics as exactly one ordered CSV file, read back with each row's line number."""
    out = job_folder(spark, "sink_single_csv")
    stats = A.yearly_stats(_readings(spark, root))
    IO.write_csv(stats, out, single_file=True, order_by=J.YEARLY_ORDER)
    # The file is small (one row per country and year); reading it as one
    # partition keeps its line order.
    back = IO.read_csv(spark, out, J.YEARLY_SCHEMA).coalesce(1)
    numbered = back.select(F.monotonically_increasing_id().alias("_pos"), "*")
    return numbered.select(
        F.row_number().over(Window.orderBy("_pos")).cast("bigint").alias("line"),
        *J.YEARLY_SCHEMA.fieldNames(),
    )


def sink_documents(spark: SparkSession, root: str) -> DataFrame:
    """Focus monthly means written twice to collection query_2 in overwrite mode, read back."""
    out = job_folder(spark, "sink_documents")
    monthly = _focus_monthly(spark, root)
    IO.write_documents(monthly, "query_2", out)
    IO.write_documents(monthly, "query_2", out, mode="overwrite")
    return IO.read_documents(spark, "query_2", J.MONTHLY_SCHEMA, out)


def publish_report(spark: SparkSession, root: str) -> DataFrame:
    """The full report from delivered CSV text; returns the published yearly statistics."""
    return J.publish_report(spark, _csv(spark, root), job_folder(spark, "publish_report"))


def yearly_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics published as ordered CSV and collection query_1."""
    return J.yearly_report(spark, _readings(spark, root), job_folder(spark, "yearly_report"))


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Focus monthly means with four rankings, published as CSV and collection query_2."""
    return J.monthly_report(spark, _readings(spark, root), job_folder(spark, "monthly_report"))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Chart points of every dashboard panel."""
    return J.dashboard_refresh(_readings(spark, root), IO.read_table(spark, root, "dashboard_panels"))


def corrected_yearly_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly report from current readings with united country names, beside the means of all rows."""
    return J.corrected_yearly_report(spark, _grid(spark, root), job_folder(spark, "corrected_yearly_report"))


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Yearly means per country as known at the start of every month."""
    return K.yearly_revisions(_grid(spark, root))


def complete_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Both measures for every hour of each zone, missing hours filled and marked."""
    return K.complete_hours(_grid(spark, root))


def hourly_carbon_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Carbon intensity of every country for each hour of 2024, from what had landed before."""
    return hourly_forecast(_grid(spark, root), 2024)


def suspect_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings far from the median of their zone's month."""
    return K.suspect_readings(_grid(spark, root))


# Normalising and scalar functions -----------------------------------------------------------


def normalize_csv(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV text in the common reading schema."""
    return N.normalize_text(_csv(spark, root))


def normalize_sanitized(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings in the common reading schema, values as stored."""
    return _readings(spark, root)


def cast_measure(spark: SparkSession, root: str) -> DataFrame:
    """Measure text beside its number; bad text gives NULL."""
    return _csv(spark, root).select(
        F.col("carbon_intensity_direct").alias("ci_text"),
        F.col("cfe_percentage").alias("cfe_text"),
        parse_measure("carbon_intensity_direct").alias(S.CARBON),
        parse_measure("cfe_percentage").alias(S.CFE),
    )


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Time text beside its calendar date; text without a valid date gives NULL."""
    return _csv(spark, root).select(
        F.col("datetime_utc").alias("datetime_text"), parse_date_text("datetime_utc").alias("date")
    )


def extract_year(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's time and calendar year."""
    return _grid(spark, root).select(F.col(S.TIME_COL).alias(S.TS), year_of(S.TIME_COL).alias(S.YEAR))


def extract_month(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's time and calendar month."""
    return _grid(spark, root).select(F.col(S.TIME_COL).alias(S.TS), month_of(S.TIME_COL).alias(S.MONTH))


def year_start_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct years of the readings with the chart time of their first instant."""
    years = _grid(spark, root).select(year_of(S.TIME_COL).alias(S.YEAR)).where(F.col(S.YEAR).isNotNull()).distinct()
    return years.select(S.YEAR, year_start(S.YEAR).alias("year_start"))


def month_start_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (year, month) pairs with the chart time of the month's first instant."""
    months = (
        _grid(spark, root)
        .select(year_of(S.TIME_COL).alias(S.YEAR), month_of(S.TIME_COL).alias(S.MONTH))
        .where(F.col(S.YEAR).isNotNull())
        .distinct()
    )
    return months.select(S.YEAR, S.MONTH, month_start(S.YEAR, S.MONTH).alias("month_start"))


def union_entities(spark: SparkSession, root: str) -> DataFrame:
    """Both deliveries normalised and appended, each row tagged with its source."""
    return N.combine_tagged(grid=_readings(spark, root), csv=N.normalize_text(_csv(spark, root)))


def filter_entity(spark: SparkSession, root: str) -> DataFrame:
    """Normalised readings of the two dashboard countries, by exact name."""
    return N.keep_countries(_readings(spark, root), S.DASHBOARD_COUNTRIES)


def filter_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Focus monthly means as a chart series, restricted to 2022-01 through 2023-12."""
    monthly = _focus_monthly(spark, root)
    points = monthly.where(F.col(S.YEAR).isNotNull() & F.col(S.MONTH).isNotNull()).select(
        month_start(S.YEAR, S.MONTH).alias("timestamp"), S.AVG_CARBON, S.AVG_CFE
    )
    return V.within(points, "2022-01-01 00:00:00", "2023-12-01 00:00:00")


def project_series(spark: SparkSession, root: str) -> DataFrame:
    """Yearly results reduced to chart points: country, year start, mean CFE."""
    return V.yearly_series(A.yearly_stats(_readings(spark, root)), S.AVG_CFE)


# Aggregations -------------------------------------------------------------------------------


def yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean of both measures per country and year."""
    return A.yearly_stats(_readings(spark, root))


def sort_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics in (country, year) order with their 1-based position."""
    stats = A.yearly_stats(_readings(spark, root))
    # One row per country and year, so numbering them in one ordered partition is cheap.
    order = Window.orderBy(*J.YEARLY_ORDER)
    return stats.select(F.row_number().over(order).cast("bigint").alias("position"), *stats.columns)


def monthly_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of both measures per year and month for the focus country."""
    return _focus_monthly(spark, root)


def monthly_means_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean of both measures per country, year and month."""
    return A.monthly_means(_readings(spark, root), (S.COUNTRY, S.YEAR, S.MONTH))


def monthly_state(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable min, max, sum and count of each measure per country, year and month."""
    return A.monthly_state(_readings(spark, root))


def yearly_stats_merged(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics from monthly states merged to years."""
    return A.yearly_stats_from_state(A.monthly_state(_readings(spark, root)))


def monthly_means_merged(spark: SparkSession, root: str) -> DataFrame:
    """Focus monthly means from per-landing-day sum and count states, merged."""
    grid = _grid(spark, root).where(F.col(S.COUNTRY_COL) == S.FOCUS_COUNTRY)
    readings = N.normalize_stored(grid, extra={"ingested_at": S.INGESTED_COL})
    return A.monthly_means_from_batches(readings, F.to_date("ingested_at"))


def zone_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count and yearly statistics per grid zone."""
    readings = N.normalize_stored(_grid(spark, root), extra={"zone_id": S.ZONE_ID_COL})
    return A.summarize(readings, ("zone_id", S.YEAR), row_count="readings")


def yearly_stats_window(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics over readings from 2022-07-01 up to 2023-07-01."""
    grid = N.keep_period(_grid(spark, root), "2022-07-01 00:00:00", "2023-07-01 00:00:00", S.TIME_COL)
    return A.yearly_stats(N.normalize_stored(grid))


def yearly_stats_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics over both deliveries appended."""
    both = N.combine(_readings(spark, root), N.normalize_text(_csv(spark, root)))
    return A.yearly_stats(both)


def yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Yearly means beside the previous year's, with the change."""
    return A.yearly_change(_readings(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and means per country and UTC hour of day."""
    return A.hour_of_day_profile(_readings(spark, root))


def approx_yearly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of carbon intensity per country and year."""
    return A.approx_quantiles(_readings(spark, root), (S.COUNTRY, S.YEAR), S.CARBON)


def approx_distinct_hours(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reported hours per country and year."""
    grid = _grid(spark, root).where(F.col(S.TIME_COL).isNotNull())
    return A.approx_distinct(N.normalize_stored(grid), (S.COUNTRY, S.YEAR), S.TS)


# Rankings -----------------------------------------------------------------------------------


def _focus_top(spark: SparkSession, root: str, metric: str, direction: str) -> DataFrame:
    return R.top_k(_focus_monthly(spark, root), metric, 5, direction).select(
        F.col("rank").cast("int"), S.YEAR, S.MONTH, S.AVG_CARBON, S.AVG_CFE
    )


def top_carbon(spark: SparkSession, root: str) -> DataFrame:
    """Five focus-country months of highest mean carbon intensity."""
    return _focus_top(spark, root, S.AVG_CARBON, "highest")


def bottom_carbon(spark: SparkSession, root: str) -> DataFrame:
    """Five focus-country months of lowest mean carbon intensity."""
    return _focus_top(spark, root, S.AVG_CARBON, "lowest")


def top_cfe(spark: SparkSession, root: str) -> DataFrame:
    """Five focus-country months of highest mean carbon-free share."""
    return _focus_top(spark, root, S.AVG_CFE, "highest")


def bottom_cfe(spark: SparkSession, root: str) -> DataFrame:
    """Five focus-country months of lowest mean carbon-free share."""
    return _focus_top(spark, root, S.AVG_CFE, "lowest")


def extremes(spark: SparkSession, root: str) -> DataFrame:
    """All four top-5 focus-country month rankings from one monthly aggregate."""
    return R.extremes(_focus_monthly(spark, root))


def extremes_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The four top-5 month rankings of every country."""
    monthly = A.monthly_means(_readings(spark, root), (S.COUNTRY, S.YEAR, S.MONTH))
    return R.extremes(monthly, by=(S.COUNTRY,))


def peak_month_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per country and year, the month of highest mean carbon intensity."""
    monthly = A.monthly_means(_readings(spark, root), (S.COUNTRY, S.YEAR, S.MONTH))
    monthly = monthly.where(F.col(S.COUNTRY).isNotNull() & F.col(S.YEAR).isNotNull() & F.col(S.MONTH).isNotNull())
    return R.peak_per_group(monthly, (S.COUNTRY, S.YEAR), S.AVG_CARBON, (S.MONTH,)).select(
        S.COUNTRY, S.YEAR, S.MONTH, S.AVG_CARBON, S.AVG_CFE
    )


def lowest_carbon_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the ten hours of lowest mean carbon intensity."""
    grid = _grid(spark, root).where(
        F.col(S.COUNTRY_COL).isNotNull() & F.col(S.TIME_COL).isNotNull() & F.col(S.CARBON_COL).isNotNull()
    )
    hourly = N.normalize_stored(grid).groupBy(S.COUNTRY, S.TS).agg(F.avg(S.CARBON).alias(S.AVG_CARBON))
    ranked = R.rank_within(hourly, (S.COUNTRY,), S.AVG_CARBON, 10, "lowest", (S.TS,))
    return ranked.select(S.COUNTRY, F.col("rank").cast("int"), S.TS, S.AVG_CARBON)


def top_months_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten country-months of highest mean carbon intensity."""
    monthly = A.monthly_means(_readings(spark, root), (S.COUNTRY, S.YEAR, S.MONTH))
    ranked = R.top_k(
        monthly, S.AVG_CARBON, 10, "highest",
        ties=(S.COUNTRY, S.YEAR, S.MONTH), required=(S.COUNTRY, S.YEAR, S.MONTH),
    )
    return ranked.select(F.col("rank").cast("int"), S.COUNTRY, S.YEAR, S.MONTH, S.AVG_CARBON, S.AVG_CFE)


# Chart series -------------------------------------------------------------------------------


def _dashboard_yearly(spark: SparkSession, root: str) -> DataFrame:
    readings = N.keep_countries(_readings(spark, root), S.DASHBOARD_COUNTRIES)
    return A.yearly_stats(readings)


def series_yearly_cfe(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean CFE points of the two dashboard countries."""
    return V.yearly_series(_dashboard_yearly(spark, root), S.AVG_CFE, S.DASHBOARD_COUNTRIES)


def series_yearly_carbon(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean carbon intensity points of the two dashboard countries."""
    return V.yearly_series(_dashboard_yearly(spark, root), S.AVG_CARBON, S.DASHBOARD_COUNTRIES)


def series_monthly_cfe(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean CFE points of the focus country."""
    return V.monthly_series(_focus_monthly(spark, root), S.AVG_CFE)


def series_monthly_carbon(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean carbon intensity points of the focus country."""
    return V.monthly_series(_focus_monthly(spark, root), S.AVG_CARBON)


def series_compare(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean carbon intensity of the two dashboard countries side by side."""
    points = V.yearly_series(_dashboard_yearly(spark, root), S.AVG_CARBON, S.DASHBOARD_COUNTRIES)
    return V.side_by_side(points, S.AVG_CARBON, S.DASHBOARD_COUNTRIES)


def series_monthly_compare(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean CFE of the two dashboard countries side by side."""
    readings = N.keep_countries(_readings(spark, root), S.DASHBOARD_COUNTRIES)
    monthly = A.monthly_means(readings, (S.COUNTRY, S.YEAR, S.MONTH)).where(
        F.col(S.YEAR).isNotNull() & F.col(S.MONTH).isNotNull()
    )
    points = monthly.select(S.COUNTRY, month_start(S.YEAR, S.MONTH).alias("timestamp"), S.AVG_CFE)
    return V.side_by_side(points, S.AVG_CFE, S.DASHBOARD_COUNTRIES)


# Data quality -------------------------------------------------------------------------------


def reading_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing and estimated values, and zones per country and year."""
    return Q.reading_quality(_grid(spark, root))


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and restated hours per zone."""
    return Q.duplicate_readings(_grid(spark, root))


def hourly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's hours with a reading, per zone."""
    return Q.hourly_coverage(_grid(spark, root))


def country_spelling_report(spark: SparkSession, root: str) -> DataFrame:
    """Country spellings that differ only in case or surrounding spaces."""
    return Q.country_spellings(_grid(spark, root))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings landing more than a week late, per country and month."""
    return Q.late_arrivals(_grid(spark, root))


def quarantine_bad_readings(spark: SparkSession, root: str) -> DataFrame:
    """Bad delivered rows with their reason; good rows land normalised beside them."""
    out = job_folder(spark, "quarantine_bad_readings")
    J.quarantine(_csv(spark, root), f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Bad delivered rows that could be repaired and loaded, with the reason that they were set aside for."""
    table = job_folder(spark, "quarantine_recovery")
    delivered = _csv(spark, root)
    J.quarantine(delivered, f"{table}/readings", f"{table}/quarantine")
    X.recover(spark, delivered, table)
    return X.read_recovered(spark, table)


def report_without_feed(spark: SparkSession, root: str) -> DataFrame:
    """Yearly means per country with all feeds, and without each one."""
    return D.yearly_without_feed(_grid(spark, root))


def similar_zones(spark: SparkSession, root: str) -> DataFrame:
    """For each zone the five whose monthly carbon intensity moves most like its own."""
    return D.similar_zones(_grid(spark, root))


# Stored tables kept current ------------------------------------------------------------------


def readings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current readings, one row per zone and hour, merged batch by batch of landing year."""
    table = job_folder(spark, "readings_upsert")
    grid = _grid(spark, root)
    U.upsert_in_batches(spark, grid, table)
    return U.read_current(spark, table)


def monthly_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stored monthly state after merging every landing day's readings."""
    table = job_folder(spark, "monthly_state_upsert")
    U.merge_daily_states(spark, _grid(spark, root), table)
    return U.read_state(spark, table)


def state_with_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Stored monthly state per country in which restated readings replace the old ones."""
    table = job_folder(spark, "state_with_corrections")
    U.merge_corrections_by_day(spark, _grid(spark, root), table)
    return U.read_corrected_state(spark, table)


def yearly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics recomputed year by year into a stored table."""
    table = job_folder(spark, "yearly_backfill")
    U.backfill_yearly(spark, _readings(spark, root), table)
    return U.read_backfill(spark, table)


def zone_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of missing hours between readings, per zone."""
    return Q.zone_gaps(_grid(spark, root))


def restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """How restated zone-hours changed from their first to their latest landing."""
    return Q.restatement_changes(_grid(spark, root))


def estimated_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Estimated rows and their share per country, year and estimation method."""
    return Q.estimated_share(_grid(spark, root))


def zone_monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's hours with a reading, per zone."""
    return Q.zone_monthly_coverage(_grid(spark, root))


def cleanest_window_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day, the start of the four cleanest consecutive hours."""
    grid = _grid(spark, root).where(
        F.col(S.COUNTRY_COL).isNotNull() & F.col(S.TIME_COL).isNotNull() & F.col(S.CARBON_COL).isNotNull()
    )
    hourly = N.normalize_stored(grid).groupBy(S.COUNTRY, S.TS).agg(F.avg(S.CARBON).alias(S.AVG_CARBON))
    return R.cleanest_windows(hourly)
