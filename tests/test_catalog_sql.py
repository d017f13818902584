"""Every named query with reference SQL returns the same table as that SQL.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from gridlens.plans import catalog as C
from gridlens.plans import catalog_sql as Q
from tests.conftest import assert_same_table, duck

CASES = {
    "yearly_stats": (C.yearly_stats, Q.YEARLY_STATS_SQL),
    "sort_yearly": (C.sort_yearly, Q.SORT_YEARLY_SQL),
    "monthly_means": (C.monthly_means, Q.MONTHLY_MEANS_SQL),
    "monthly_means_by_country": (C.monthly_means_by_country, Q.MONTHLY_MEANS_BY_COUNTRY_SQL),
    "monthly_state": (C.monthly_state, Q.MONTHLY_STATE_SQL),
    "yearly_stats_merged": (C.yearly_stats_merged, Q.YEARLY_STATS_SQL),
    "monthly_means_merged": (C.monthly_means_merged, Q.MONTHLY_MEANS_SQL),
    "zone_yearly_stats": (C.zone_yearly_stats, Q.ZONE_YEARLY_STATS_SQL),
    "yearly_stats_window": (C.yearly_stats_window, Q.YEARLY_STATS_WINDOW_SQL),
    "yearly_stats_all_sources": (C.yearly_stats_all_sources, Q.YEARLY_STATS_ALL_SOURCES_SQL),
    "yearly_change": (C.yearly_change, Q.YEARLY_CHANGE_SQL),
    "hour_of_day_profile": (C.hour_of_day_profile, Q.HOUR_OF_DAY_PROFILE_SQL),
    "normalize_csv": (C.normalize_csv, Q.NORMALIZE_CSV_SQL),
    "normalize_sanitized": (C.normalize_sanitized, Q.NORMALIZE_SANITIZED_SQL),
    "cast_measure": (C.cast_measure, Q.CAST_MEASURE_SQL),
    "parse_date": (C.parse_date, Q.PARSE_DATE_SQL),
    "extract_year": (C.extract_year, Q.EXTRACT_YEAR_SQL),
    "extract_month": (C.extract_month, Q.EXTRACT_MONTH_SQL),
    "year_start": (C.year_start_query, Q.YEAR_START_SQL),
    "month_start": (C.month_start_query, Q.MONTH_START_SQL),
    "union_entities": (C.union_entities, Q.UNION_ENTITIES_SQL),
    "filter_entity": (C.filter_entity, Q.FILTER_ENTITY_SQL),
    "filter_time_range": (C.filter_time_range, Q.FILTER_TIME_RANGE_SQL),
    "project_series": (C.project_series, Q.PROJECT_SERIES_SQL),
    "series_yearly_cfe": (C.series_yearly_cfe, Q.SERIES_YEARLY_CFE_SQL),
    "series_yearly_carbon": (C.series_yearly_carbon, Q.SERIES_YEARLY_CARBON_SQL),
    "series_monthly_cfe": (C.series_monthly_cfe, Q.SERIES_MONTHLY_CFE_SQL),
    "series_monthly_carbon": (C.series_monthly_carbon, Q.SERIES_MONTHLY_CARBON_SQL),
    "series_compare": (C.series_compare, Q.SERIES_COMPARE_SQL),
    "series_monthly_compare": (C.series_monthly_compare, Q.SERIES_MONTHLY_COMPARE_SQL),
    "top_carbon": (C.top_carbon, Q.TOP_CARBON_SQL),
    "bottom_carbon": (C.bottom_carbon, Q.BOTTOM_CARBON_SQL),
    "top_cfe": (C.top_cfe, Q.TOP_CFE_SQL),
    "bottom_cfe": (C.bottom_cfe, Q.BOTTOM_CFE_SQL),
    "extremes": (C.extremes, Q.EXTREMES_SQL),
    "extremes_by_country": (C.extremes_by_country, Q.EXTREMES_BY_COUNTRY_SQL),
    "peak_month_per_year": (C.peak_month_per_year, Q.PEAK_MONTH_PER_YEAR_SQL),
    "lowest_carbon_hours": (C.lowest_carbon_hours, Q.LOWEST_CARBON_HOURS_SQL),
    "top_months_all_countries": (C.top_months_all_countries, Q.TOP_MONTHS_ALL_COUNTRIES_SQL),
    "reading_quality_report": (C.reading_quality_report, Q.READING_QUALITY_REPORT_SQL),
    "duplicate_readings_report": (C.duplicate_readings_report, Q.DUPLICATE_READINGS_REPORT_SQL),
    "hourly_coverage": (C.hourly_coverage, Q.HOURLY_COVERAGE_SQL),
    "country_spelling_report": (C.country_spelling_report, Q.COUNTRY_SPELLING_REPORT_SQL),
    "late_arrivals_report": (C.late_arrivals_report, Q.LATE_ARRIVALS_REPORT_SQL),
    "quarantine_bad_readings": (C.quarantine_bad_readings, Q.QUARANTINE_BAD_READINGS_SQL),
    "quarantine_recovery": (C.quarantine_recovery, Q.QUARANTINE_RECOVERY_SQL),
    "report_without_feed": (C.report_without_feed, Q.REPORT_WITHOUT_FEED_SQL),
    "similar_zones": (C.similar_zones, Q.SIMILAR_ZONES_SQL),
    "scan_parquet": (C.scan_parquet, Q.SCAN_PARQUET_SQL),
    "scan_by_extension": (C.scan_by_extension, Q.SCAN_BY_EXTENSION_SQL),
    "landing_audit": (C.landing_audit, Q.LANDING_AUDIT_SQL),
    "landing_retries": (C.landing_retries, Q.LANDING_RETRIES_SQL),
    "dashboard_refresh": (C.dashboard_refresh, Q.DASHBOARD_REFRESH_SQL),
    "sink_csv": (C.sink_csv, Q.YEARLY_STATS_SQL),
    "sink_single_csv": (C.sink_single_csv, Q.SINK_SINGLE_CSV_SQL),
    "sink_documents": (C.sink_documents, Q.MONTHLY_MEANS_SQL),
    "publish_report": (C.publish_report, Q.PUBLISH_REPORT_SQL),
    "yearly_report": (C.yearly_report, Q.YEARLY_STATS_SQL),
    "monthly_report": (C.monthly_report, Q.MONTHLY_MEANS_SQL),
    "corrected_yearly_report": (C.corrected_yearly_report, Q.CORRECTED_YEARLY_REPORT_SQL),
    "report_revisions": (C.report_revisions, Q.REPORT_REVISIONS_SQL),
    "suspect_readings": (C.suspect_readings, Q.SUSPECT_READINGS_SQL),
    "readings_upsert": (C.readings_upsert, Q.READINGS_UPSERT_SQL),
    "state_with_corrections": (C.state_with_corrections, Q.STATE_WITH_CORRECTIONS_SQL),
    "monthly_state_upsert": (C.monthly_state_upsert, Q.MONTHLY_STATE_SQL),
    "yearly_backfill": (C.yearly_backfill, Q.YEARLY_STATS_SQL),
    "zone_gaps": (C.zone_gaps, Q.ZONE_GAPS_SQL),
    "restatement_changes": (C.restatement_changes, Q.RESTATEMENT_CHANGES_SQL),
    "estimated_share_report": (C.estimated_share_report, Q.ESTIMATED_SHARE_REPORT_SQL),
    "zone_monthly_coverage": (C.zone_monthly_coverage, Q.ZONE_MONTHLY_COVERAGE_SQL),
    "cleanest_window_per_day": (C.cleanest_window_per_day, Q.CLEANEST_WINDOW_PER_DAY_SQL),
}

SLOW = {"land_formats": (C.land_formats, Q.LAND_FORMATS_SQL), "format_parity": (C.format_parity, Q.FORMAT_PARITY_SQL)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_small(spark, small, name):
    query, sql = CASES[name]
    assert_same_table(query(spark, small).toPandas(), duck(small).execute(sql).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_odd(spark, odd, name):
    query, sql = CASES[name]
    assert_same_table(query(spark, odd).toPandas(), duck(odd).execute(sql).df())


@pytest.mark.parametrize("name", sorted(SLOW))
def test_landing_queries_match_sql(spark, odd, name):
    query, sql = SLOW[name]
    assert_same_table(query(spark, odd).toPandas(), duck(odd).execute(sql).df())


TIME_SENSITIVE = (
    "late_arrivals_report", "zone_gaps", "normalize_csv", "parse_date", "hour_of_day_profile",
    "monthly_means_merged", "monthly_state_upsert", "restatement_changes", "filter_time_range",
    "cleanest_window_per_day", "lowest_carbon_hours",
)


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_results_ignore_the_session_time_zone(spark, odd, name):
    query, sql = CASES[name]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = query(spark, odd).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_table(got, duck(odd).execute(sql).df())
