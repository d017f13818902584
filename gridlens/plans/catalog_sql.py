"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant computes the same table as the catalog function of the same
name, over the Parquet tables registered as views under their own names.
The tests run both and compare them.  Queries whose answer is approximate
(quantiles, distinct estimates) have no constant; their tests check bounds.
"""

# Unicode white space, as Java's (?U)\s and Python's str.strip see it.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _measure(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN CAST({t} AS DOUBLE) END"


def _utc_time(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z') "
        f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%S.%gZ') END"
    )


NORMALIZED_GRID = """
SELECT Datetime__UTC_ AS ts, Country AS country,
       Carbon_intensity_gCO_eq_kWh__direct_ AS carbon_intensity,
       Carbon_free_energy_percentage__CFE__ AS cfe,
       CAST(year(Datetime__UTC_) AS INTEGER) AS year,
       CAST(month(Datetime__UTC_) AS INTEGER) AS month
FROM grid_readings"""

NORMALIZED_CSV = f"""
SELECT ts, country, carbon_intensity, cfe,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
FROM (SELECT {_utc_time('datetime_utc')} AS ts, country,
             {_measure('carbon_intensity_direct')} AS carbon_intensity,
             {_measure('cfe_percentage')} AS cfe
      FROM csv_readings)"""

_YEARLY_AGGS = """
       min(carbon_intensity) AS min_carbon_intensity, max(carbon_intensity) AS max_carbon_intensity,
       avg(carbon_intensity) AS avg_carbon_intensity,
       min(cfe) AS min_cfe, max(cfe) AS max_cfe, avg(cfe) AS avg_cfe"""

YEARLY_STATS_SQL = f"""
SELECT country, year, {_YEARLY_AGGS}
FROM ({NORMALIZED_GRID}) GROUP BY country, year"""

MONTHLY_MEANS_SQL = f"""
SELECT year, month, avg(carbon_intensity) AS avg_carbon_intensity, avg(cfe) AS avg_cfe
FROM ({NORMALIZED_GRID}) WHERE country = 'Valmora' GROUP BY year, month"""

MONTHLY_MEANS_BY_COUNTRY_SQL = f"""
SELECT country, year, month, avg(carbon_intensity) AS avg_carbon_intensity, avg(cfe) AS avg_cfe
FROM ({NORMALIZED_GRID}) GROUP BY country, year, month"""

MONTHLY_STATE_SQL = f"""
SELECT country, year, month,
       min(carbon_intensity) AS min_carbon_intensity, max(carbon_intensity) AS max_carbon_intensity,
       sum(carbon_intensity) AS sum_carbon_intensity, count(carbon_intensity) AS count_carbon_intensity,
       min(cfe) AS min_cfe, max(cfe) AS max_cfe, sum(cfe) AS sum_cfe, count(cfe) AS count_cfe
FROM ({NORMALIZED_GRID}) GROUP BY country, year, month"""

SORT_YEARLY_SQL = f"""
SELECT row_number() OVER (ORDER BY country ASC NULLS FIRST, year ASC NULLS FIRST) AS position, *
FROM ({YEARLY_STATS_SQL})"""

SINK_SINGLE_CSV_SQL = SORT_YEARLY_SQL.replace("AS position", "AS line")

ZONE_YEARLY_STATS_SQL = f"""
SELECT Zone_Id AS zone_id, CAST(year(Datetime__UTC_) AS INTEGER) AS year, count(*) AS readings,
       min(Carbon_intensity_gCO_eq_kWh__direct_) AS min_carbon_intensity,
       max(Carbon_intensity_gCO_eq_kWh__direct_) AS max_carbon_intensity,
       avg(Carbon_intensity_gCO_eq_kWh__direct_) AS avg_carbon_intensity,
       min(Carbon_free_energy_percentage__CFE__) AS min_cfe,
       max(Carbon_free_energy_percentage__CFE__) AS max_cfe,
       avg(Carbon_free_energy_percentage__CFE__) AS avg_cfe
FROM grid_readings GROUP BY 1, 2"""

YEARLY_STATS_WINDOW_SQL = f"""
SELECT country, year, {_YEARLY_AGGS}
FROM ({NORMALIZED_GRID})
WHERE ts >= TIMESTAMP '2022-07-01 00:00:00' AND ts < TIMESTAMP '2023-07-01 00:00:00'
GROUP BY country, year"""

YEARLY_STATS_ALL_SOURCES_SQL = f"""
SELECT country, year, {_YEARLY_AGGS}
FROM ({NORMALIZED_GRID} UNION ALL {NORMALIZED_CSV}) GROUP BY country, year"""

PUBLISH_REPORT_SQL = f"""
SELECT country, year, {_YEARLY_AGGS}
FROM ({NORMALIZED_CSV}) GROUP BY country, year"""

YEARLY_CHANGE_SQL = f"""
WITH m AS (SELECT country, year, avg(carbon_intensity) AS a, avg(cfe) AS c
           FROM ({NORMALIZED_GRID}) WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT m.country, m.year, m.a AS avg_carbon_intensity, p.a AS prev_avg_carbon_intensity,
       m.a - p.a AS change_carbon_intensity, m.c AS avg_cfe, p.c AS prev_avg_cfe, m.c - p.c AS change_cfe
FROM m LEFT JOIN m p ON p.country = m.country AND p.year = m.year - 1"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT country, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings,
       avg(carbon_intensity) AS avg_carbon_intensity, avg(cfe) AS avg_cfe
FROM ({NORMALIZED_GRID}) WHERE ts IS NOT NULL GROUP BY 1, 2"""

NORMALIZE_SANITIZED_SQL = NORMALIZED_GRID
NORMALIZE_CSV_SQL = NORMALIZED_CSV

UNION_ENTITIES_SQL = f"""
SELECT 'grid' AS source, * FROM ({NORMALIZED_GRID})
UNION ALL SELECT 'csv' AS source, * FROM ({NORMALIZED_CSV})"""

FILTER_ENTITY_SQL = f"SELECT * FROM ({NORMALIZED_GRID}) WHERE country IN ('Valmora', 'Nordhavn')"

CAST_MEASURE_SQL = f"""
SELECT carbon_intensity_direct AS ci_text, cfe_percentage AS cfe_text,
       {_measure('carbon_intensity_direct')} AS carbon_intensity, {_measure('cfe_percentage')} AS cfe
FROM csv_readings"""

PARSE_DATE_SQL = r"""
SELECT datetime_utc AS datetime_text,
       CASE WHEN regexp_full_match(datetime_utc,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
            THEN CAST(try_strptime(substr(datetime_utc, 1, 10), '%Y-%m-%d') AS DATE) END AS date
FROM csv_readings"""

EXTRACT_YEAR_SQL = "SELECT Datetime__UTC_ AS ts, CAST(year(Datetime__UTC_) AS INTEGER) AS year FROM grid_readings"
EXTRACT_MONTH_SQL = "SELECT Datetime__UTC_ AS ts, CAST(month(Datetime__UTC_) AS INTEGER) AS month FROM grid_readings"

YEAR_START_SQL = """
SELECT DISTINCT CAST(year(Datetime__UTC_) AS INTEGER) AS year,
       make_timestamp(year(Datetime__UTC_), 1, 1, 0, 0, 0) AS year_start
FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL"""

MONTH_START_SQL = """
SELECT DISTINCT CAST(year(Datetime__UTC_) AS INTEGER) AS year, CAST(month(Datetime__UTC_) AS INTEGER) AS month,
       make_timestamp(year(Datetime__UTC_), month(Datetime__UTC_), 1, 0, 0, 0) AS month_start
FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL"""

FILTER_TIME_RANGE_SQL = f"""
SELECT make_timestamp(year, month, 1, 0, 0, 0) AS timestamp, avg_carbon_intensity, avg_cfe
FROM ({MONTHLY_MEANS_SQL})
WHERE year IS NOT NULL AND make_timestamp(year, month, 1, 0, 0, 0)
      BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2023-12-01 00:00:00'"""

PROJECT_SERIES_SQL = f"""
SELECT country, make_timestamp(year, 1, 1, 0, 0, 0) AS timestamp, avg_cfe
FROM ({YEARLY_STATS_SQL}) WHERE year IS NOT NULL"""

SERIES_YEARLY_CFE_SQL = PROJECT_SERIES_SQL + " AND country IN ('Valmora', 'Nordhavn')"

SERIES_YEARLY_CARBON_SQL = f"""
SELECT country, make_timestamp(year, 1, 1, 0, 0, 0) AS timestamp, avg_carbon_intensity
FROM ({YEARLY_STATS_SQL}) WHERE year IS NOT NULL AND country IN ('Valmora', 'Nordhavn')"""

SERIES_MONTHLY_CFE_SQL = f"""
SELECT make_timestamp(year, month, 1, 0, 0, 0) AS timestamp, avg_cfe
FROM ({MONTHLY_MEANS_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL"""

SERIES_MONTHLY_CARBON_SQL = f"""
SELECT make_timestamp(year, month, 1, 0, 0, 0) AS timestamp, avg_carbon_intensity
FROM ({MONTHLY_MEANS_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL"""

SERIES_COMPARE_SQL = f"""
SELECT make_timestamp(year, 1, 1, 0, 0, 0) AS timestamp,
       max(CASE WHEN country = 'Valmora' THEN avg_carbon_intensity END) AS Valmora,
       max(CASE WHEN country = 'Nordhavn' THEN avg_carbon_intensity END) AS Nordhavn
FROM ({YEARLY_STATS_SQL}) WHERE year IS NOT NULL AND country IN ('Valmora', 'Nordhavn') GROUP BY 1"""

SERIES_MONTHLY_COMPARE_SQL = f"""
SELECT make_timestamp(year, month, 1, 0, 0, 0) AS timestamp,
       max(CASE WHEN country = 'Valmora' THEN avg_cfe END) AS Valmora,
       max(CASE WHEN country = 'Nordhavn' THEN avg_cfe END) AS Nordhavn
FROM ({MONTHLY_MEANS_BY_COUNTRY_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL
  AND country IN ('Valmora', 'Nordhavn') GROUP BY 1"""


def _focus_rank(metric: str, direction: str) -> str:
    order = "DESC" if direction == "highest" else "ASC"
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {metric} {order}, year, month) AS INTEGER) AS rank,
         year, month, avg_carbon_intensity, avg_cfe
  FROM ({MONTHLY_MEANS_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL AND {metric} IS NOT NULL)
WHERE rank <= 5"""


TOP_CARBON_SQL = _focus_rank("avg_carbon_intensity", "highest")
BOTTOM_CARBON_SQL = _focus_rank("avg_carbon_intensity", "lowest")
TOP_CFE_SQL = _focus_rank("avg_cfe", "highest")
BOTTOM_CFE_SQL = _focus_rank("avg_cfe", "lowest")


def _extremes(source: str, by: str) -> str:
    parts = []
    for metric in ("avg_carbon_intensity", "avg_cfe"):
        for direction, order in (("highest", "DESC"), ("lowest", "ASC")):
            part = f"""
SELECT {by}'{metric}' AS metric, '{direction}' AS direction,
       CAST(row_number() OVER (PARTITION BY {by}1 ORDER BY {metric} {order}, year, month) AS INTEGER) AS rank,
       year, month, avg_carbon_intensity, avg_cfe
FROM ({source}) WHERE year IS NOT NULL AND month IS NOT NULL AND {metric} IS NOT NULL"""
            parts.append(part)
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE rank <= 5"


EXTREMES_SQL = _extremes(MONTHLY_MEANS_SQL, "")
EXTREMES_BY_COUNTRY_SQL = _extremes(
    f"SELECT * FROM ({MONTHLY_MEANS_BY_COUNTRY_SQL}) WHERE country IS NOT NULL", "country, "
).replace("PARTITION BY country, 1", "PARTITION BY country")

PEAK_MONTH_PER_YEAR_SQL = f"""
SELECT country, year, month, avg_carbon_intensity, avg_cfe FROM (
  SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY avg_carbon_intensity DESC, month) AS r
  FROM ({MONTHLY_MEANS_BY_COUNTRY_SQL})
  WHERE country IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND avg_carbon_intensity IS NOT NULL)
WHERE r = 1"""

LOWEST_CARBON_HOURS_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, ts, avg_carbon_intensity FROM (
  SELECT country, ts, avg_carbon_intensity,
         row_number() OVER (PARTITION BY country ORDER BY avg_carbon_intensity, ts) AS rank
  FROM (SELECT Country AS country, Datetime__UTC_ AS ts, avg(Carbon_intensity_gCO_eq_kWh__direct_) AS avg_carbon_intensity
        FROM grid_readings
        WHERE Country IS NOT NULL AND Datetime__UTC_ IS NOT NULL AND Carbon_intensity_gCO_eq_kWh__direct_ IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10"""

TOP_MONTHS_ALL_COUNTRIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_carbon_intensity DESC, country, year, month) AS INTEGER) AS rank,
         country, year, month, avg_carbon_intensity, avg_cfe
  FROM ({MONTHLY_MEANS_BY_COUNTRY_SQL})
  WHERE country IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND avg_carbon_intensity IS NOT NULL)
WHERE rank <= 10"""

READING_QUALITY_REPORT_SQL = """
SELECT Country AS country, CAST(year(Datetime__UTC_) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE Datetime__UTC_ IS NULL) AS null_time,
       count(*) FILTER (WHERE Carbon_intensity_gCO_eq_kWh__direct_ IS NULL) AS null_carbon_intensity,
       count(*) FILTER (WHERE Carbon_free_energy_percentage__CFE__ IS NULL) AS null_cfe,
       count(*) FILTER (WHERE Data_estimated) AS estimated_rows,
       count(DISTINCT Zone_Id) AS zones
FROM grid_readings GROUP BY 1, 2"""

DUPLICATE_READINGS_REPORT_SQL = """
WITH d AS (SELECT Zone_Id, count(*) AS n FROM grid_readings GROUP BY ALL),
     r AS (SELECT Zone_Id, count(*) AS rows FROM grid_readings GROUP BY 1),
     dist AS (SELECT Zone_Id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM grid_readings) GROUP BY 1),
     h AS (SELECT Zone_Id, count(*) AS restated_hours FROM (
             SELECT Zone_Id, Datetime__UTC_ FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL
             GROUP BY 1, 2 HAVING count(DISTINCT Ingested_at) > 1) GROUP BY 1)
SELECT r.Zone_Id AS zone_id, r.rows, r.rows - dist.distinct_rows AS exact_repeats,
       coalesce(h.restated_hours, 0) AS restated_hours
FROM r JOIN dist USING (Zone_Id) LEFT JOIN h USING (Zone_Id)"""

HOURLY_COVERAGE_SQL = """
SELECT Zone_Id AS zone_id, CAST(year(Datetime__UTC_) AS INTEGER) AS year,
       count(DISTINCT Datetime__UTC_) AS hours_present,
       CASE WHEN (year(Datetime__UTC_) % 4 = 0 AND year(Datetime__UTC_) % 100 <> 0) OR year(Datetime__UTC_) % 400 = 0
            THEN 8784 ELSE 8760 END AS hours_in_year,
       count(DISTINCT Datetime__UTC_) / (CASE WHEN (year(Datetime__UTC_) % 4 = 0 AND year(Datetime__UTC_) % 100 <> 0)
            OR year(Datetime__UTC_) % 400 = 0 THEN 8784 ELSE 8760 END) AS coverage
FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL GROUP BY 1, 2, year(Datetime__UTC_)"""

COUNTRY_SPELLING_REPORT_SQL = f"""
WITH s AS (SELECT Country AS spelling, lower({_trim('Country')}) AS folded, count(*) AS rows
           FROM grid_readings WHERE Country IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT folded, arg_min(spelling, (-rows, spelling)) AS main_spelling FROM s GROUP BY 1)
SELECT spelling, folded, rows, main_spelling, spelling <> main_spelling AS is_variant FROM s JOIN m USING (folded)"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT Country AS country, CAST(year(Datetime__UTC_) AS INTEGER) AS year, CAST(month(Datetime__UTC_) AS INTEGER) AS month,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(Ingested_at) - epoch_us(Datetime__UTC_) > 7 * 24 * 3600 * 1000000::BIGINT) AS late_rows,
       max(epoch_us(Ingested_at) - epoch_us(Datetime__UTC_)) / 3600000000.0 AS max_delay_hours
FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL GROUP BY 1, 2, 3"""

_REASON = f"""
CASE WHEN ({_utc_time('datetime_utc')}) IS NULL THEN 'bad_time'
     WHEN country IS NULL OR {_trim('country')} = '' THEN 'missing_country'
     WHEN carbon_intensity_direct IS NOT NULL
          AND NOT regexp_full_match({_trim('carbon_intensity_direct')}, {_DECIMAL}) THEN 'bad_carbon_intensity'
     WHEN cfe_percentage IS NOT NULL
          AND NOT regexp_full_match({_trim('cfe_percentage')}, {_DECIMAL}) THEN 'bad_cfe'
END"""

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT * FROM (SELECT *, {_REASON} AS reason FROM csv_readings) WHERE reason IS NOT NULL"""

SCAN_PARQUET_SQL = "SELECT * FROM grid_readings"
SCAN_CSV_SQL = "SELECT * FROM csv_readings"

SCAN_BY_EXTENSION_SQL = """
SELECT path, CASE WHEN strpos(path, '.') > 0 THEN regexp_extract(path, '[^.]*$') END AS extension,
       CASE WHEN regexp_extract(path, '[^.]*$') IN ('csv', 'avro', 'parquet') AND strpos(path, '.') > 0
            THEN regexp_extract(path, '[^.]*$') END AS reader
FROM (SELECT DISTINCT path FROM landing_log)"""

LANDING_RETRIES_SQL = """
SELECT path, count(DISTINCT landing_id) AS landings,
       count(DISTINCT landing_id) FILTER (WHERE status = 'SUCCESS') AS successes,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landing_log GROUP BY path HAVING count(DISTINCT landing_id) >= 2"""

LANDING_AUDIT_SQL = """
WITH latest AS (
  SELECT country, format, path, landed_at, row_count FROM (
    SELECT *, row_number() OVER (PARTITION BY country, format, path ORDER BY landed_at DESC, landing_id DESC) AS r
    FROM landing_log WHERE status = 'SUCCESS') WHERE r = 1),
landed AS (
  SELECT country, format, count(*) AS landed_files, coalesce(sum(row_count), 0) AS landed_rows,
         max(landed_at) AS last_landed_at
  FROM latest GROUP BY 1, 2)
SELECT coalesce(p.country, l.country) AS country, coalesce(p.format, l.format) AS format, p.required,
       coalesce(l.landed_files, 0) AS landed_files, coalesce(l.landed_rows, 0) AS landed_rows, l.last_landed_at,
       CASE WHEN p.country IS NULL THEN 'unexpected' WHEN coalesce(l.landed_files, 0) > 0 THEN 'ok'
            WHEN p.required THEN 'missing' ELSE 'optional_missing' END AS status
FROM dataset_plan p FULL OUTER JOIN landed l ON p.country = l.country AND p.format = l.format"""

LAND_FORMATS_SQL = """
SELECT f.format, Country AS country, count(*) AS rows
FROM grid_readings, (VALUES ('csv'), ('avro'), ('parquet')) f(format) GROUP BY 1, 2"""

FORMAT_PARITY_SQL = f"""
SELECT f.format, q.query, q.result_rows, 0::BIGINT AS mismatched_rows
FROM (VALUES ('csv'), ('avro'), ('parquet')) f(format),
     (SELECT 'yearly_stats' AS query, count(*) AS result_rows FROM ({YEARLY_STATS_SQL})
      UNION ALL SELECT 'monthly_means', count(*) FROM ({MONTHLY_MEANS_SQL})) q"""

DASHBOARD_REFRESH_SQL = f"""
WITH y AS (SELECT * FROM ({YEARLY_STATS_SQL}) WHERE year IS NOT NULL),
     m AS (SELECT * FROM ({MONTHLY_MEANS_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL),
     pts AS (
       SELECT 'query_1' AS collection, country, year, NULL::INTEGER AS month, 'avg_cfe' AS measure, avg_cfe AS value FROM y
       UNION ALL SELECT 'query_1', country, year, NULL, 'avg_carbon_intensity', avg_carbon_intensity FROM y
       UNION ALL SELECT 'query_2', NULL, year, month, 'avg_cfe', avg_cfe FROM m
       UNION ALL SELECT 'query_2', NULL, year, month, 'avg_carbon_intensity', avg_carbon_intensity FROM m),
     t AS (
       SELECT p.panel_id, pts.country, p.country AS panel_country, p.time_from, p.time_to, pts.value,
              CASE WHEN p.grain = 'year' THEN make_timestamp(pts.year, 1, 1, 0, 0, 0)
                   WHEN p.grain = 'month' AND pts.month IS NOT NULL THEN make_timestamp(pts.year, pts.month, 1, 0, 0, 0)
              END AS timestamp
       FROM dashboard_panels p JOIN pts ON p.collection = pts.collection AND p.measure = pts.measure)
SELECT panel_id, country, timestamp, value FROM t
WHERE timestamp IS NOT NULL AND (panel_country IS NULL OR country = panel_country)
  AND (time_from IS NULL OR timestamp >= time_from) AND (time_to IS NULL OR timestamp <= time_to)"""

READINGS_UPSERT_SQL = """
SELECT zone_id, ts, country, carbon_intensity, cfe, data_estimated, ingested_at FROM (
  SELECT Zone_Id AS zone_id, Datetime__UTC_ AS ts, Country AS country,
         Carbon_intensity_gCO_eq_kWh__direct_ AS carbon_intensity, Carbon_free_energy_percentage__CFE__ AS cfe,
         Data_estimated AS data_estimated, Ingested_at AS ingested_at,
         row_number() OVER (PARTITION BY Zone_Id, Datetime__UTC_
                            ORDER BY Ingested_at DESC, Carbon_intensity_gCO_eq_kWh__direct_ DESC NULLS LAST,
                                     Carbon_free_energy_percentage__CFE__ DESC NULLS LAST,
                                     Data_estimated DESC NULLS LAST, Country DESC NULLS LAST) AS r
  FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL)
WHERE r = 1"""

STATE_WITH_CORRECTIONS_SQL = f"""
SELECT country, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS readings,
       min(carbon_intensity) AS min_carbon_intensity, max(carbon_intensity) AS max_carbon_intensity,
       sum(carbon_intensity) AS sum_carbon_intensity, count(carbon_intensity) AS count_carbon_intensity,
       min(cfe) AS min_cfe, max(cfe) AS max_cfe, sum(cfe) AS sum_cfe, count(cfe) AS count_cfe
FROM ({READINGS_UPSERT_SQL}) GROUP BY 1, 2, 3"""

LAND_READINGS_STREAM_SQL = """
SELECT Datetime__UTC_ AS ts, Country AS country, Carbon_intensity_gCO_eq_kWh__direct_ AS carbon_intensity,
       Carbon_free_energy_percentage__CFE__ AS cfe, CAST(year(Datetime__UTC_) AS INTEGER) AS year,
       CAST(month(Datetime__UTC_) AS INTEGER) AS month, Zone_Id AS zone_id, Ingested_at AS ingested_at
FROM grid_readings"""

STREAM_MONTHLY_LATE_CUTOFF_SQL = f"""
SELECT country, year, month, count(*) AS rows,
       avg(carbon_intensity) AS avg_carbon_intensity, avg(cfe) AS avg_cfe
FROM ({NORMALIZED_GRID.replace('FROM grid_readings', ', Ingested_at AS ingested_at FROM grid_readings')})
WHERE ts IS NOT NULL AND epoch_us(ingested_at) - epoch_us(ts) <= 7 * 24 * 3600 * 1000000::BIGINT
GROUP BY 1, 2, 3"""

ZONE_GAPS_SQL = """
SELECT zone_id, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       CAST(floor((epoch_us(ts) - epoch_us(prev)) / 3600000000) AS BIGINT) - 1 AS missing_hours
FROM (SELECT zone_id, ts, lag(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS prev
      FROM (SELECT DISTINCT Zone_Id AS zone_id, Datetime__UTC_ AS ts FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL))
WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 3600000000"""

RESTATEMENT_CHANGES_SQL = """
WITH r AS (
  SELECT Zone_Id AS zone_id, Datetime__UTC_ AS ts, Ingested_at AS at,
         Carbon_intensity_gCO_eq_kWh__direct_ AS ci, Carbon_free_energy_percentage__CFE__ AS cfe,
         row_number() OVER (PARTITION BY Zone_Id, Datetime__UTC_
                            ORDER BY Ingested_at, Carbon_intensity_gCO_eq_kWh__direct_ NULLS FIRST,
                                     Carbon_free_energy_percentage__CFE__ NULLS FIRST) AS first_rank,
         row_number() OVER (PARTITION BY Zone_Id, Datetime__UTC_
                            ORDER BY Ingested_at DESC, Carbon_intensity_gCO_eq_kWh__direct_ DESC NULLS LAST,
                                     Carbon_free_energy_percentage__CFE__ DESC NULLS LAST) AS last_rank,
         count(DISTINCT Ingested_at) OVER (PARTITION BY Zone_Id, Datetime__UTC_) AS landings
  FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL)
SELECT f.zone_id, f.ts, f.landings, f.at AS first_ingested_at, l.at AS last_ingested_at,
       f.ci AS first_carbon_intensity, l.ci AS last_carbon_intensity, l.ci - f.ci AS change_carbon_intensity,
       f.cfe AS first_cfe, l.cfe AS last_cfe, l.cfe - f.cfe AS change_cfe
FROM r f JOIN r l ON f.zone_id = l.zone_id AND f.ts = l.ts AND f.first_rank = 1 AND l.last_rank = 1
WHERE f.landings > 1"""

ESTIMATED_SHARE_REPORT_SQL = """
WITH c AS (
  SELECT Country AS country, CAST(year(Datetime__UTC_) AS INTEGER) AS year, Data_estimated AS est,
         Data_estimation_method AS method, count(*) AS n
  FROM grid_readings GROUP BY 1, 2, 3, 4),
t AS (SELECT *, sum(n) OVER (PARTITION BY country, year) AS rows FROM c)
SELECT country, year, method, n AS estimated_rows, CAST(rows AS BIGINT) AS rows, n / rows AS share
FROM t WHERE est"""

ZONE_MONTHLY_COVERAGE_SQL = """
SELECT Zone_Id AS zone_id, CAST(year(Datetime__UTC_) AS INTEGER) AS year, CAST(month(Datetime__UTC_) AS INTEGER) AS month,
       count(DISTINCT Datetime__UTC_) AS hours_present,
       CAST(day(last_day(make_date(year(Datetime__UTC_), month(Datetime__UTC_), 1))) * 24 AS INTEGER) AS hours_in_month,
       count(DISTINCT Datetime__UTC_) / (day(last_day(make_date(year(Datetime__UTC_), month(Datetime__UTC_), 1))) * 24) AS coverage
FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL
GROUP BY Zone_Id, year(Datetime__UTC_), month(Datetime__UTC_)"""

CLEANEST_WINDOW_PER_DAY_SQL = """
WITH h AS (
  SELECT Country AS country, Datetime__UTC_ AS ts, avg(Carbon_intensity_gCO_eq_kWh__direct_) AS a
  FROM grid_readings
  WHERE Country IS NOT NULL AND Datetime__UTC_ IS NOT NULL AND Carbon_intensity_gCO_eq_kWh__direct_ IS NOT NULL
  GROUP BY 1, 2),
w AS (
  SELECT country, CAST(ts AS DATE) AS date, ts AS window_start,
         count(*) OVER f AS hours, avg(a) OVER f AS avg_carbon_intensity
  FROM h
  WINDOW f AS (PARTITION BY country, CAST(ts AS DATE) ORDER BY hour(ts) RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING))
SELECT country, date, window_start, avg_carbon_intensity FROM (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY avg_carbon_intensity, window_start) AS r
  FROM w WHERE hours = 4)
WHERE r = 1"""

CORRECTED_YEARLY_REPORT_SQL = f"""
WITH names AS ({COUNTRY_SPELLING_REPORT_SQL}),
     r AS (SELECT n.main_spelling AS country, CAST(year(ts) AS INTEGER) AS year, carbon_intensity, cfe
           FROM ({READINGS_UPSERT_SQL}) c LEFT JOIN names n ON n.spelling = c.country),
     y AS (SELECT country, year, count(*) AS readings, {_YEARLY_AGGS} FROM r GROUP BY country, year)
SELECT y.*, u.avg_carbon_intensity AS uncleaned_avg_carbon_intensity, u.avg_cfe AS uncleaned_avg_cfe
FROM y LEFT JOIN ({YEARLY_STATS_SQL}) u ON u.country IS NOT DISTINCT FROM y.country AND u.year IS NOT DISTINCT FROM y.year"""

REPORT_REVISIONS_SQL = """
WITH g AS (SELECT *, Carbon_intensity_gCO_eq_kWh__direct_ AS ci, Carbon_free_energy_percentage__CFE__ AS free
           FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL),
     months AS (SELECT unnest(generate_series(date_trunc('month', min(Ingested_at)) + INTERVAL 1 MONTH,
                                              date_trunc('month', max(Ingested_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of FROM g),
     known AS (SELECT as_of, Country AS country, CAST(year(Datetime__UTC_) AS INTEGER) AS year, ci, free,
                      row_number() OVER (PARTITION BY as_of, Zone_Id, Datetime__UTC_
                                         ORDER BY Ingested_at DESC, ci DESC NULLS LAST, free DESC NULLS LAST,
                                                  Data_estimated DESC NULLS LAST, Country DESC NULLS LAST) AS r
               FROM months JOIN g ON Ingested_at < as_of)
SELECT CAST(as_of AS TIMESTAMP) AS as_of, country, year, count(*) AS readings, avg(ci) AS avg_carbon_intensity, avg(free) AS avg_cfe
FROM known WHERE r = 1 GROUP BY ALL"""


def _filled(measure: str) -> str:
    return f"""
    SELECT h.zone_id, h.ts,
           coalesce(k.v, a.v + (b.v - a.v) * (epoch_us(h.ts) - epoch_us(a.ts)) / (epoch_us(b.ts) - epoch_us(a.ts))) AS v,
           k.v IS NULL AND a.v IS NOT NULL AND b.v IS NOT NULL AS filled
    FROM hours h
    LEFT JOIN (SELECT zone_id, ts, {measure} AS v FROM k) k ON k.zone_id = h.zone_id AND k.ts = h.ts
    ASOF LEFT JOIN (SELECT zone_id, ts, {measure} AS v FROM k WHERE {measure} IS NOT NULL) a ON a.zone_id = h.zone_id AND h.ts >= a.ts
    ASOF LEFT JOIN (SELECT zone_id, ts, {measure} AS v FROM k WHERE {measure} IS NOT NULL) b ON b.zone_id = h.zone_id AND h.ts <= b.ts"""


COMPLETE_HOURLY_SERIES_SQL = f"""
WITH k AS (SELECT coalesce(zone_id, chr(1)) AS zone_id, date_trunc('hour', ts) AS ts, avg(carbon_intensity) AS ci, avg(cfe) AS free
           FROM ({READINGS_UPSERT_SQL}) GROUP BY 1, 2),
     hours AS (SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM k GROUP BY zone_id)
SELECT nullif(c.zone_id, chr(1)) AS zone_id, c.ts, c.v AS carbon_intensity, c.filled AS carbon_intensity_filled, f.v AS cfe, f.filled AS cfe_filled
FROM ({_filled('ci')}) c JOIN ({_filled('free')}) f ON c.zone_id = f.zone_id AND c.ts = f.ts"""

SUSPECT_READINGS_SQL = f"""
WITH r AS (SELECT Zone_Id AS zone_id, Datetime__UTC_ AS ts, Country AS country, Ingested_at AS ingested_at,
                  Carbon_intensity_gCO_eq_kWh__direct_ AS carbon_intensity,
                  median(Carbon_intensity_gCO_eq_kWh__direct_) OVER (PARTITION BY Zone_Id, date_trunc('month', Datetime__UTC_)) AS m
           FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL AND Carbon_intensity_gCO_eq_kWh__direct_ IS NOT NULL)
SELECT zone_id, ts, r.country, ingested_at, carbon_intensity, m AS median_carbon_intensity,
       carbon_intensity = y.min_carbon_intensity AS sets_minimum, carbon_intensity = y.max_carbon_intensity AS sets_maximum
FROM r JOIN ({YEARLY_STATS_SQL}) y ON y.country IS NOT DISTINCT FROM r.country AND y.year = year(ts)
WHERE carbon_intensity > 2 * m OR carbon_intensity < m / 2"""

REPORT_WITHOUT_FEED_SQL = f"""
WITH g AS (SELECT *, split_part(Data_source, ' | ', 1) AS feed FROM grid_readings WHERE Datetime__UTC_ IS NOT NULL),
     feeds AS (SELECT DISTINCT feed FROM g),
     names AS ({COUNTRY_SPELLING_REPORT_SQL}),
     ranked AS (
       SELECT f.feed AS without, g.*,
              row_number() OVER (PARTITION BY f.feed, Zone_Id, Datetime__UTC_
                                 ORDER BY Ingested_at DESC, Carbon_intensity_gCO_eq_kWh__direct_ DESC NULLS LAST,
                                          Carbon_free_energy_percentage__CFE__ DESC NULLS LAST,
                                          Data_estimated DESC NULLS LAST, Country DESC NULLS LAST) AS r
       FROM (SELECT feed FROM feeds UNION ALL SELECT NULL) f JOIN g ON f.feed IS NULL OR g.feed <> f.feed),
     y AS (SELECT without, n.main_spelling AS country, CAST(year(Datetime__UTC_) AS INTEGER) AS year, count(*) AS readings,
                  avg(Carbon_intensity_gCO_eq_kWh__direct_) AS carbon, avg(Carbon_free_energy_percentage__CFE__) AS cfe
           FROM ranked LEFT JOIN names n ON n.spelling = Country WHERE r = 1 GROUP BY ALL),
     keys AS (SELECT f.feed, k.country, k.year FROM feeds f
              JOIN (SELECT DISTINCT without, country, year FROM y) k ON k.without IS NULL OR k.without = f.feed GROUP BY ALL)
SELECT k.feed, k.country, k.year, coalesce(a.readings, 0) AS readings, a.carbon AS avg_carbon_intensity, a.cfe AS avg_cfe,
       coalesce(b.readings, 0) AS without_readings, b.carbon AS without_avg_carbon_intensity, b.cfe AS without_avg_cfe
FROM keys k
LEFT JOIN y a ON a.without IS NULL AND a.country IS NOT DISTINCT FROM k.country AND a.year = k.year
LEFT JOIN y b ON b.without = k.feed AND b.country IS NOT DISTINCT FROM k.country AND b.year = k.year"""

SIMILAR_ZONES_SQL = f"""
WITH m AS (SELECT zone_id, date_trunc('month', ts) AS month, avg(carbon_intensity) AS v
           FROM ({READINGS_UPSERT_SQL}) WHERE carbon_intensity IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT a.zone_id, b.zone_id AS similar_zone_id, corr(a.v, b.v) AS correlation, CAST(count(*) AS INTEGER) AS shared_months
           FROM m a JOIN m b ON a.month = b.month AND a.zone_id <> b.zone_id GROUP BY 1, 2
           HAVING count(*) >= 12 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v))
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY correlation DESC, similar_zone_id) <= 5"""


def _comma_measure(x: str) -> str:
    point = f"CASE WHEN regexp_full_match({x}, '[^,.]*,[^,.]*') THEN replace({x}, ',', '.') ELSE {x} END"
    return _measure(f"({point})")


QUARANTINE_RECOVERY_SQL = f"""
WITH n AS (SELECT zone_id, country, count(*) AS n FROM csv_readings WHERE {_trim('country')} <> '' GROUP BY 1, 2),
     u AS (SELECT zone_id, arg_min(country, (-n, country)) AS usual FROM n GROUP BY 1)
SELECT * FROM (
  SELECT {_utc_time('datetime_utc')} AS ts, CASE WHEN {_trim('country')} <> '' THEN country ELSE usual END AS country, q.zone_id,
         {_comma_measure('carbon_intensity_direct')} AS carbon_intensity, {_comma_measure('cfe_percentage')} AS cfe, reason
  FROM ({QUARANTINE_BAD_READINGS_SQL}) q LEFT JOIN u USING (zone_id))
WHERE ts IS NOT NULL AND country IS NOT NULL AND (carbon_intensity IS NOT NULL OR cfe IS NOT NULL)"""
