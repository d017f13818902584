"""Column names and schemas shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# Headers of the readings CSV files as the data provider publishes them.
# The subscript two in "gCO₂eq" is U+2082, not the digit 2.
TIME_HEADER = "Datetime (UTC)"
COUNTRY_HEADER = "Country"
ZONE_ID_HEADER = "Zone Id"
CARBON_HEADER = "Carbon intensity gCO₂eq/kWh (direct)"
CFE_HEADER = "Carbon-free energy percentage (CFE%)"
DATA_SOURCE_HEADER = "Data source"

# The same columns under Avro-safe (sanitised) names, as Avro and Parquet store them.
TIME_COL = "Datetime__UTC_"
COUNTRY_COL = "Country"
ZONE_NAME_COL = "Zone_Name"
ZONE_ID_COL = "Zone_Id"
CARBON_COL = "Carbon_intensity_gCO_eq_kWh__direct_"
CARBON_LCA_COL = "Carbon_intensity_gCO_eq_kWh__LCA_"
CFE_COL = "Carbon_free_energy_percentage__CFE__"
RENEWABLE_COL = "Renewable_energy_percentage__RE__"
DATA_SOURCE_COL = "Data_source"
ESTIMATED_COL = "Data_estimated"
ESTIMATION_METHOD_COL = "Data_estimation_method"
INGESTED_COL = "Ingested_at"

# Stored readings (sanitised names), in their stored order.
GRID_SCHEMA = T.StructType(
    [
        T.StructField(TIME_COL, T.TimestampNTZType()),
        T.StructField(COUNTRY_COL, T.StringType()),
        T.StructField(ZONE_NAME_COL, T.StringType()),
        T.StructField(ZONE_ID_COL, T.StringType()),
        T.StructField(CARBON_COL, T.DoubleType()),
        T.StructField(CARBON_LCA_COL, T.DoubleType()),
        T.StructField(CFE_COL, T.DoubleType()),
        T.StructField(RENEWABLE_COL, T.DoubleType()),
        T.StructField(DATA_SOURCE_COL, T.StringType()),
        T.StructField(ESTIMATED_COL, T.BooleanType()),
        T.StructField(ESTIMATION_METHOD_COL, T.StringType()),
        T.StructField(INGESTED_COL, T.TimestampNTZType()),
    ]
)

# Readings delivered as CSV text, one string column per CSV header.
CSV_TEXT_COLUMNS = {
    "datetime_utc": TIME_HEADER,
    "country": COUNTRY_HEADER,
    "zone_id": ZONE_ID_HEADER,
    "carbon_intensity_direct": CARBON_HEADER,
    "cfe_percentage": CFE_HEADER,
    "data_source": DATA_SOURCE_HEADER,
}
CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_TEXT_COLUMNS])

# The common reading every delivery is normalised to.
TS = "ts"
COUNTRY = "country"
CARBON = "carbon_intensity"
CFE = "cfe"
YEAR = "year"
MONTH = "month"
MEASURES = (CARBON, CFE)
READING_COLUMNS = (TS, COUNTRY, CARBON, CFE, YEAR, MONTH)
READING_SCHEMA = T.StructType(
    [
        T.StructField(TS, T.TimestampNTZType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(CARBON, T.DoubleType()),
        T.StructField(CFE, T.DoubleType()),
        T.StructField(YEAR, T.IntegerType()),
        T.StructField(MONTH, T.IntegerType()),
    ]
)

# Result column names for the two mean measures.
AVG_CARBON = "avg_carbon_intensity"
AVG_CFE = "avg_cfe"

# Focus country of the monthly report and the pair shown side by side on dashboards.
FOCUS_COUNTRY = "Valmora"
DASHBOARD_COUNTRIES = ("Valmora", "Nordhavn")
