"""Declared schemas of the input tables.  Nothing is inferred from the data."""

from pyspark.sql import types as T

STATION_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("nm_pol", T.StringType()),
        T.StructField("murder", T.LongType()),
        T.StructField("rape", T.LongType()),
        T.StructField("gangrape", T.LongType()),
        T.StructField("robbery", T.LongType()),
        T.StructField("theft", T.LongType()),
        T.StructField("assault_murders", T.LongType()),
        T.StructField("sexual_harassment", T.LongType()),
        T.StructField("totarea", T.DoubleType()),
        T.StructField("totalcrime", T.LongType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("crime_per_area", T.DoubleType()),
        T.StructField("area", T.DoubleType()),
    ]
)

# Column headers of the police's own station file, as spelt there, and their names here.
STATION_FILE_HEADERS = {
    "assualt murders": "assault_murders",
    "sexual harassement": "sexual_harassment",
    "crime/area": "crime_per_area",
}

INCIDENT_LOG = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("nm_pol", T.StringType()),
        T.StructField("crime_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

PUBLISHED_GRID = T.StructType(
    [
        T.StructField("lat_grid", T.DoubleType()),
        T.StructField("lon_grid", T.DoubleType()),
        T.StructField("nm_pol", T.StringType()),
        T.StructField("total_crimes", T.LongType()),
        T.StructField("unique_crime_types", T.LongType()),
        T.StructField("top_crime_type", T.StringType()),
        T.StructField("mean_hour", T.DoubleType()),
        T.StructField("std_hour", T.DoubleType()),
        T.StructField("night_prop", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_type", T.StringType()),
        T.StructField("top_crime_code", T.LongType()),
    ]
)

PATROL_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("top_crime_type", T.StringType()),
    ]
)

RISK_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "station_reports": STATION_REPORTS,
    "incident_log": INCIDENT_LOG,
    "published_grid": PUBLISHED_GRID,
    "patrol_points": PATROL_POINTS,
    "risk_requests": RISK_REQUESTS,
}
