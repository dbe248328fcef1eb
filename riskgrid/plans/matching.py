"""Jobs that match points, incidents and requests to the published grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.functions.geo import cell_centre, cell_index
from riskgrid.functions.hours import DEFAULT_HOUR, hour_cos, hour_sin
from riskgrid.operators import nearest
from riskgrid.operators.dictionary import code_table
from riskgrid.plans.dashboard import published
from riskgrid.plans.incidents import ingest_incident_log
from riskgrid.operators import requests as rq
from riskgrid.sources.tables import read_table

# Every grid column a matched row carries.
ROW_PAYLOAD = [
    "nm_pol",
    "total_crimes",
    "unique_crime_types",
    "top_crime_type",
    "mean_hour",
    "std_hour",
    "night_prop",
    "risk_score",
    "risk_type",
    "top_crime_code",
]


def row_tie_order() -> list[Column]:
    """Order of grid rows sharing a position: name (nulls first), then the counts and hour statistics."""
    return [
        F.col("nm_pol"),
        F.col("total_crimes"),
        F.col("unique_crime_types"),
        F.col("std_hour"),
        F.col("night_prop"),
        F.col("mean_hour"),
    ]


def patrol_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patrol_points")


def match_to_grid(points: DataFrame, grid: DataFrame, *carry: str) -> DataFrame:
    """Nearest published row of each located point: the point's ``carry`` columns and all of the row's."""
    return nearest.nearest_rows(points, grid, row_tie_order(), ROW_PAYLOAD, list(carry))


def nearest_grid_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest published grid row of every located patrol point."""
    m = match_to_grid(patrol_points(spark, data_dir), published(spark, data_dir), "point_id")
    return m.select("point_id", "lat_grid", "lon_grid", "nm_pol", "distance")


def snap_incidents_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current valid incident moved to its nearest published grid row."""
    current = ingest_incident_log(spark, data_dir)
    m = match_to_grid(current, published(spark, data_dir), "incident_id", "crime_type")
    return m.select("incident_id", "crime_type", "lat_grid", "lon_grid", "nm_pol", "distance")


def request_demand_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests answered by each published grid row, per client channel."""
    valid = rq.valid_requests(read_table(spark, data_dir, "risk_requests"))
    m = match_to_grid(valid, published(spark, data_dir), "client", "hour")
    return m.groupBy("lat_grid", "lon_grid", "nm_pol", "client").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(~F.col("hour").between(0, 23)).cast("bigint").alias("out_of_range_hours"),
    )


def _nan_as(c: Column, value: float) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)


def hour_used(hour: Column, row_mean: Column, fallback: str = "row_mean") -> Column:
    """The hour used for scoring: the asked hour if 0-23, 12 if none, else the row's mean (or 12)."""
    if fallback not in ("row_mean", "fixed"):
        raise ValueError("fallback must be 'row_mean' or 'fixed'")
    other = _nan_as(row_mean, float(DEFAULT_HOUR)) if fallback == "row_mean" else F.lit(float(DEFAULT_HOUR))
    return (
        F.when(hour.isNull(), F.lit(float(DEFAULT_HOUR)))
        .when(hour.between(0, 23), hour.cast("double"))
        .otherwise(other)
    )


def resolve_hour(spark: SparkSession, data_dir: str, fallback: str = "row_mean") -> DataFrame:
    """Hour used for each located patrol point."""
    points = patrol_points(spark, data_dir)
    m = match_to_grid(points, published(spark, data_dir), "point_id", "hour")
    return m.select("point_id", "hour", hour_used(F.col("hour"), F.col("mean_hour"), fallback).alias("hour_used"))


def with_category_code(df: DataFrame, grid: DataFrame, col: str = "top_crime_type") -> DataFrame:
    """Add category_used, category_code and known from the grid's category dictionary.

    An exact match keeps its code; anything else (null, other case, unseen)
    becomes the dictionary's first entry with code 0.
    """
    table = code_table(grid, "top_crime_type").select(
        F.col("top_crime_type").alias("_entry"), F.col("code").alias("_code")
    )
    first_entry = grid.select(F.min("top_crime_type")).scalar()
    joined = df.join(table, df[col] == table["_entry"], "left")
    known = F.col("_entry").isNotNull()
    return joined.select(
        *df.columns,
        F.when(known, F.col("_entry")).otherwise(first_entry).alias("category_used"),
        F.coalesce(F.col("_code"), F.lit(0)).cast("int").alias("category_code"),
        known.alias("known"),
    )


def resolve_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known category code of every patrol point's requested category."""
    coded = with_category_code(patrol_points(spark, data_dir), published(spark, data_dir))
    return coded.select("point_id", "category_used", "category_code", "known")


def cyclical_query_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of every patrol point's requested hour (null hour gives nulls)."""
    return patrol_points(spark, data_dir).select(
        "point_id", hour_sin(F.col("hour")).alias("hour_sin"), hour_cos(F.col("hour")).alias("hour_cos")
    )


FEATURE_COLUMNS = ["total_crimes", "unique_crime_types", "hour_feature", "std_hour", "night_prop", "category_code"]


def point_features(points: DataFrame, grid: DataFrame, *carry: str, fallback: str = "row_mean") -> DataFrame:
    """The six unscaled model features of each located point, plus its ``carry`` columns and the matched row.

    The query's hour sits in the slot trained on the row's mean hour.
    """
    coded = with_category_code(points, grid)
    m = match_to_grid(coded, grid, *carry, "hour", "category_code", "category_used", "known")
    return m.select(
        "*",
        F.col("total_crimes").cast("double").alias("f_total_crimes"),
        F.col("unique_crime_types").cast("double").alias("f_unique_crime_types"),
        hour_used(F.col("hour"), F.col("mean_hour"), fallback).alias("hour_feature"),
        _nan_as(F.col("std_hour"), 0.0).alias("f_std_hour"),
        _nan_as(F.col("night_prop"), 0.0).alias("f_night_prop"),
        F.col("category_code").cast("double").alias("f_category_code"),
    )


def query_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six model features of every located patrol point, unscaled."""
    f = point_features(patrol_points(spark, data_dir), published(spark, data_dir), "point_id")
    cols = [
        F.col("f_total_crimes").alias("total_crimes"),
        F.col("f_unique_crime_types").alias("unique_crime_types"),
        F.col("hour_feature"),
        F.col("f_std_hour").alias("std_hour"),
        F.col("f_night_prop").alias("night_prop"),
        F.col("f_category_code").alias("category_code"),
    ]
    out = f.select("point_id", *cols)
    return out.withColumn("features", F.array(*[F.col(c) for c in FEATURE_COLUMNS]))


def patrol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patrol points around every high-tier cell of the published grid.

    A cell is high-tier when one of its published rows (exact copies dropped)
    has tier ``high``; ``high_rows`` and ``high_total`` are the count and the
    weighted total of those rows.  Patrol points with both coordinates snap to
    their 0.02-degree cell; ``points_in_cell`` counts those in the cell itself
    and ``points_nearby`` those in the 3x3 block of cells around it, so
    ``covered`` is false for a high-tier cell no patrol point is planned near.

    Points are counted per cell before the join and each high cell asks for
    exactly its nine neighbours, so a crowded cell is one row and no point is
    paired with a cell outside that block.
    """
    high = (
        published(spark, data_dir)
        .where(F.col("lat_grid").isNotNull() & F.col("lon_grid").isNotNull())
        .dropDuplicates()
        .where(F.col("risk_type") == F.lit("high"))
        .groupBy(cell_index(F.col("lat_grid")).alias("lat_index"), cell_index(F.col("lon_grid")).alias("lon_index"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("high_rows"),
            F.coalesce(F.sum("total_crimes"), F.lit(0)).cast("bigint").alias("high_total"),
        )
    )
    points = (
        read_table(spark, data_dir, "patrol_points")
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(cell_index(F.col("lat")).alias("_ni"), cell_index(F.col("lon")).alias("_nj"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("_points"))
    )
    offsets = F.array(*[F.lit(d).cast("bigint") for d in (-1, 0, 1)])
    around = high.withColumn("_di", F.explode(offsets)).withColumn("_dj", F.explode(offsets)).select(
        "lat_index",
        "lon_index",
        "high_rows",
        "high_total",
        (F.col("lat_index") + F.col("_di")).alias("_ni"),
        (F.col("lon_index") + F.col("_dj")).alias("_nj"),
        ((F.col("_di") == 0) & (F.col("_dj") == 0)).alias("_own"),
    )
    counted = around.join(points, ["_ni", "_nj"], "left").groupBy("lat_index", "lon_index", "high_rows", "high_total").agg(
        F.coalesce(F.sum(F.when(F.col("_own"), F.col("_points"))), F.lit(0)).cast("bigint").alias("points_in_cell"),
        F.coalesce(F.sum("_points"), F.lit(0)).cast("bigint").alias("points_nearby"),
    )
    return counted.select(
        cell_centre(F.col("lat_index")).alias("lat_grid"),
        cell_centre(F.col("lon_index")).alias("lon_grid"),
        "high_rows",
        "high_total",
        "points_in_cell",
        "points_nearby",
        (F.col("points_nearby") > 0).alias("covered"),
    )
