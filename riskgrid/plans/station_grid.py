"""Jobs over the yearly station counts: weighting, gridding and the grid build.

Each public function takes ``(spark, data_dir)``, reads ``station_reports``
from that folder and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid.functions.categories import CATEGORIES, COUNT_COLUMNS, MIN_TOP_DIVERSITY
from riskgrid.functions.geo import CELL_SIZE
from riskgrid.operators import gridding, weighting
from riskgrid.operators.ranking import global_row_number
from riskgrid.session import work_path
from riskgrid.sources.store import SnapshotTable
from riskgrid.sources.tables import CSV_OPTIONS, read_table, split_station_file, read_station_reports as _read_station_file, table_path

log = logging.getLogger("riskgrid")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_station_file(spark, table_path(data_dir, "station_reports"))


def read_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station file with a declared schema, only the columns the build uses."""
    return stations(spark, data_dir)


def station_report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (report_id, problem) that affects the grid build."""
    raw = read_table(spark, data_dir, "station_reports")
    counts = [F.col(c) for c in COUNT_COLUMNS if c in raw.columns]
    count_sum = sum((F.coalesce(c, F.lit(0)) for c in counts[1:]), F.coalesce(counts[0], F.lit(0)))
    any_null = F.lit(False)
    for c in counts:
        any_null = any_null | c.isNull()
    all_zero = F.lit(True)
    for c in counts:
        all_zero = all_zero & (F.coalesce(c, F.lit(0)) == 0)
    checks = F.array(
        F.when(F.col("lat").isNull() | F.col("long").isNull(), F.lit("missing_coordinates")),
        F.when((F.col("lat") == 0) | (F.col("long") == 0), F.lit("zero_coordinates")),
        F.when(any_null, F.lit("missing_count")),
        F.when(all_zero, F.lit("all_zero")),
        F.when(F.col("totalcrime") != count_sum, F.lit("total_mismatch")),
    )
    row_problems = raw.select("report_id", F.explode(checks).alias("problem")).where(
        F.col("problem").isNotNull()
    )
    # A re-exported copy equals an earlier report in every other column.  Rows
    # are grouped on a hash of those columns (nulls equal to nulls) and compared
    # exactly inside the group; the earliest report of each copy set is kept.
    others = [c for c in raw.columns if c != "report_id"]
    content = F.struct(*[F.col(c) for c in others])
    first_of_copy = (
        raw.groupBy(content.alias("_content"))
        .agg(F.min("report_id").alias("_first"))
    )
    repeated = (
        raw.withColumn("_content", content)
        .join(first_of_copy, "_content")
        .where(F.col("report_id") > F.col("_first"))
        .select("report_id", F.lit("repeated_row").alias("problem"))
    )
    return row_problems.unionByName(repeated)


def unpivot_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station report and category with a positive count."""
    return weighting.unpivot_counts(stations(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly total and share of each category before weighting."""
    return weighting.category_totals(stations(spark, data_dir))


def total_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest category total with its category, and smallest positive total."""
    return weighting.total_extremes(weighting.category_totals(stations(spark, data_dir)))


def category_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weight, the fixed weight that replaces it, and the weight rank."""
    return weighting.category_weights(weighting.category_totals(stations(spark, data_dir)))


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighting.weighted_counts(weighting.unpivot_counts(stations(spark, data_dir)))


def weighted_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted incident count of every positive station count."""
    return _weighted(spark, data_dir).select("report_id", "category", "n", "weight", "weighted")


def expand_weighted_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic incident row per weighted count, each with its own hour."""
    return weighting.expand_incidents(_weighted(spark, data_dir))


def weighted_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted incidents and their percentage per category."""
    per_cat = (
        _weighted(spark, data_dir)
        .groupBy("category")
        .agg(F.sum("weighted").cast("bigint").alias("incidents"))
        .where(F.col("incidents") > 0)
    )
    grand = F.sum("incidents").over(Window.partitionBy(F.lit(1)))
    return per_cat.select("category", "incidents", (F.lit(100.0) * F.col("incidents") / grand).alias("pct"))


def snap_stations_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cell of every located station report, half-way values to even."""
    return gridding.snap(stations(spark, data_dir)).select(
        "report_id", "lat_index", "lon_index", "lat_grid", "lon_grid"
    )


def cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted incidents and contributing reports per cell and station name."""
    cells = gridding.station_cells(stations(spark, data_dir), with_hours=False)
    return cells.select(*gridding.KEY, "total_crimes", "reports")


def cell_distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per cell and station name, with their sorted list."""
    cells = gridding.with_top_category(gridding.station_cells(stations(spark, data_dir), with_hours=False))
    return cells.select(*gridding.KEY, "unique_crime_types", "categories")


def diverse_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode, runner-up and the theft-yielding top category per cell and name."""
    cells = gridding.with_top_category(gridding.station_cells(stations(spark, data_dir), with_hours=False))
    return cells.select(
        *gridding.KEY, "mode_category", "mode_count", "runner_up_category", "runner_up_count", "top_crime_type"
    )


def multi_station_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells shared by two or more exact station names."""
    snapped = gridding.snap(stations(spark, data_dir))
    names = (
        snapped.select("lat_index", "lon_index", "nm_pol").distinct()
        .groupBy("lat_index", "lon_index")
        .agg(F.array_sort(F.collect_list("nm_pol")).alias("names"), F.count(F.lit(1)).alias("n_names"))
        .where(F.col("n_names") >= 2)
    )
    return names.select(
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        F.col("n_names").cast("bigint"),
        "names",
        F.get(F.col("names"), 0).alias("first_name"),
    )


def duplicate_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose reports fall in two or more grid cells."""
    snapped = gridding.snap(stations(spark, data_dir))
    per_cell = snapped.groupBy("nm_pol", "lat_index", "lon_index").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_cell.groupBy("nm_pol")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_cells"), F.sum("n").cast("bigint").alias("n_reports"))
        .where(F.col("n_cells") >= 2)
    )


def grid_from_stations(spark: SparkSession, data_dir: str, with_hours: bool = True) -> DataFrame:
    """The risk grid built from the station counts (lazy, not saved)."""
    return gridding.build_station_grid(stations(spark, data_dir), with_hours=with_hours)


def top_risk_places(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-scoring high-tier rows of the grid built from station counts."""
    grid = grid_from_stations(spark, data_dir, with_hours=False)
    top = (
        grid.where(F.col("risk_type") == "high")
        .orderBy(F.col("risk_score").desc(), "lat_grid", "lon_grid", F.col("nm_pol").asc_nulls_first())
        .limit(k)
    )
    return global_row_number(
        top, [F.col("risk_score").desc(), "lat_grid", "lon_grid", F.col("nm_pol").asc_nulls_first()], partitions=1
    ).select(
        F.col("rank").cast("int"), "lat_grid", "lon_grid", "nm_pol", "total_crimes", "top_crime_type", "risk_score"
    )


def save_grid(grid: DataFrame, out_dir: str) -> DataFrame:
    """Save the grid as a new version of the grid table under ``out_dir`` (it
    replaces the previous version as the current one), with a headered CSV
    export, and return the saved table."""
    spark = grid.sparkSession
    table = SnapshotTable(spark, out_dir)
    parquet_dir = table.new_path("grid")
    grid.write.mode("errorifexists").parquet(parquet_dir)
    saved = spark.read.parquet(parquet_dir)
    csv_dir = table.new_path("grid_csv")
    saved.write.mode("errorifexists").options(**CSV_OPTIONS).csv(csv_dir)
    table.commit_paths({"grid": parquet_dir, "grid_csv": csv_dir})
    return saved


def report_build(weighted: DataFrame, grid: DataFrame) -> None:
    """Log the weighted category distribution and warn on low top-type diversity."""
    dist = (
        weighted.groupBy("category").agg(F.sum("weighted").alias("incidents")).orderBy(F.desc("incidents"))
    )
    for row in dist.collect():  # at most seven rows
        log.info("weighted incidents %s: %d", row["category"], row["incidents"])
    distinct_top = grid.select(F.count_distinct("top_crime_type")).first()[0]
    if distinct_top < MIN_TOP_DIVERSITY:
        log.warning(
            "low diversity: only %d distinct top categories out of %d", distinct_top, len(CATEGORIES)
        )


def run_grid_build(spark: SparkSession, stations_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the station file, build the grid, save it and report on it."""
    st = _read_station_file(spark, stations_path, fmt)
    saved = save_grid(gridding.build_station_grid(st), out_dir)
    report_build(weighting.weighted_counts(weighting.unpivot_counts(st)), saved)
    return saved


def build_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the weighted, scored and tiered risk grid."""
    return run_grid_build(spark, table_path(data_dir, "station_reports"), work_path(spark, "station_grid"))


def load_station_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the station file at ``path`` into the station table under ``out_dir`` and return
    the malformed records, which go to a quarantine table beside it."""
    good, bad = split_station_file(spark, path)
    table = SnapshotTable(spark, out_dir)
    table.write({"stations": good, "quarantine": bad})
    return table.read("quarantine")


def risk_grid_levels(spark: SparkSession, data_dir: str, size: float = CELL_SIZE, coarse: float = 0.1) -> DataFrame:
    """The risk grid for every map zoom: per station within a cell of ``size`` degrees, per
    cell, and per ``coarse`` cell, each level scored and tiered on its own."""
    levels = gridding.build_grid_levels(stations(spark, data_dir), size, coarse)
    table = SnapshotTable(spark, work_path(spark, "grid_levels"))
    table.write({"levels": levels})
    return table.read("levels")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of the station grid build."""
    st = stations(spark, data_dir)
    n_stations = st.select(F.count(F.lit(1))).scalar()
    n_incidents = (
        weighting.weighted_counts(weighting.unpivot_counts(st)).select(F.coalesce(F.sum("weighted"), F.lit(0))).scalar()
    )
    n_grid = gridding.station_cells(st, with_hours=False).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.inline(
            F.array(
                F.struct(F.lit("stations").alias("stage"), n_stations.cast("bigint").alias("rows")),
                F.struct(F.lit("incidents").alias("stage"), n_incidents.cast("bigint").alias("rows")),
                F.struct(F.lit("grid").alias("stage"), n_grid.cast("bigint").alias("rows")),
            )
        )
    )
