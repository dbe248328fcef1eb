"""Point matching: nearest search against brute force and reference SQL."""

import pytest
from pyspark.sql import functions as F

from riskgrid.functions.geo import manhattan
from riskgrid.plans import matching as mt

JOBS = [
    "nearest_grid_match",
    "resolve_category",
    "cyclical_query_hour",
    "resolve_hour",
    "query_features",
    "snap_incidents_to_grid",
    "request_demand_by_cell",
    "patrol_coverage",
]


def test_no_grid_row_is_strictly_nearer(spark, odd_dir):
    m = mt.nearest_grid_match(spark, odd_dir).alias("m")
    pts = mt.patrol_points(spark, odd_dir).alias("p")
    grid = mt.published(spark, odd_dir).alias("g")
    closer = (
        m.join(pts, "point_id")
        .crossJoin(grid)
        .where(F.abs(F.col("p.lat") - F.col("g.lat_grid")) + F.abs(F.col("p.lon") - F.col("g.lon_grid")) < F.col("m.distance"))
    )
    assert closer.count() == 0


def brute_force_nearest(points, grid, id_col, tie_order, payload):
    """The nearest row by comparing every point with every grid row (small test tables only)."""
    p = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        id_col, F.col("lat").alias("_plat"), F.col("lon").alias("_plon")
    )
    pairs = p.crossJoin(grid).withColumn(
        "_d", manhattan(F.col("_plat"), F.col("_plon"), F.col("lat_grid"), F.col("lon_grid"))
    )
    best = pairs.groupBy(id_col).agg(
        F.min_by(
            F.struct(F.col("_d").alias("distance"), "lat_grid", "lon_grid", *[F.col(c) for c in payload]),
            F.struct(F.col("_d"), F.col("lat_grid"), F.col("lon_grid"), *tie_order),
        ).alias("_b")
    )
    return best.select(id_col, "_b.distance", "_b.lat_grid", "_b.lon_grid", *[F.col(f"_b.{c}") for c in payload])


def test_patrol_coverage_small_case(spark, tmp_path):
    from riskgrid import schemas

    # Made-up published grid: a high cell with an exact copy and a second high row,
    # a high cell with no patrol point near it, and a low cell that is not reported.
    base = dict(unique_crime_types=1, top_crime_type="theft", mean_hour=12.0, std_hour=1.0,
                night_prop=0.1, risk_score=0.5, top_crime_code=0)
    grid = [
        (28.62, 77.2, "A", 30, "high"),
        (28.62, 77.2, "A", 30, "high"),
        (28.620000000000005, 77.2, "B", 20, "high"),
        (10.0, 10.0, "C", 40, "high"),
        (28.64, 77.2, "D", 5, "low"),
    ]
    spark.createDataFrame(
        [(la, lo, nm, tot, base["unique_crime_types"], base["top_crime_type"], base["mean_hour"],
          base["std_hour"], base["night_prop"], base["risk_score"], tier, base["top_crime_code"])
         for la, lo, nm, tot, tier in grid],
        schemas.PUBLISHED_GRID,
    ).write.parquet(str(tmp_path / "published_grid.parquet"))
    # Made-up patrol points: two in the cell, one diagonal neighbour, one two cells
    # away, one without coordinates.
    points = [
        (1, 28.62, 77.2, 10, "theft"),
        (2, 28.621, 77.199, 10, "theft"),
        (3, 28.64, 77.22, 10, "theft"),
        (4, 28.66, 77.2, 10, "theft"),
        (5, None, None, 10, "theft"),
    ]
    spark.createDataFrame(points, schemas.PATROL_POINTS).write.parquet(str(tmp_path / "patrol_points.parquet"))

    out = {(round(r["lat_grid"], 2), round(r["lon_grid"], 2)): r for r in mt.patrol_coverage(spark, str(tmp_path)).collect()}
    assert set(out) == {(28.62, 77.2), (10.0, 10.0)}
    a = out[(28.62, 77.2)]
    assert (a["high_rows"], a["high_total"], a["points_in_cell"], a["points_nearby"], a["covered"]) == (2, 50, 2, 3, True)
    c = out[(10.0, 10.0)]
    assert (c["high_rows"], c["points_in_cell"], c["points_nearby"], c["covered"]) == (1, 0, 0, False)
