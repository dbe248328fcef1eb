"""Station files and grid exports as CSV: own headers, odd texts, malformed records."""

import pytest
from pyspark.sql import functions as F

from riskgrid import schemas
from riskgrid.functions.categories import COUNT_COLUMNS
from riskgrid.operators import gridding
from riskgrid.plans import dashboard, matching, station_grid, training
from riskgrid.sources.store import SnapshotTable
from riskgrid.sources.tables import read_station_reports

HEADER = "nm_pol,murder,rape,gangrape,robbery,theft,assualt murders,sexual harassement,totarea,totalcrime,long,lat,crime/area,area"


def test_own_headers_build_a_grid_of_all_categories(spark, tmp_path):
    path = tmp_path / "stations.csv"
    # Made-up counts for this test.
    path.write_text(f"{HEADER}\nNORTH,1,2,3,4,5,6,7,1000.5,28,77.2,28.5,1.5,0.1\nSOUTH,7,6,5,4,3,2,1,900.5,28,77.1,28.6,1.5,0.1\n")
    rows = {r.nm_pol: r for r in read_station_reports(spark, str(path), "csv").collect()}
    assert [rows["NORTH"][c] for c in ("murder", "assault_murders", "sexual_harassment")] == [1, 6, 7]
    assert (rows["NORTH"].lat, rows["NORTH"].lon) == (28.5, 77.2)
    again = {r.nm_pol: r.report_id for r in read_station_reports(spark, str(path), "csv").collect()}
    assert again == {name: r.report_id for name, r in rows.items()} and len(set(again.values())) == 2
    grid = station_grid.run_grid_build(spark, str(path), str(tmp_path / "out"), "csv").collect()
    assert {r.nm_pol: r.unique_crime_types for r in grid} == dict.fromkeys(["NORTH", "SOUTH"], len(COUNT_COLUMNS))


def test_malformed_records_are_set_aside_with_their_reason(spark, tmp_path):
    path = tmp_path / "stations.csv"
    # Deliberately damaged records, made up for this test.
    records = [
        '1,"FINE, NORTH",1,2,77.5,28.5,12.5', "2,TEXT,n/a,2,77.5,28.5,1", "3,PLACE,1,2,77.5,north,1", "4,SHORT,1",
        "5,LONG,1,2,77.5,28.5,1,x", "6,AREA,1,2,77.5,28.5,unknown", '7," EMPTY ""Q"" ",,,,,', "8,DECIMAL,3.0,NaN,77.5,28.5,",
        '9,"TWO\nLINES",bad,2,east,28.5,1',
    ]
    path.write_text("report_id,nm_pol,murder,theft,long,lat,totarea\n" + "\n".join(records) + "\n")
    out = str(tmp_path / "out")
    bad = {r["report_id"]: r for r in station_grid.load_station_file(spark, str(path), out).collect()}
    assert {k: (r["reason"], r["bad_column"], r["bad_text"]) for k, r in bad.items()} == {
        2: ("bad_number", "murder", "n/a"), 3: ("bad_number", "lat", "north"), 4: ("wrong_length", None, None),
        5: ("wrong_length", None, None), 9: ("bad_number", "murder", "bad"),
    }
    assert all(bad[k]["record"] == records[k - 1] for k in bad)
    good = {r["report_id"]: r for r in SnapshotTable(spark, out).read("stations").collect()}
    assert set(good) == {1, 6, 7, 8}
    assert (good[1]["nm_pol"], good[1]["murder"], good[1]["totarea"]) == ("FINE, NORTH", 1, 12.5)
    assert good[6]["totarea"] is None and good[7]["nm_pol"] == ' EMPTY "Q" ' and good[7]["lat"] is None and good[8]["murder"] == 3
    with pytest.raises(FileNotFoundError):
        station_grid.load_station_file(spark, str(tmp_path / "none.csv"), out)


def grid_rows(spark):
    names = ['A "B", C', " spaced ", "NA", "null", "Línea\ndos", None, "NORTH"]
    rows = [
        (0.1 * i + 0.30000000000000004, 70.02 + i, n, 10 + i, 2, "theft", 12.123456789012345, None, 0.25, 0.1 * i, "low", 1)
        for i, n in enumerate(names)
    ]
    return spark.createDataFrame([*rows, rows[0]], schemas.PUBLISHED_GRID)


def test_saved_grid_comes_back_from_its_csv_export(spark, tmp_path):
    grid = grid_rows(spark)
    station_grid.save_grid(grid, str(tmp_path / "saved"))
    export = SnapshotTable(spark, str(tmp_path / "saved")).commit().paths["grid_csv"]
    served = tmp_path / "served"
    served.mkdir()
    (served / "published_grid.csv").symlink_to(export)
    want = sorted(map(tuple, dashboard.prepare_grid(grid).collect()), key=str)
    assert sorted(map(tuple, dashboard.read_published_grid(spark, str(served)).collect()), key=str) == want
    # Other jobs start from the same file.
    assert dashboard.risk_kpis(spark, str(served)).count() > 0
    assert training.feature_statistics(spark, str(served)).count() == 5
    point = spark.createDataFrame([(1, 0.3, 70.0, 5, "theft")], schemas.PATROL_POINTS)
    assert matching.match_to_grid(point, dashboard.published(spark, str(served)), "point_id").first()["nm_pol"] == 'A "B", C'


def test_columns_missing_from_the_export_get_their_defaults(spark, tmp_path):
    (tmp_path / "published_grid.csv").write_text("total_crimes,lon_grid,lat_grid\n7,70.5,20.1\n")
    row = dashboard.read_published_grid(spark, str(tmp_path)).first()
    assert (row["lat_grid"], row["total_crimes"], row["mean_hour"], row["risk_type"], row["nm_pol"]) == (20.1, 7, 12.0, "unknown", "Unknown")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_grid_levels_equal_separate_builds(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    levels = station_grid.risk_grid_levels(spark, data_dir)
    reports = station_grid.stations(spark, data_dir)
    unnamed = reports.withColumn("nm_pol", F.lit(None).cast("string"))
    s = 0.1
    rounded = [(F.rint(F.col(c) / F.lit(s))).alias(c) for c in ("lat", "lon")]
    # Large cells counted in units of 0.02 degrees give the same groups as a build of their own.
    large = unnamed.select(*[c for c in unnamed.columns if c not in ("lat", "lon")], *[(c * 0.02).alias(n) for c, n in zip(rounded, ("lat", "lon"))])
    columns = ["total_crimes", "unique_crime_types", "top_crime_type", "risk_score", "risk_type"]
    for level, source in (("station", reports), ("cell", unnamed), ("coarse", large)):
        built = gridding.build_station_grid(source, with_hours=False)
        scale = F.lit(5.0 if level == "coarse" else 1.0)
        place = [F.round(F.col(c) * scale, 6) for c in ("lat_grid", "lon_grid")]
        want = sorted(map(tuple, built.select(*place, "nm_pol", *columns).collect()), key=str)
        own = levels.where(F.col("level") == level).select(F.round("lat_grid", 6), F.round("lon_grid", 6), "nm_pol", *columns)
        assert sorted(map(tuple, own.collect()), key=str) == want
