"""Hand-written edge cases for each rule, on small made-up rows."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from riskgrid.functions import display, hours
from riskgrid.functions.categories import CATEGORIES, weighted_count
from riskgrid.functions.geo import cell_index
from riskgrid.operators import gridding, weighting
from riskgrid.operators.ranking import global_row_number, score_rank_tier
from riskgrid.plans.matching import hour_used, with_category_code


def test_balancing_weights(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 100), ("c", 1), ("d", 0)], "category string, total long")
    got = {r["category"]: r["balanced_weight"] for r in weighting.category_weights(totals).collect()}
    assert got == pytest.approx({"a": 3.0, "b": 9.0, "c": 20.0, "d": 1.0})


def test_weighted_count_floor_and_minimum(spark):
    df = spark.createDataFrame([(1, 0.2), (3, 1.5), (0, 20.0)], "n long, w double")
    assert [r[0] for r in df.select(weighted_count(F.col("n"), F.col("w"))).collect()] == [1, 4, 0]


def test_half_way_values_round_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (28.63,)], "x double")
    got = [r[0] for r in df.select(cell_index(F.col("x"), 1.0)).collect()]
    assert got[:3] == [2, 4, -2]
    assert df.select(cell_index(F.col("x"))).collect()[3][0] == 1432


def _cells(spark, counts):
    cols = {gridding._cat_col(c): 0 for c in CATEGORIES}
    cols.update({gridding._cat_col(k): v for k, v in counts.items()})
    return spark.createDataFrame([Row(**cols)])


def test_theft_yields_only_to_a_close_runner_up(spark):
    stays = gridding.with_top_category(_cells(spark, {"theft": 100, "robbery": 40})).first()
    yields = gridding.with_top_category(_cells(spark, {"theft": 100, "robbery": 41})).first()
    other = gridding.with_top_category(_cells(spark, {"murder": 100, "theft": 99})).first()
    assert stays["top_crime_type"] == "theft"
    assert yields["top_crime_type"] == "robbery"
    assert other["top_crime_type"] == "murder"


def test_tied_runners_up_go_to_the_smaller_name(spark):
    row = gridding.with_top_category(_cells(spark, {"theft": 200, "robbery": 120, "rape": 120})).first()
    assert row["runner_up_category"] == "rape" and row["top_crime_type"] == "rape"


def test_hour_statistics_of_one_and_four_incidents(spark):
    incidents = spark.createDataFrame(
        [
            (1, 10.0, 10.0, "theft", 5),
            (2, 20.0, 20.0, "theft", 0),
            (3, 20.0, 20.0, "theft", 6),
            (4, 20.0, 20.0, "robbery", 7),
            (5, 20.0, 20.0, "theft", 23),
        ],
        "incident_id long, lat double, lon double, crime_type string, hour int",
    ).withColumn("nm_pol", F.lit("X"))
    grid = {(r["lat_grid"], r["lon_grid"]): r for r in gridding.build_incident_grid(incidents).collect()}
    one = grid[(10.0, 10.0)]
    four = grid[(20.0, 20.0)]
    assert one["std_hour"] == 0.0 and one["mean_hour"] == 5.0
    assert four["night_prop"] == 0.5
    assert four["std_hour"] == pytest.approx(math.sqrt(sum((h - 9) ** 2 for h in (0, 6, 7, 23)) / 3))


def test_equal_scores_split_two_one_two(spark):
    grid = spark.createDataFrame(
        [(float(i), 0.0, f"N{i}", 7) for i in range(5)], "lat_grid double, lon_grid double, nm_pol string, total_crimes long"
    )
    tiered = score_rank_tier(grid, tie_order=[F.col("lat_grid"), F.col("lon_grid"), F.col("nm_pol")])
    tiers = [r["risk_type"] for r in tiered.orderBy("rank").collect()]
    assert tiers == ["low", "low", "medium", "high", "high"]


def test_single_row_is_low(spark):
    grid = spark.createDataFrame([(0.0, 0.0, "A", 3)], "lat_grid double, lon_grid double, nm_pol string, total_crimes long")
    assert score_rank_tier(grid).first()["risk_type"] == "low"


def test_global_row_number_matches_sorting(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    ranked = global_row_number(df, [F.col("k"), F.col("id")], "r").collect()
    assert sorted((r["r"], r["k"]) for r in ranked) == [(i + 1, i) for i in range(5000)]


def test_hour_fallbacks(spark):
    df = spark.createDataFrame(
        [(-1, 11.5), (24, 11.5), (None, 11.5), (24, None), (24, float("nan")), (7, 11.5)], "hour int, mean double"
    )
    row_mean = [r[0] for r in df.select(hour_used(F.col("hour"), F.col("mean"))).collect()]
    fixed = [r[0] for r in df.select(hour_used(F.col("hour"), F.col("mean"), "fixed")).collect()]
    assert row_mean == [11.5, 11.5, 12.0, 12.0, 12.0, 7.0]
    assert fixed == [12.0, 12.0, 12.0, 12.0, 12.0, 7.0]


def test_unseen_category_takes_code_zero(spark):
    grid = spark.createDataFrame([("robbery",), ("assualt murders",), (None,)], "top_crime_type string")
    pts = spark.createDataFrame([(1, "robbery"), (2, "arson"), (3, None), (4, "Robbery")], "point_id long, top_crime_type string")
    got = {r["point_id"]: (r["category_used"], r["category_code"], r["known"]) for r in with_category_code(pts, grid).collect()}
    assert got == {
        1: ("robbery", 1, True),
        2: ("assualt murders", 0, False),
        3: ("assualt murders", 0, False),
        4: ("assualt murders", 0, False),
    }


def test_dayparts_and_colours(spark):
    df = spark.createDataFrame([(6,), (7,), (12,), (18,), (21,)], "h int")
    assert [r[0] for r in df.select(hours.daypart(F.col("h"))).collect()] == [
        "Night", "Morning", "Afternoon", "Evening", "Night",
    ]
    s = spark.createDataFrame([(0.33,), (0.66,), (0.67,)], "s double")
    assert [r[0] for r in s.select(display.score_band(F.col("s"))).collect()] == ["green", "orange", "red"]
    t = spark.createDataFrame([("high",), ("HIGH",), (None,)], "t string")
    assert [r[0] for r in t.select(display.tier_colour(F.col("t"))).collect()] == ["red", "green", "green"]


def test_code_without_label_decodes_unknown(spark):
    df = spark.createDataFrame([(0,), (2,), (3,)], "c int")
    labels = F.array(F.lit("high"), F.lit("low"), F.lit("medium"))
    assert [r[0] for r in df.select(display.decode_label(F.col("c"), labels)).collect()] == ["high", "medium", "unknown"]


def test_summed_hours_equal_expanded_hours(spark):
    rows = spark.createDataFrame(
        [(r, c, w) for r, c, w in [(1, "theft", 1), (2, "murder", 23), (3, "rape", 24), (4, "theft", 25), (5, "robbery", 97), (6, "theft", 0)]],
        "report_id long, category string, weighted long",
    ).withColumn("nm_pol", F.lit("X")).withColumn("lat", F.lit(1.0)).withColumn("lon", F.lit(1.0))
    expanded = weighting.expand_incidents(rows, chunk=48)
    by_expansion = {
        r["report_id"]: (r["n"], r["s"], r["q"], r["night"])
        for r in expanded.groupBy("report_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("hour").alias("s"),
            F.sum(F.col("hour") * F.col("hour")).alias("q"),
            F.sum(F.when(F.col("hour") <= 6, 1).otherwise(0)).alias("night"),
        )
        .collect()
    }
    sums = hours.synthetic_hour_sums(F.col("report_id"), F.col("category"), F.col("weighted"), chunk=10)
    closed = {
        r["report_id"]: (r["n"], r["s"], r["q"], r["night"])
        for r in rows.select("report_id", sums["n"].alias("n"), sums["sum"].alias("s"), sums["sumsq"].alias("q"), sums["night"].alias("night")).collect()
    }
    assert {k: v for k, v in closed.items() if v[0] > 0} == by_expansion
    assert closed[6] == (0, 0, 0, 0)
    hours_seen = [r["hour"] for r in expanded.collect()]
    assert min(hours_seen) >= 0 and max(hours_seen) <= 23
    seqs = sorted((r["report_id"], r["seq"]) for r in expanded.collect())
    assert seqs == sorted((r, s) for r, w in [(1, 1), (2, 23), (3, 24), (4, 25), (5, 97)] for s in range(1, w + 1))
    per_row = expanded.withColumn("h2", hours.synthetic_hour(F.col("report_id"), F.col("category"), F.col("seq")))
    assert per_row.where(F.col("h2") != F.col("hour")).count() == 0


def test_hours_are_drawn_independently(spark):
    hour = hours.synthetic_hour(F.lit(1), F.lit("theft"), F.col("id"))
    counts = [r["count"] for r in spark.range(1, 24001).groupBy(hour.alias("h")).count().collect()]
    # Independent draws: 24 counts near 1000 whose squared distances add up to about 23 * 1000.
    assert len(counts) == 24
    assert 8 < sum((c - 1000) ** 2 for c in counts) / 1000 < 50


def test_expansion_count_equals_weighted_total(spark, sf0001):
    from riskgrid.plans import station_grid as sg

    total = sg.weighted_station_counts(spark, sf0001).select(F.sum("weighted")).first()[0]
    assert sg.expand_weighted_incidents(spark, sf0001).count() == total
