"""Incident-feed and request jobs against their reference SQL."""

import pytest

from riskgrid.plans import incidents as pi
from riskgrid.plans import reference_sql
from tests.oracle import assert_same


def test_ingest_and_quarantine_partition_the_ids(spark, odd_dir):
    ids = {r[0] for r in pi.feed(spark, odd_dir).select("incident_id").distinct().collect()}
    good = {r[0] for r in pi.ingest_incident_log(spark, odd_dir).select("incident_id").collect()}
    bad = {r[0] for r in pi.incident_quarantine(spark, odd_dir).select("incident_id").collect()}
    assert not (good & bad)
    assert good | bad == ids


def test_ingest_rerun_is_idempotent(spark, sf0001):
    first = sorted(map(tuple, pi.ingest_incident_log(spark, sf0001).collect()))
    second = sorted(map(tuple, pi.ingest_incident_log(spark, sf0001).collect()))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_distinct_estimate_within_ten_percent(spark, sf001):
    exact = {
        r[0]: r[1]
        for r in pi.feed(spark, sf001).groupBy("nm_pol").agg({"incident_id": "approx_count_distinct"}).collect()
    }
    from pyspark.sql import functions as F

    truth = {
        r[0]: r[1]
        for r in pi.feed(spark, sf001).groupBy("nm_pol").agg(F.count_distinct("incident_id")).collect()
    }
    est = {r[0]: r[1] for r in pi.approx_distinct_incidents_by_station(spark, sf001).collect()}
    assert set(est) == set(truth) == set(exact)
    for k, v in truth.items():
        assert abs(est[k] - v) <= 0.1 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_vs_feed_matches_sql(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(pi.station_vs_feed_counts(spark, d), d, reference_sql("station_vs_feed_counts"))


def test_delay_profile_counts_and_means(spark, odd_dir):
    from tests.oracle import duck

    got = {
        (r["source"], r["month"]): r
        for r in pi.reporting_delay_profile(spark, odd_dir).collect()
    }
    cols, rows = duck(
        odd_dir,
        """
        WITH cur AS (
          SELECT * EXCLUDE (rn) FROM (
            SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC) AS rn FROM incident_log
          ) WHERE rn = 1
        ), v AS (
          SELECT source, date_trunc('month', occurred_at)::DATE AS month,
                 (epoch_us(reported_at) - epoch_us(occurred_at)) / 3.6e9 AS d
          FROM cur
          WHERE lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) IN
                ('murder','rape','gangrape','robbery','theft','assualt murders','sexual harassement')
            AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 AND occurred_at IS NOT NULL
        )
        SELECT source, month, COUNT(*), AVG(d), MAX(d), AVG(CASE WHEN d > 720 THEN 1.0 ELSE 0.0 END) FROM v GROUP BY ALL
        """,
    )
    assert len(rows) == len(got)
    for source, month, n, mean, mx, late in rows:
        r = got[(source, month)]
        assert r["incidents"] == n
        assert r["mean_delay_hours"] == pytest.approx(mean)
        assert r["max_delay_hours"] == pytest.approx(mx)
        assert r["late_30d_share"] == pytest.approx(late)
        assert r["median_delay_hours"] <= r["p95_delay_hours"] <= r["max_delay_hours"] + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_vs_published_grid_matches_sql(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(pi.feed_vs_published_grid(spark, d), d, reference_sql("feed_vs_published_grid"))


def test_feed_vs_published_grid_small_case(spark, tmp_path):
    from datetime import datetime

    from riskgrid import schemas

    t = datetime(2024, 3, 1, 22, 0)
    # Made-up feed: incident 1 has two versions (the later moves it to cell 1431/3860),
    # 3 has a null station name, 4 is invalid (zero latitude) and 5 is an unknown type.
    feed = [
        (1, "A", "theft", 28.60, 77.20, t, t, datetime(2024, 3, 1, 23)),
        (1, "A", "theft", 28.62, 77.20, t, t, datetime(2024, 3, 2, 1)),
        (2, "A", " Robbery ", 28.621, 77.199, t, t, t),
        (3, None, "murder", 28.62, 77.20, t, t, t),
        (4, "B", "theft", 0.0, 77.20, t, t, t),
        (5, "B", "parking", 28.62, 77.20, t, t, t),
        (6, "C", "rape", 30.00, 70.00, t, t, t),
    ]
    spark.createDataFrame(
        [r + ("app", "made up") for r in feed], schemas.INCIDENT_LOG
    ).write.parquet(str(tmp_path / "incident_log.parquet"))
    # Made-up published grid: an exact copy of the A row, a second A row with a
    # different tier, float noise in a centre, a null name and a cell the feed lacks.
    row = dict(unique_crime_types=1, top_crime_type="theft", mean_hour=12.0, std_hour=1.0,
               night_prop=0.1, risk_score=0.5, top_crime_code=0)
    grid = [
        (28.62, 77.2, "A", 10, "low"),
        (28.62, 77.2, "A", 10, "low"),
        (28.620000000000005, 77.20000000000002, "A", 30, "high"),
        (28.62, 77.2, None, 5, "medium"),
        (10.0, 10.0, "D", 55, "medium"),
    ]
    spark.createDataFrame(
        [(la, lo, nm, tot, row["unique_crime_types"], row["top_crime_type"], row["mean_hour"],
          row["std_hour"], row["night_prop"], row["risk_score"], tier, row["top_crime_code"])
         for la, lo, nm, tot, tier in grid],
        schemas.PUBLISHED_GRID,
    ).write.parquet(str(tmp_path / "published_grid.parquet"))

    out = {
        (round(r["lat_grid"], 2), round(r["lon_grid"], 2), r["nm_pol"]): r
        for r in pi.feed_vs_published_grid(spark, str(tmp_path)).collect()
    }
    assert set(out) == {(28.62, 77.2, "A"), (28.62, 77.2, None), (30.0, 70.0, "C"), (10.0, 10.0, "D")}
    a = out[(28.62, 77.2, "A")]
    assert (a["feed_incidents"], a["published_rows"], a["published_total"]) == (2, 2, 40)
    assert (a["published_tier"], a["status"]) == ("high", "both")
    assert a["feed_share"] == pytest.approx(0.5) and a["published_share"] == pytest.approx(0.4)
    assert a["share_gap"] == pytest.approx(0.1)
    n = out[(28.62, 77.2, None)]
    assert (n["feed_incidents"], n["published_total"], n["status"]) == (1, 5, "both")
    c = out[(30.0, 70.0, "C")]
    assert (c["published_rows"], c["published_tier"], c["status"]) == (0, None, "feed_only")
    d = out[(10.0, 10.0, "D")]
    assert (d["feed_incidents"], d["status"]) == (0, "published_only")
    assert d["share_gap"] == pytest.approx(-0.55)
