"""Streaming pipelines: many small batches, shuffled arrival and restarts give the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskgrid.operators import gridding
from riskgrid.plans import incidents as pi
from riskgrid.streaming import incidents as sinc


def _split_feed(spark, data_dir, parts=5):
    """Write the feed as ``parts`` files in a shuffled arrival order; returns their paths."""
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    feed = pi.feed(spark, data_dir).withColumn("_part", F.abs(F.xxhash64("incident_id", "recorded_at", F.lit(7))) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part_{p}")
        feed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _files_of(path):
    return [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".parquet")]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_parts(spark, odd_dir):
    return _split_feed(spark, odd_dir)


def test_stream_in_batches_with_restart_equals_batch(spark, odd_dir, feed_parts):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # First run sees three files, then stops; the restart sees all five.
    for i, part in enumerate(feed_parts[:3]):
        for j, f in enumerate(_files_of(part)):
            os.link(f, os.path.join(landing, f"f{i}_{j}.parquet"))
    sinc.run(spark, landing, root, max_files_per_trigger=1)
    for i, part in enumerate(feed_parts[3:], start=3):
        for j, f in enumerate(_files_of(part)):
            os.link(f, os.path.join(landing, f"f{i}_{j}.parquet"))
    store = sinc.run(spark, landing, root, max_files_per_trigger=1)
    assert store.finished()[-1][0] >= 4

    current = pi.current_incidents(spark, odd_dir)
    assert _rows(sinc.current_table(store)) == _rows(current.select(*sinc.inc.CURRENT_COLUMNS))

    snapped = gridding.snap(current)
    daily = snapped.groupBy(
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        F.to_date("occurred_at").alias("day"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    assert _rows(sinc.daily_table(store)) == _rows(daily)

    batch_grid = gridding.build_incident_grid(current)
    got = {(r[0], r[1], r[2]): r for r in sinc.grid_table(store).collect()}
    want = {(r[0], r[1], r[2]): r for r in batch_grid.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for a, b in zip(g, w):
            assert a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(1.0, abs(b)))


def _land(parts, landing, start=0):
    for i, part in enumerate(parts, start=start):
        for j, f in enumerate(_files_of(part)):
            os.link(f, os.path.join(landing, f"f{i}_{j}.parquet"))


def test_compacted_log_reads_like_the_full_log(spark, odd_dir, feed_parts):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(feed_parts[:2], landing)
    state = sinc.run(spark, landing, root, max_files_per_trigger=1, compact_after=1)
    first = state.base.commit().batch
    assert sinc.compact_log(state) == first  # nothing new: the base stays
    _land(feed_parts[2:], landing, start=2)
    # Not compacted yet: the base covers the first run, the log holds the rest.
    state = sinc.run(spark, landing, root, max_files_per_trigger=1, compact_after=1000)
    assert state.finished()[-1][0] > first == state.base.commit().batch
    want = _rows(pi.current_incidents(spark, odd_dir).select(*sinc.inc.CURRENT_COLUMNS))
    daily = _rows(sinc.daily_table(state))
    assert _rows(sinc.current_table(state)) == want
    assert sinc.compact_log(state, min_batches=1) == state.finished()[-1][0]
    assert _rows(sinc.current_table(state)) == want and _rows(sinc.daily_table(state)) == daily
    assert _rows(sinc.quarantine_table(state)) == _rows(pi.incident_quarantine(spark, odd_dir))


@pytest.mark.parametrize("stop", ["before", "after"])
def test_stream_stopped_around_a_batchs_end_loses_and_repeats_nothing(spark, odd_dir, feed_parts, monkeypatch, stop):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(feed_parts, landing)
    finish = sinc.create_text

    def stops(spark, path, text):
        if "b0000000002" in path:
            if stop == "after":
                finish(spark, path, text)
            raise RuntimeError("the machine went away")
        finish(spark, path, text)

    monkeypatch.setattr(sinc, "create_text", stops)
    with pytest.raises(Exception, match="the machine went away"):
        sinc.run(spark, landing, root, max_files_per_trigger=1)
    monkeypatch.setattr(sinc, "create_text", finish)
    state = sinc.run(spark, landing, root, max_files_per_trigger=1)
    current = pi.current_incidents(spark, odd_dir)
    assert _rows(sinc.current_table(state)) == _rows(current.select(*sinc.inc.CURRENT_COLUMNS))
    assert sinc.daily_table(state).agg(F.sum("incidents")).first()[0] == gridding.snap(current).count()
    again = _rows(sinc.daily_table(state))
    assert _rows(sinc.daily_table(sinc.run(spark, landing, root))) == again  # nothing new


def test_stream_keeps_no_state_in_memory_and_few_files_for_many_id_ranges(spark):
    from riskgrid import schemas

    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # Incidents made up for the test: 300 ids spread over 30 ranges, then corrections in a second
    # file, of which those of even ids are older than what is stored.
    day = "timestamp_ntz'2024-01-01 05:00:00' + make_dt_interval({})"
    made = {"incident_id": f"id * {2**sinc.ID_RANGE_BITS // 10}", "nm_pol": "'A'", "lat": "10.01D", "lon": "20.01D"}
    made |= {"occurred_at": day.format(0), "reported_at": day.format(1), "source": "'desk'", "description": "''"}
    for name, kind, recorded in (("f1", "theft", "10"), ("f2", "robbery", "int(if(id % 2 = 0, 5, 15))")):
        rows = made | {"crime_type": f"'{kind}'", "recorded_at": day.format(recorded)}
        frame = spark.range(300).selectExpr(*[f"{rows[c]} AS {c}" for c in schemas.INCIDENT_LOG.names])
        frame.coalesce(1).write.parquet(os.path.join(landing, name))
        os.link(_files_of(os.path.join(landing, name))[0], os.path.join(landing, f"{name}.parquet"))
        state = sinc.run(spark, landing, root, max_files_per_trigger=1)
        files = [f for _, _, found in os.walk(state.finished()[-1][1] + "/records") for f in found if f.endswith(".parquet")]
        assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert not os.path.exists(os.path.join(root, "checkpoint", "state"))
    kinds = {r[0]: r[1] for r in sinc.current_table(state).groupBy("crime_type").count().collect()}
    assert kinds == {"theft": 150, "robbery": 150}
    assert sinc.daily_table(state).collect()[0]["incidents"] == 300


def test_stream_has_no_python_step(spark, feed_parts):
    from riskgrid import schemas
    from riskgrid.streaming.source import read_stream

    plan = sinc.changes_stream(read_stream(spark, feed_parts[0], schemas.INCIDENT_LOG))._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_registered_stream_jobs_agree_with_the_batch_jobs(spark, odd_dir):
    from riskgrid.plans import streams

    current = pi.current_incidents(spark, odd_dir)
    assert _rows(streams.stream_incident_upsert(spark, odd_dir)) == _rows(current.select(*sinc.inc.CURRENT_COLUMNS))
    assert streams.stream_daily_cell_counts(spark, odd_dir).agg(F.sum("incidents")).first()[0] == gridding.snap(current).count()
    grid = streams.stream_incident_grid(spark, odd_dir).select("lat_grid", "lon_grid", "nm_pol", "total_crimes", "risk_type")
    assert sorted(map(tuple, grid.collect()), key=str) == sorted(map(tuple, pi.build_risk_grid_from_incidents(spark, odd_dir).select(*grid.columns).collect()), key=str)


def test_request_stream_answers_each_request_once(spark, sf001):
    from riskgrid.plans import scoring
    from riskgrid.plans.dashboard import published
    from riskgrid.sources.tables import read_table
    from riskgrid.streaming import requests as sreq

    raw = read_table(spark, sf001, "risk_requests")
    # Copies of a retried request are spread over different files (row position, not content).
    landing = tempfile.mkdtemp(prefix="requests-", dir="/tmp")
    numbered = raw.withColumn("_n", F.monotonically_increasing_id() % 3)
    for p in range(3):
        numbered.where(F.col("_n") == p).drop("_n").coalesce(1).write.parquet(os.path.join(landing, f"part_{p}"))
        for f in _files_of(os.path.join(landing, f"part_{p}")):
            os.link(f, os.path.join(landing, f"p{p}_{os.path.basename(f)}"))
    files_only = tempfile.mkdtemp(prefix="requests-files-", dir="/tmp")
    for f in sorted(os.listdir(landing)):
        if f.endswith(".parquet"):
            os.link(os.path.join(landing, f), os.path.join(files_only, f))
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    bundle = scoring.served_bundle(spark, sf001)
    grid = published(spark, sf001)
    sreq.run(spark, files_only, grid, bundle, root, max_files_per_trigger=1)
    sreq.run(spark, files_only, grid, bundle, root, max_files_per_trigger=1)  # restart: nothing new
    got = sreq.answers(spark, root)
    ids = [r[0] for r in got.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    want = scoring.answer_requests(scoring.rq.valid_requests(raw), grid, bundle)
    assert _rows(got.select(*want.columns)) == _rows(want)
