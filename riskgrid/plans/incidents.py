"""Jobs over the incident feed: ingestion, audits and the incident-based grid."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid.functions.categories import normalise_category
from riskgrid.functions.geo import cell_index
from riskgrid.functions.hours import daypart
from riskgrid.operators import gridding, incidents as inc
from riskgrid.operators.ranking import global_row_number
from riskgrid.session import shared_dir, work_path
from riskgrid.sources.store import SnapshotTable
from riskgrid.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident feed read with its declared schema."""
    return read_table(spark, data_dir, "incident_log")


def current_records(feed_df: DataFrame) -> DataFrame:
    """Latest version of every incident with its validation reason."""
    return inc.with_reason(inc.latest_versions(feed_df))


def current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid incidents, computed from the whole feed (lazy, not stored)."""
    return inc.current_valid(current_records(feed(spark, data_dir)))


def merge_into_store(store: SnapshotTable, new_records: DataFrame, batch: int = -1, attempts: int = 5) -> None:
    """Upsert feed records into the current-version snapshot by incident_id.

    The stored snapshot holds the latest record of every incident seen so far,
    valid or not; merging keeps, per id, the record with the latest
    recorded_at, so older or repeated deliveries change nothing.  When another
    writer commits first, the records are merged again into its version.
    """
    for _ in range(attempts):
        base = store.commit()
        paths = write_merged(store, store.read_version(base, "records"), new_records)
        try:
            store.commit_on(base, paths, batch)
            return
        except FileExistsError:
            continue
    raise FileExistsError(f"other writers kept committing under {store.root}")


def write_merged(store: SnapshotTable, previous: DataFrame | None, new_records: DataFrame) -> dict[str, str]:
    """Write ``previous`` merged with the new records, and its views; return their folders."""
    cols = inc.RECORD_COLUMNS
    incoming = new_records.select(*cols)
    combined = incoming if previous is None else previous.select(*cols).unionByName(incoming)
    latest = inc.with_reason(inc.latest_versions(combined))
    # Cut the lineage: the records are written once, then the views derive from them.
    paths = {name: store.new_path(name) for name in ("records", "current", "quarantine")}
    latest.write.mode("errorifexists").parquet(paths["records"])
    latest = new_records.sparkSession.read.parquet(paths["records"])
    inc.current_valid(latest).write.mode("errorifexists").parquet(paths["current"])
    inc.quarantined(latest).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def incident_store(spark: SparkSession, data_dir: str) -> SnapshotTable:
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return SnapshotTable(spark, work_path(spark, "incident_store", key))


def ingest(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """Merge the whole feed of ``data_dir`` into its current-incidents store."""
    store = incident_store(spark, data_dir)
    merge_into_store(store, feed(spark, data_dir))
    return store


def ingest_incident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed into one current valid record per incident, upserted by id."""
    return ingest(spark, data_dir).read("current")


def incident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose current version is invalid, with the first failing rule."""
    return inc.quarantined(current_records(feed(spark, data_dir)))


def incident_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents the feed corrected: versions, first/last category and whether it changed."""
    return inc.corrections(feed(spark, data_dir))


def normalise_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw crime type spelling, its category and its row count."""
    return (
        feed(spark, data_dir)
        .groupBy(F.col("crime_type").alias("raw_crime_type"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select("raw_crime_type", normalise_category(F.col("raw_crime_type")).alias("category"), "rows")
    )


def daypart_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid incidents per daypart and their share."""
    counts = (
        current_incidents(spark, data_dir)
        .groupBy(daypart(F.col("hour")).alias("daypart"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    )
    grand = F.sum("incidents").over(Window.partitionBy(F.lit(1)))
    return counts.select("daypart", "incidents", (F.col("incidents") / grand).alias("share"))


def cell_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour statistics per cell and station from real incident times."""
    snapped = gridding.snap(current_incidents(spark, data_dir))
    agg = snapped.groupBy("lat_index", "lon_index", "nm_pol").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.avg("hour").alias("mean_hour"),
        F.stddev_samp("hour").alias("_sd"),
        F.avg(F.when(F.col("hour").between(0, 6), 1.0).otherwise(0.0)).alias("night_prop"),
    )
    return agg.select(
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        "nm_pol",
        "incidents",
        "mean_hour",
        F.when(F.col("incidents") == 1, F.lit(0.0)).otherwise(F.col("_sd")).alias("std_hour"),
        "night_prop",
    )


def cell_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per cell, station and hour of day, with the share of the group."""
    snapped = gridding.snap(current_incidents(spark, data_dir))
    per_hour = snapped.groupBy("lat_index", "lon_index", "nm_pol", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents")
    )
    group_total = F.sum("incidents").over(Window.partitionBy("lat_index", "lon_index", "nm_pol"))
    return per_hour.select(
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        "nm_pol",
        "hour",
        "incidents",
        (F.col("incidents") / group_total).alias("share"),
    )


def build_risk_grid_from_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk grid from real incidents and hours, saved and returned."""
    grid = gridding.build_incident_grid(current_incidents(spark, data_dir))
    table = SnapshotTable(spark, work_path(spark, "incident_grid", hashlib.sha1(data_dir.encode()).hexdigest()[:12]))
    table.write({"grid": grid})
    return table.read("grid")


def approx_hot_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest cells by current valid incidents.

    The per-cell count is one aggregation with a map-side partial step, and
    the number of cells is bounded by the area covered, not by the feed; so the
    counts are exact (zero error) at no more cost than a sketch would need.
    """
    snapped = gridding.snap(current_incidents(spark, data_dir))
    counts = snapped.groupBy("lat_index", "lon_index").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents_estimate")
    )
    order = [F.col("incidents_estimate").desc(), F.col("lat_index").asc(), F.col("lon_index").asc()]
    top = counts.orderBy(*order).limit(k)
    return global_row_number(top, order, partitions=1).select(
        F.col("rank").cast("int"),
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        "incidents_estimate",
    )


def approx_distinct_incidents_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct incident ids per station name (HyperLogLog++, 2% error)."""
    return (
        feed(spark, data_dir)
        .groupBy("nm_pol")
        .agg(F.approx_count_distinct("incident_id", rsd=0.02).cast("bigint").alias("distinct_incidents"))
    )


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late incidents are reported, per source channel and month of occurrence.

    Over current valid incidents: the delay is reported_at - occurred_at in
    hours.  Per (source, month): incidents, mean delay, approximate median and
    95th percentile delay, the largest delay, and the share reported more than
    30 days late.  It sizes how far back streaming updates must reach.
    """
    records = inc.with_reason(inc.latest_versions(feed(spark, data_dir), extra=("source",)))
    valid = records.where(F.col("reason").isNull()).where(F.col("reported_at").isNotNull())
    # Wall-clock difference of the two local times, whatever the session time zone.
    delay = F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("reported_at")) / F.lit(3.6e9)
    rows = valid.select(
        "source", F.date_trunc("month", F.col("occurred_at")).cast("date").alias("month"), delay.alias("delay_hours")
    )
    return rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.avg("delay_hours").alias("mean_delay_hours"),
        F.percentile_approx("delay_hours", 0.5, 10000).alias("median_delay_hours"),
        F.percentile_approx("delay_hours", 0.95, 10000).alias("p95_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.avg(F.when(F.col("delay_hours") > 30 * 24, 1.0).otherwise(0.0)).alias("late_30d_share"),
    )


def cell_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid incidents per grid cell, category and month, with the change
    against the same cell and category in the previous month (0 when absent)."""
    snapped = gridding.snap(current_incidents(spark, data_dir))
    monthly = snapped.groupBy(
        "lat_index", "lon_index", "crime_type", F.date_trunc("month", F.col("occurred_at")).cast("date").alias("month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    w = Window.partitionBy("lat_index", "lon_index", "crime_type").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_count = F.lag("incidents").over(w)
    previous = F.when(prev_month == F.add_months(F.col("month"), -1), prev_count).otherwise(F.lit(0))
    return monthly.select(
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        F.col("crime_type").alias("category"),
        "month",
        "incidents",
        (F.col("incidents") - previous).cast("bigint").alias("change"),
    )


def station_vs_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station report counts against the incident feed, per station name and category.

    station_count = the category's yearly counts summed over station reports
    with that exact name (null counts as 0, repeated reports counted);
    feed_incidents = current valid incidents with that name and category.  The
    shares are each source's fraction of the name's total (null when that
    total is 0) and share_gap their absolute difference, so categories that
    one source over-reports stand out.  One row per (name, category) present
    in either source with a non-zero count.
    """
    from riskgrid.operators import weighting
    from riskgrid.plans.station_grid import stations

    reported = (
        weighting.unpivot_counts(stations(spark, data_dir))
        .groupBy("nm_pol", "category")
        .agg(F.sum("n").cast("bigint").alias("station_count"))
    )
    fed = (
        current_incidents(spark, data_dir)
        .groupBy("nm_pol", F.col("crime_type").alias("category"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("feed_incidents"))
    )
    both = reported.join(fed, ["nm_pol", "category"], "full_outer").select(
        "nm_pol",
        "category",
        F.coalesce("station_count", F.lit(0)).cast("bigint").alias("station_count"),
        F.coalesce("feed_incidents", F.lit(0)).cast("bigint").alias("feed_incidents"),
    )
    per_name = Window.partitionBy("nm_pol")
    station_share = F.col("station_count") / F.nullif(F.sum("station_count").over(per_name), F.lit(0))
    feed_share = F.col("feed_incidents") / F.nullif(F.sum("feed_incidents").over(per_name), F.lit(0))
    return both.select(
        "*",
        station_share.alias("station_share"),
        feed_share.alias("feed_share"),
        F.abs(station_share - feed_share).alias("share_gap"),
    )


# Tier order used to pick the highest tier among a cell's published rows.
_TIER_RANK = {"low": 1, "medium": 2, "high": 3}


def feed_vs_published_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid incidents of the feed against the published grid, per cell and station.

    The feed side counts current valid incidents snapped to their 0.02-degree
    cell, keyed by (cell, station name).  The published side drops exactly
    repeated rows and, per (cell, station name), counts the remaining rows,
    sums their weighted totals and keeps the highest tier among them (an older
    build may have left several rows for one key).  The sides are joined with a
    full outer join (a null station name matches a null name, not an empty
    one), so a key missing from either side still shows: ``status`` is
    ``feed_only``, ``published_only`` or ``both``.

    The feed counts raw incidents and the grid holds weighted totals, so the two
    are compared as shares of their own grand totals; ``share_gap`` is
    feed_share minus published_share (null when either total is 0).  A large
    positive gap marks a cell the published grid understates, a large negative
    one a cell whose published risk the feed no longer supports.
    """
    from riskgrid.plans.dashboard import published

    # Both sides group on the same null-free keys (the name with a null flag), so
    # the join below reuses the aggregates' partitioning instead of shuffling again.
    name_key = [F.coalesce(F.col("nm_pol"), F.lit("")).alias("_name"), F.col("nm_pol").isNull().alias("_no_name")]
    keys = ["lat_index", "lon_index", "_name", "_no_name"]
    fed = (
        gridding.snap(current_incidents(spark, data_dir))
        .groupBy("lat_index", "lon_index", *name_key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("feed_incidents"))
    )
    tier_rank = F.coalesce(
        *[F.when(F.col("risk_type") == F.lit(t), F.lit(r)) for t, r in _TIER_RANK.items()]
    )
    tier_name = F.coalesce(
        *[F.when(F.col("_tier") == F.lit(r), F.lit(t)) for t, r in _TIER_RANK.items()]
    )
    # Exact copies are removed with a partial (map-side) aggregate before the
    # per-key aggregate, so a key repeated many times never lands whole in one task.
    pub = (
        published(spark, data_dir)
        .where(F.col("lat_grid").isNotNull() & F.col("lon_grid").isNotNull())
        .dropDuplicates()
        .groupBy(
            cell_index(F.col("lat_grid")).alias("lat_index"),
            cell_index(F.col("lon_grid")).alias("lon_index"),
            *name_key,
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("published_rows"),
            F.coalesce(F.sum("total_crimes"), F.lit(0)).cast("bigint").alias("published_total"),
            F.max(tier_rank).alias("_tier"),
        )
    )
    status = (
        F.when(F.col("published_rows").isNull(), F.lit("feed_only"))
        .when(F.col("feed_incidents").isNull(), F.lit("published_only"))
        .otherwise(F.lit("both"))
    )
    shared_dir(spark)  # the checkpoint below goes to the shared folder
    both = (
        fed.join(pub, keys, "full_outer")
        .select(
            "lat_index",
            "lon_index",
            F.when(~F.col("_no_name"), F.col("_name")).alias("nm_pol"),
            F.coalesce("feed_incidents", F.lit(0)).cast("bigint").alias("feed_incidents"),
            F.coalesce("published_rows", F.lit(0)).cast("bigint").alias("published_rows"),
            F.coalesce("published_total", F.lit(0)).cast("bigint").alias("published_total"),
            "_tier",
            status.alias("status"),
        )
        # Written once so the grand totals and the result read it without recomputing the join.
        .checkpoint(eager=True)
    )
    totals = both.agg(
        F.sum("feed_incidents").alias("feed"), F.sum("published_total").alias("published")
    ).first()
    feed_total, published_total = totals["feed"] or 0, totals["published"] or 0
    feed_share = F.col("feed_incidents") / F.lit(float(feed_total)) if feed_total else F.lit(None).cast("double")
    published_share = (
        F.col("published_total") / F.lit(float(published_total)) if published_total else F.lit(None).cast("double")
    )
    return both.select(
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        "nm_pol",
        "feed_incidents",
        "published_rows",
        "published_total",
        tier_name.alias("published_tier"),
        feed_share.alias("feed_share"),
        published_share.alias("published_share"),
        (feed_share - published_share).alias("share_gap"),
        "status",
    )
