"""Jobs over the published risk grid: the dashboard's reports and checks.

The published grid is read with its declared schema; repeated rows count each
time, as the dashboard shows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid import schemas
from riskgrid.functions import display
from riskgrid.functions.categories import CATEGORIES, MIN_TOP_DIVERSITY
from riskgrid.functions.geo import CELL_SIZE, cell_centre, cell_index
from riskgrid.functions.hours import DEFAULT_HOUR, hour_cos, hour_sin
from riskgrid.operators.dictionary import code_table
from riskgrid.operators.ranking import global_row_number, rank_tier
from riskgrid.sources.tables import read_table

def grid_key_order() -> list[Column]:
    """Grid order: lat_grid, lon_grid, then nm_pol with null names first."""
    return [F.col("lat_grid").asc(), F.col("lon_grid").asc(), F.col("nm_pol").asc_nulls_first()]


# What a column that a saved grid lacks reads as; for the hour statistics also a missing value.
GRID_DEFAULTS = {
    "mean_hour": float(DEFAULT_HOUR),
    "std_hour": 0.0,
    "night_prop": 0.0,
    "risk_type": "unknown",
    "nm_pol": "Unknown",
    "top_crime_type": "Unknown",
}


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published grid as stored, from its Parquet table or else its CSV export.

    A column that the file lacks is filled with the default for a missing one.
    """
    stored = read_table(spark, data_dir, "published_grid")
    lacking = [f for f in schemas.PUBLISHED_GRID.fields if f.name not in stored.columns]
    return stored.withColumns({f.name: F.lit(GRID_DEFAULTS.get(f.name)).cast(f.dataType) for f in lacking}) if lacking else stored


def _nan_or_null(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def prepare_grid(raw: DataFrame) -> DataFrame:
    """Declared types, string categories, defaults for missing hour statistics and
    for absent columns, plus the cyclical encoding of the mean hour."""
    defaults = {name: F.lit(value) for name, value in GRID_DEFAULTS.items()}
    cols = []
    for field in schemas.PUBLISHED_GRID.fields:
        name = field.name
        if name in raw.columns:
            c = F.col(name).cast(field.dataType)
            if name == "top_crime_type":
                c = F.col(name).cast("string")
            if name in ("mean_hour", "std_hour", "night_prop"):
                c = F.when(_nan_or_null(c), defaults[name]).otherwise(c)
        elif name in defaults:
            c = defaults[name].cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(name))
    out = raw.select(*cols)
    return out.withColumn("hour_sin", hour_sin(F.col("mean_hour"))).withColumn(
        "hour_cos", hour_cos(F.col("mean_hour"))
    )


def read_published_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published grid ready for serving: typed, defaulted and hour-encoded."""
    return prepare_grid(published(spark, data_dir))


def _share(col: str) -> Column:
    return F.col(col) / F.sum(col).over(Window.partitionBy(F.lit(1)))


def top_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per top category, largest first (null types count in the total)."""
    grid = published(spark, data_dir)
    all_rows = grid.select(F.count(F.lit(1))).scalar()
    counts = (
        grid.where(F.col("top_crime_type").isNotNull())
        .groupBy("top_crime_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    ranked = global_row_number(counts, [F.col("rows").desc(), F.col("top_crime_type").asc()], "position")
    return ranked.select(
        F.col("position").cast("int"),
        "top_crime_type",
        "rows",
        (F.lit(100.0) * F.col("rows") / all_rows).alias("pct"),
    )


def diversity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct top categories against the seven categories; flags fewer than five."""
    n = published(spark, data_dir).agg(F.count_distinct("top_crime_type").cast("bigint").alias("d"))
    return n.select(
        F.col("d").alias("distinct_top_types"),
        F.lit(len(CATEGORIES)).cast("int").alias("n_categories"),
        (F.col("d") < MIN_TOP_DIVERSITY).alias("low_diversity"),
    )


def grid_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean position of the grid rows: the map centre."""
    return published(spark, data_dir).agg(
        F.avg("lat_grid").alias("center_lat"), F.avg("lon_grid").alias("center_lon")
    )


def available_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct top categories in code-point order with their position."""
    table = code_table(published(spark, data_dir), "top_crime_type")
    return table.select((F.col("code") + 1).cast("int").alias("position"), "top_crime_type")


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per tier and the total of weighted incidents."""
    return published(spark, data_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("grid_rows"),
        F.count_if(F.col("risk_type") == "high").cast("bigint").alias("high_rows"),
        F.count_if(F.col("risk_type") == "medium").cast("bigint").alias("medium_rows"),
        F.count_if(F.col("risk_type") == "low").cast("bigint").alias("low_rows"),
        F.sum("total_crimes").cast("bigint").alias("total_incidents"),
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per stored tier."""
    counts = published(spark, data_dir).groupBy("risk_type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.select("risk_type", "rows", _share("rows").alias("share"))


def grid_rows_by_tier(spark: SparkSession, data_dir: str, tier: str = "high") -> DataFrame:
    """Every published row of one tier, unchanged."""
    return published(spark, data_dir).where(F.col("risk_type") == F.lit(tier))


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent top categories."""
    counts = (
        published(spark, data_dir)
        .where(F.col("top_crime_type").isNotNull())
        .groupBy("top_crime_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("top_crime_type").asc()]
    top = counts.orderBy(*order).limit(k)
    return global_row_number(top, order, partitions=1).select(
        F.col("rank").cast("int"), "top_crime_type", "rows"
    )


def _top_rows(grid: DataFrame, tier: str, k: int, highest: bool) -> DataFrame:
    score = F.col("risk_score").desc() if highest else F.col("risk_score").asc()
    total = F.col("total_crimes").desc() if highest else F.col("total_crimes").asc()
    order = [score, *grid_key_order(), total, F.col("top_crime_type").asc_nulls_first()]
    top = grid.where(F.col("risk_type") == F.lit(tier)).orderBy(*order).limit(k)
    return global_row_number(top, order, partitions=1).select(
        F.col("rank").cast("int"), "lat_grid", "lon_grid", "nm_pol", "risk_score", "total_crimes", "top_crime_type"
    )


def hot_spots(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-scoring rows tiered high."""
    return _top_rows(published(spark, data_dir), "high", k, highest=True)


def safe_zones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k lowest-scoring rows tiered low."""
    return _top_rows(published(spark, data_dir), "low", k, highest=False)


def _two_decimals(x: Column) -> Column:
    # format_number rounds half-even on the exact binary value; drop grouping commas.
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker data per grid row: position, label, tier, score text and colours."""
    return published(spark, data_dir).select(
        F.round("lat_grid", 4).alias("lat"),
        F.round("lon_grid", 4).alias("lon"),
        F.coalesce(F.col("nm_pol"), F.lit("Unknown")).alias("name"),
        F.upper("risk_type").alias("tier_label"),
        "risk_score",
        _two_decimals(F.col("risk_score")).alias("score_text"),
        (F.lit(100.0) * F.col("risk_score")).alias("risk_pct"),
        "total_crimes",
        "top_crime_type",
        display.score_band(F.col("risk_score")).alias("score_colour"),
        display.tier_colour(F.col("risk_type")).alias("tier_colour"),
    )


def score_band_vs_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tiers against score colour bands, flagging the pairs that agree."""
    banded = published(spark, data_dir).select(
        "risk_type", display.score_band(F.col("risk_score")).alias("score_colour")
    )
    counts = banded.groupBy("risk_type", "score_colour").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    agrees = (
        ((F.col("risk_type") == "high") & (F.col("score_colour") == "red"))
        | ((F.col("risk_type") == "medium") & (F.col("score_colour") == "orange"))
        | ((F.col("risk_type") == "low") & (F.col("score_colour") == "green"))
    )
    return counts.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def tier_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed advice list of every tier present in the grid."""
    tiers = published(spark, data_dir).select("risk_type").distinct()
    advice = display.tier_advice(F.col("risk_type"))
    return tiers.select("risk_type", F.size(advice).cast("int").alias("n_advice"), advice.alias("advice"))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based alphabetical codes of the top categories and whether stored codes agree."""
    grid = published(spark, data_dir)
    table = code_table(grid, "top_crime_type")
    agree = (
        grid.where(F.col("top_crime_type").isNotNull())
        .join(table.select("top_crime_type", "code"), "top_crime_type")
        .groupBy("top_crime_type")
        .agg(F.bool_and(F.col("top_crime_code") == F.col("code")).alias("stored_code_agrees"))
    )
    return table.join(agree, "top_crime_type").select("top_crime_type", "code", "rows", "stored_code_agrees")


def risk_class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical class codes of the tier target (high 0, low 1, medium 2)."""
    return code_table(published(spark, data_dir), "risk_type")


def published_grid_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending row counts for the eight serving checks (0 when clean)."""
    grid = published(spark, data_dir)
    cols = grid.columns
    repeated_rows = grid.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).select(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
    ).scalar()
    repeated_keys = grid.groupBy("lat_grid", "lon_grid", "nm_pol").agg(F.count(F.lit(1)).alias("n")).select(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
    ).scalar()
    max_total = grid.select(F.max("total_crimes")).scalar()
    expected = F.when(max_total > 0, F.col("total_crimes") / max_total).otherwise(F.lit(0.0))
    table = code_table(grid, "top_crime_type").select(
        F.col("top_crime_type").alias("_t"), F.col("code").alias("_code")
    )
    coded = grid.join(table, grid["top_crime_type"] == table["_t"], "left")
    flags = coded.agg(
        F.count_if(F.col("nm_pol").isNull()).cast("bigint").alias("null_names"),
        F.count_if(F.col("top_crime_type").isNull()).cast("bigint").alias("null_top_types"),
        F.count_if(
            _nan_or_null(F.col("mean_hour")) | _nan_or_null(F.col("std_hour")) | _nan_or_null(F.col("night_prop"))
        ).cast("bigint").alias("missing_hour_stats"),
        F.count_if(
            F.abs(F.col("risk_score") - expected) > F.lit(1e-9) * F.abs(expected)
        ).cast("bigint").alias("score_mismatch"),
        F.count_if(
            F.col("top_crime_type").isNotNull() & ~F.col("top_crime_code").eqNullSafe(F.col("_code"))
        ).cast("bigint").alias("code_mismatch"),
        F.count_if(~F.coalesce(F.col("risk_type").isin("low", "medium", "high"), F.lit(False)))
        .cast("bigint")
        .alias("bad_tier"),
    )
    checks = [
        ("repeated_rows", repeated_rows),
        ("repeated_keys", repeated_keys),
        ("null_names", F.col("null_names")),
        ("null_top_types", F.col("null_top_types")),
        ("missing_hour_stats", F.col("missing_hour_stats")),
        ("score_mismatch", F.col("score_mismatch")),
        ("code_mismatch", F.col("code_mismatch")),
        ("bad_tier", F.col("bad_tier")),
    ]
    return flags.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check"), v.cast("bigint").alias("rows")) for n, v in checks]))
    )


def retier_published_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute score, rank and tier of every published row from its total."""
    grid = published(spark, data_dir)
    max_total = grid.select(F.max("total_crimes")).scalar()
    n_rows = grid.select(F.count(F.lit(1))).scalar()
    scored = grid.withColumn(
        "new_score", F.when(max_total > 0, F.col("total_crimes") / max_total).otherwise(F.lit(0.0))
    )
    rest = [c for c in grid.columns if c not in ("lat_grid", "lon_grid", "nm_pol")]
    order = [F.col("new_score").asc(), *grid_key_order(), *[F.col(c).asc_nulls_first() for c in rest]]
    ranked = global_row_number(scored, order, "rank", salt=True)
    return ranked.select(
        F.col("rank").cast("bigint"),
        "lat_grid",
        "lon_grid",
        "nm_pol",
        "total_crimes",
        F.col("new_score").alias("risk_score"),
        rank_tier(F.col("rank"), n_rows).alias("risk_type"),
        F.col("risk_type").alias("stored_risk_type"),
    )


def grid_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published grid against a fresh build from station counts: added, dropped, re-tiered rows."""
    from riskgrid.plans.station_grid import grid_from_stations

    old = (
        published(spark, data_dir)
        .where(F.col("nm_pol").isNotNull())
        .withColumn("lat_index", cell_index(F.col("lat_grid"), CELL_SIZE))
        .withColumn("lon_index", cell_index(F.col("lon_grid"), CELL_SIZE))
        .groupBy("lat_index", "lon_index", "nm_pol")
        .agg(
            F.min_by(
                F.struct("risk_type", "total_crimes"), F.struct(-F.col("total_crimes"), F.col("risk_type"))
            ).alias("_o")
        )
        .select(
            "lat_index",
            "lon_index",
            "nm_pol",
            F.col("_o.risk_type").alias("old_risk_type"),
            F.col("_o.total_crimes").alias("old_total"),
        )
    )
    new = (
        grid_from_stations(spark, data_dir, with_hours=False)
        .withColumn("lat_index", cell_index(F.col("lat_grid"), CELL_SIZE))
        .withColumn("lon_index", cell_index(F.col("lon_grid"), CELL_SIZE))
        .select(
            "lat_index",
            "lon_index",
            "nm_pol",
            F.col("risk_type").alias("new_risk_type"),
            F.col("total_crimes").alias("new_total"),
        )
    )
    both = old.join(new, ["lat_index", "lon_index", "nm_pol"], "full_outer")
    change = (
        F.when(F.col("old_total").isNull(), F.lit("added"))
        .when(F.col("new_total").isNull(), F.lit("dropped"))
        .when(~F.col("old_risk_type").eqNullSafe(F.col("new_risk_type")), F.lit("retiered"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        cell_centre(F.col("lat_index")).alias("lat_grid"),
        cell_centre(F.col("lon_index")).alias("lon_grid"),
        "nm_pol",
        "old_risk_type",
        "new_risk_type",
        F.col("old_total").cast("bigint"),
        F.col("new_total").cast("bigint"),
        change.alias("change"),
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's whole data load as one long table.

    One row per item of each section (kpis, centre, tiers, categories,
    hot_spots, safe_zones, map): ``section``, ``position`` within it, a
    ``label``, a numeric ``value`` and the full item as JSON in ``detail``.
    """

    def section(name: str, df: DataFrame, label: Column, value: Column, position: Column) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            position.cast("int").alias("position"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("detail"),
        )

    kpis = risk_kpis(spark, data_dir)
    centre = grid_centroid(spark, data_dir)
    tiers = tier_distribution(spark, data_dir)
    cats = top_category_distribution(spark, data_dir)
    hot = hot_spots(spark, data_dir)
    safe = safe_zones(spark, data_dir)
    layer = map_layer(spark, data_dir)
    parts = [
        section("kpis", kpis, F.lit("grid_rows"), F.col("grid_rows"), F.lit(1)),
        section("centre", centre, F.lit("center"), F.col("center_lat"), F.lit(1)),
        section("tiers", tiers, F.col("risk_type"), F.col("rows"), F.lit(None)),
        section("categories", cats, F.col("top_crime_type"), F.col("rows"), F.col("position")),
        section("hot_spots", hot, F.col("nm_pol"), F.col("risk_score"), F.col("rank")),
        section("safe_zones", safe, F.col("nm_pol"), F.col("risk_score"), F.col("rank")),
        section("map", layer, F.col("name"), F.col("risk_score"), F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
