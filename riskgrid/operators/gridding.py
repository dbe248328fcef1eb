"""Snapping to the 0.02-degree grid and the per-cell aggregates of the risk grid.

The grid build is one aggregation.  Each input row carries its weighted count
per category (and, when wanted, the sums of its synthetic hours); grouping by
(cell, station name) then sums them with a map-side partial step, so a hot
cell is pre-aggregated before the shuffle.  The dominant category, the number
of categories and the hour statistics all follow row-wise from those sums.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.categories import (
    CATEGORIES,
    CATEGORY_OF_COLUMN,
    DOMINANT_CATEGORY,
    RUNNER_UP_RATIO,
    WEIGHT_OVERRIDES,
    weighted_count,
)
from riskgrid.functions.geo import CELL_SIZE, cell_centre, cell_index
from riskgrid.functions.hours import hour_stats_from_sums, synthetic_hour_sums
from riskgrid.operators.ranking import global_row_number, rank_tier, score_rank_tier
from riskgrid.operators.weighting import present_count_columns
from riskgrid.session import shared_dir

KEY = ["lat_grid", "lon_grid", "nm_pol"]

GRID_COLUMNS = [
    "lat_grid",
    "lon_grid",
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


def _cat_col(category: str) -> str:
    return "c_" + category.replace(" ", "_")


def snap(df: DataFrame, lat: str = "lat", lon: str = "lon", size: float = CELL_SIZE) -> DataFrame:
    """Add lat_index, lon_index, lat_grid, lon_grid for rows with both coordinates."""
    return (
        df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .withColumn("lat_index", cell_index(F.col(lat), size))
        .withColumn("lon_index", cell_index(F.col(lon), size))
        .withColumn("lat_grid", cell_centre(F.col("lat_index"), size))
        .withColumn("lon_grid", cell_centre(F.col("lon_index"), size))
    )


def station_category_weights(stations: DataFrame, overrides: dict[str, float] | None = None) -> DataFrame:
    """Per station row, one column per category with its weighted count (0 if none)."""
    overrides = overrides or WEIGHT_OVERRIDES
    cols = present_count_columns(stations)
    out = stations
    for c in cols:
        cat = CATEGORY_OF_COLUMN[c]
        n = F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))
        out = out.withColumn(_cat_col(cat), weighted_count(n, F.lit(float(overrides[cat]))))
    for cat in CATEGORIES:
        if _cat_col(cat) not in out.columns:
            out = out.withColumn(_cat_col(cat), F.lit(0).cast("bigint"))
    return out


def _hour_sum_columns(df: DataFrame) -> DataFrame:
    """Add h_n, h_sum, h_sumsq, h_night: synthetic hour sums over all categories of a station row."""
    # Each category's sums are a column of their own first, so they are worked out once, not once a field.
    sums = {f"_h_{_cat_col(c)}": synthetic_hour_sums(F.col("report_id"), F.lit(c), F.col(_cat_col(c))) for c in CATEGORIES}
    totals = {f"h_{k}": reduce(add, [F.col(h)[k] for h in sums]) for k in ("n", "sum", "sumsq", "night")}
    return df.withColumns(sums).withColumns(totals).drop(*sums)


def aggregate_cells(rows: DataFrame, with_hours: bool = True) -> DataFrame:
    """Sum per-row category counts (and hour sums) by (cell, station name).

    ``rows`` carries lat_index, lon_index, nm_pol, one ``c_<category>`` column
    per category and, with hours, h_n, h_sum, h_sumsq, h_night.  One row per
    group with at least one incident comes out, with total_crimes, reports (rows
    that contributed) and the summed columns.
    """
    cat_cols = [_cat_col(c) for c in CATEGORIES]
    row_total = sum((F.col(c) for c in cat_cols[1:]), F.col(cat_cols[0]))
    rows = rows.withColumn("_row_total", row_total)
    aggs = [F.sum(c).cast("bigint").alias(c) for c in cat_cols]
    aggs += [
        F.sum("_row_total").cast("bigint").alias("total_crimes"),
        F.count(F.when(F.col("_row_total") > 0, F.lit(1))).cast("bigint").alias("reports"),
    ]
    if with_hours:
        aggs += [F.sum(c).cast("bigint").alias(c) for c in ["h_n", "h_sum", "h_sumsq", "h_night"]]
    cells = rows.groupBy("lat_index", "lon_index", "nm_pol").agg(*aggs).where(F.col("total_crimes") > 0)
    return cells.withColumn("lat_grid", cell_centre(F.col("lat_index"))).withColumn(
        "lon_grid", cell_centre(F.col("lon_index"))
    )


def station_cells(
    stations: DataFrame, with_hours: bool = True, overrides: dict[str, float] | None = None
) -> DataFrame:
    """One row per (cell, station name) with at least one weighted incident.

    Reports with a null coordinate are left out; each report adds its weighted
    count per category and, with hours, the sums of its synthetic hours.
    """
    rows = station_category_weights(snap(stations), overrides)
    if with_hours:
        rows = _hour_sum_columns(rows)
    return aggregate_cells(rows, with_hours)


def incident_cells(incidents: DataFrame, with_hours: bool = True) -> DataFrame:
    """One row per (cell, station name) from current valid incidents (weight 1 each)."""
    rows = snap(incidents)
    for cat in CATEGORIES:
        rows = rows.withColumn(_cat_col(cat), (F.col("crime_type") == F.lit(cat)).cast("bigint"))
    if with_hours:
        h = F.col("hour").cast("bigint")
        rows = (
            rows.withColumn("h_n", F.lit(1).cast("bigint"))
            .withColumn("h_sum", h)
            .withColumn("h_sumsq", h * h)
            .withColumn("h_night", F.when(F.col("hour").between(0, 6), 1).otherwise(0).cast("bigint"))
        )
    return aggregate_cells(rows, with_hours)


def ranked_categories(cells: DataFrame) -> Column:
    """array<struct<neg:bigint, category:string>> of the categories present in a
    cell, ordered by count descending then name ascending."""
    items = F.array(
        *[F.struct((-F.col(_cat_col(c))).alias("neg"), F.lit(c).alias("category")) for c in CATEGORIES]
    )
    return F.array_sort(F.filter(items, lambda s: s["neg"] < 0))


def with_top_category(cells: DataFrame) -> DataFrame:
    """Add unique_crime_types, categories, mode/runner-up and the diverse top_crime_type."""
    ranked = ranked_categories(cells)
    out = cells.withColumn("_ranked", ranked)
    mode = F.get(F.col("_ranked"), 0)
    runner = F.get(F.col("_ranked"), 1)
    out = (
        out.withColumn("unique_crime_types", F.size("_ranked").cast("bigint"))
        .withColumn("categories", F.array_sort(F.transform("_ranked", lambda s: s["category"])))
        .withColumn("mode_category", mode["category"])
        .withColumn("mode_count", (-mode["neg"]).cast("bigint"))
        .withColumn("runner_up_category", runner["category"])
        .withColumn("runner_up_count", (-runner["neg"]).cast("bigint"))
    )
    yields = (
        (F.col("mode_category") == F.lit(DOMINANT_CATEGORY))
        & F.col("runner_up_count").isNotNull()
        & (
            F.col("runner_up_count").cast("double") / F.col("mode_count").cast("double")
            > F.lit(RUNNER_UP_RATIO)
        )
    )
    top = F.when(yields, F.col("runner_up_category")).otherwise(
        F.coalesce(F.col("mode_category"), F.lit(DOMINANT_CATEGORY))
    )
    return out.withColumn("top_crime_type", top).drop("_ranked")


def alphabetical_code(
    df: DataFrame, col: str = "top_crime_type", out: str = "top_crime_code", source: DataFrame | None = None
) -> DataFrame:
    """0-based position of ``col`` among its distinct values (in ``source``, by
    default ``df``) sorted by code point.

    Only for columns over the fixed category set: the sorted list is one
    bounded array, computed as a scalar subquery.
    """
    source = df if source is None else source
    dictionary = source.select(F.array_sort(F.collect_set(F.col(col)))).scalar()
    return df.withColumn(out, (F.array_position(dictionary, F.col(col)) - F.lit(1)).cast("int"))


def finish_grid(cells: DataFrame, with_hours: bool = True) -> DataFrame:
    """Score, rank, tier and code the aggregated cells into the 12 grid columns.

    The aggregated cells are checkpointed to the shared folder first: the
    largest total, the row count, the category list and the two sides of the
    distributed rank all read them, and without the cut each would redo the
    scan and aggregation of the whole input.
    """
    shared_dir(cells.sparkSession)
    cells = cells.checkpoint(eager=True)
    out = with_top_category(cells)
    if with_hours:
        stats = hour_stats_from_sums(F.col("h_n"), F.col("h_sum"), F.col("h_sumsq"), F.col("h_night"))
        for name, expr in stats.items():
            out = out.withColumn(name, expr)
    else:
        for name in ["mean_hour", "std_hour", "night_prop"]:
            out = out.withColumn(name, F.lit(None).cast("double"))
    out = out.select(
        "lat_index", "lon_index", *KEY, "total_crimes", "unique_crime_types", "top_crime_type",
        "mean_hour", "std_hour", "night_prop",
    )
    tiered = score_rank_tier(
        out,
        tie_order=[F.col("lat_index").asc(), F.col("lon_index").asc(), F.col("nm_pol").asc_nulls_first()],
        rank_col="_rank",
    )
    return alphabetical_code(tiered, source=out).select(*GRID_COLUMNS)


def build_incident_grid(incidents: DataFrame) -> DataFrame:
    """The risk grid from current valid incidents with their real hours."""
    return finish_grid(incident_cells(incidents), True)


def build_station_grid(
    stations: DataFrame, with_hours: bool = True, overrides: dict[str, float] | None = None
) -> DataFrame:
    """The risk grid from station counts: one row per (cell, station name)."""
    return finish_grid(station_cells(stations, with_hours, overrides), with_hours)


LEVEL_COLUMNS = ["level", *KEY, "total_crimes", "unique_crime_types", "top_crime_type", "risk_score", "risk_type"]


def build_grid_levels(stations: DataFrame, size: float = CELL_SIZE, coarse: float = 0.1) -> DataFrame:
    """The risk grid per station within a cell (level ``station``), per cell (``cell``) and per
    larger cell (``coarse``), from one pass over the reports.

    Scores, ranks and tiers are those of a build of each level alone.
    """
    rows = station_category_weights(snap(stations, size=size))
    rows = rows.withColumns({"_li": cell_index(F.col("lat"), coarse), "_lj": cell_index(F.col("lon"), coarse)})
    fine, name, large = [F.col("lat_index"), F.col("lon_index")], F.col("nm_pol"), [F.col("_li"), F.col("_lj")]
    # Columns in the order of their bits in the grouping id: 1 where a level leaves one out.
    level = F.when(F.grouping_id() == 0b00011, "station").when(F.grouping_id() == 0b00111, "cell").otherwise("coarse")
    sums = [F.sum(_cat_col(c)).cast("bigint").alias(_cat_col(c)) for c in CATEGORIES]
    cells = rows.groupingSets([[*fine, name], fine, large], *fine, name, *large).agg(level.alias("level"), *sums)
    total = reduce(add, [F.col(_cat_col(c)) for c in CATEGORIES])
    side = F.when(F.col("level") == "coarse", F.lit(float(coarse))).otherwise(F.lit(float(size)))
    cells = cells.withColumns(
        {
            "total_crimes": total,
            "_i": F.coalesce("lat_index", "_li"),
            "_j": F.coalesce("lon_index", "_lj"),
            "lat_grid": F.coalesce("lat_index", "_li").cast("double") * side,
            "lon_grid": F.coalesce("lon_index", "_lj").cast("double") * side,
        }
    ).where("total_crimes > 0")
    shared_dir(cells.sparkSession)
    cells = with_top_category(cells.checkpoint())
    per_level = cells.groupBy("level").agg(F.max("total_crimes").alias("_largest"), F.count(F.lit(1)).alias("_n"))  # three rows
    scored = cells.join(F.broadcast(per_level), "level").withColumn("risk_score", F.col("total_crimes") / F.col("_largest"))
    order = [F.col("level"), F.col("risk_score"), F.col("_i"), F.col("_j"), F.col("nm_pol").asc_nulls_first()]
    ranked = global_row_number(scored, order, "_rank").checkpoint()
    # Ranks run on from level to level; each level counts from its own first.
    first = ranked.groupBy("level").agg(F.min("_rank").alias("_first"))  # three rows
    ranked = ranked.join(F.broadcast(first), "level")
    return ranked.withColumn("risk_type", rank_tier(F.col("_rank") - F.col("_first") + 1, F.col("_n"))).select(*LEVEL_COLUMNS)
