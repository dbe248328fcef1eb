"""Category totals, balancing weights, weighted counts and incident expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.functions.categories import (
    BALANCE_CAP,
    BALANCE_FACTOR,
    CATEGORIES,
    CATEGORY_OF_COLUMN,
    COUNT_COLUMNS,
    WEIGHT_OVERRIDES,
    weight_of,
    weighted_count,
)
from riskgrid.functions.hours import synthetic_hour


def present_count_columns(stations: DataFrame, wanted: list[str] | None = None) -> list[str]:
    """The wanted count columns that exist, in the wanted order."""
    wanted = wanted or COUNT_COLUMNS
    return [c for c in wanted if c in stations.columns]


def unpivot_counts(stations: DataFrame) -> DataFrame:
    """One row per station report and category with a positive count.

    Output: report_id, nm_pol, lat, lon, category, n.
    """
    cols = present_count_columns(stations)
    pairs = F.array(
        *[
            F.struct(F.lit(CATEGORY_OF_COLUMN[c]).alias("category"), F.col(c).cast("bigint").alias("n"))
            for c in cols
        ]
    )
    return (
        stations.select("report_id", "nm_pol", "lat", "lon", F.inline(pairs))
        .where(F.col("n") > 0)
    )


def category_totals(stations: DataFrame) -> DataFrame:
    """Total of each count column (0 for an all-null column) and its share.

    One aggregation with a partial (map-side) step; the seven totals are then
    turned into rows.  Output: category, total, share.
    """
    cols = present_count_columns(stations)
    sums = stations.agg(
        *[F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    long = sums.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(CATEGORY_OF_COLUMN[c]).alias("category"), F.col(c).alias("total")) for c in cols]
            )
        )
    )
    grand = F.sum("total").over(Window.partitionBy(F.lit(1)))
    return long.select(
        "category",
        "total",
        F.when(grand > 0, F.col("total") / grand).alias("share"),
    )


def total_extremes(totals: DataFrame) -> DataFrame:
    """Largest total with its category (ties: smaller name) and smallest positive total."""
    return totals.agg(
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("max_total"),
        F.min_by("category", F.struct(-F.col("total"), F.col("category"))).alias("max_category"),
        F.min(F.when(F.col("total") > 0, F.col("total"))).cast("bigint").alias("min_positive_total"),
    )


def category_weights(totals: DataFrame, overrides: dict[str, float] | None = None) -> DataFrame:
    """Balancing weight min(cap, factor*sqrt(M/T)) (1.0 for T = 0), the override
    that replaces it, and the rank of the final weight (ties by name)."""
    overrides = overrides or WEIGHT_OVERRIDES
    largest = F.max("total").over(Window.partitionBy(F.lit(1)))
    balanced = F.when(
        F.col("total") > 0,
        F.least(
            F.lit(BALANCE_CAP),
            F.lit(BALANCE_FACTOR) * F.sqrt(largest.cast("double") / F.col("total").cast("double")),
        ),
    ).otherwise(F.lit(1.0))
    with_weights = totals.select(
        "category",
        balanced.alias("balanced_weight"),
        F.coalesce(weight_of(F.col("category"), overrides), balanced).alias("weight"),
    )
    rank = F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.col("weight").desc(), F.col("category").asc())
    )
    return with_weights.withColumn("weight_rank", rank.cast("int"))


def weighted_counts(long: DataFrame, overrides: dict[str, float] | None = None) -> DataFrame:
    """Attach the category weight and weighted = max(1, floor(n * weight))."""
    weight = weight_of(F.col("category"), overrides)
    return long.withColumn("weight", weight).withColumn(
        "weighted", weighted_count(F.col("n"), F.col("weight"))
    )


def expand_incidents(weighted: DataFrame, chunk: int = 4096) -> DataFrame:
    """One synthetic incident per weighted count, seq = 1..weighted, with its hour.

    Counts are first cut into chunks of at most ``chunk`` incidents and the chunks are
    spread over the cluster, so one big count does not become one huge task.
    """
    w, size = F.col("weighted").cast("bigint"), F.lit(chunk).cast("bigint")
    chunks = (
        weighted.where(w > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1).cast("bigint"), w, size)))
        .repartition(weighted.sparkSession.sparkContext.defaultParallelism)
    )
    seqs = F.sequence(F.col("_first"), F.least(F.col("_first") + size - 1, w))
    hour = synthetic_hour(F.col("report_id"), F.col("category"), F.col("seq"))
    return chunks.withColumn("seq", F.explode(seqs)).select(
        "report_id", "category", "seq", "nm_pol", "lat", "lon", hour.alias("hour")
    )
