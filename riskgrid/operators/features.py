"""Model features of grid rows: assembly, scaling, the seeded split and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.hours import DEFAULT_HOUR, hour_cos, hour_sin
from riskgrid.operators.ranking import global_row_number

SPLIT_SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 3

CODE_FEATURE = "top_crime_code"
# Named feature lists, in the order in which the models see them.
ENCODINGS = {
    "linear": ("total_crimes", "unique_crime_types", "mean_hour", "std_hour", "night_prop", CODE_FEATURE),
    "cyclical": ("total_crimes", "unique_crime_types", "hour_sin", "hour_cos", "night_prop", CODE_FEATURE),
}
LINEAR, CYCLICAL = ENCODINGS["linear"], ENCODINGS["cyclical"]


def _zero_if_missing(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def slots(values: dict[str, Column], features: tuple[str, ...]) -> list[Column]:
    """x0, x1, ...: the chosen ``features``, in order, from the columns that hold them."""
    unknown = [n for n in features if n not in values]
    if unknown or not features:
        raise ValueError(f"features must come from {sorted(values)}, not {unknown}")
    return [values[n].cast("double").alias(f"x{i}") for i, n in enumerate(features)]


def raw_features(grid: DataFrame, features: tuple[str, ...] = LINEAR) -> DataFrame:
    """Grid rows with the chosen features as x0, x1, ...; nulls and NaN count as 0.

    For the sine and cosine of the mean hour, a missing hour is read as 12 first.
    """
    mean_hour = F.col("mean_hour").cast("double")
    hour = F.when(mean_hour.isNull() | F.isnan(mean_hour), F.lit(float(DEFAULT_HOUR))).otherwise(mean_hour)
    names = ("total_crimes", "unique_crime_types", "mean_hour", "std_hour", "night_prop", CODE_FEATURE)
    values = {n: _zero_if_missing(F.col(n).cast("double")) for n in names}
    values |= {"hour_sin": hour_sin(hour), "hour_cos": hour_cos(hour)}
    return grid.select("*", *slots(values, features))


def feature_stats(df: DataFrame, features: tuple[str, ...] = LINEAR) -> DataFrame:
    """position, feature, mean, population std and scale (std, or 1 when 0) of every number.

    The category code has no row: it is a label, not a quantity, and is never scaled.
    """
    numbers = [(i, n) for i, n in enumerate(features) if n != CODE_FEATURE]
    if not numbers:
        schema = "position int, feature string, mean double, std double, scale double"
        return df.sparkSession.createDataFrame([], schema)
    aggs = [f(f"x{i}").alias(f"{a}{i}") for i, _ in numbers for a, f in (("m", F.avg), ("s", F.stddev_pop))]
    items = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(n).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
            )
            for i, n in numbers
        ]
    )
    out = df.agg(*aggs).select(F.inline(items))
    return out.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def stats_literals(stats_rows: list, features: tuple[str, ...] = LINEAR) -> tuple[list[float], list[float]]:
    """Mean and scale of every slot from collected statistics (one row a number); 0 and 1 for the code."""
    by_slot = {r["position"]: r for r in stats_rows}
    pairs = [(by_slot[i]["mean"], by_slot[i]["scale"]) if i in by_slot else (0.0, 1.0) for i in range(len(features))]
    return [float(m) for m, _ in pairs], [float(s) for _, s in pairs]


def scaled_columns(means: list[float], scales: list[float]) -> list[Column]:
    return [(F.col(f"x{i}") - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(means, scales))]


def scaled_vector(means: list[float], scales: list[float]) -> Column:
    """array<double> of the model inputs: (x - mean) / scale of every slot."""
    return F.array(*scaled_columns(means, scales))


def seeded_split(df: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add row_id (1..n in a seeded pseudo-random order) and is_test for the first ceil(0.2 n).

    The order comes from a hash of each row's keys and features, never its
    targets, and a global rank; so it does not depend on partitioning.
    """
    key_cols = [
        "lat_grid", "lon_grid", "nm_pol", "total_crimes", "unique_crime_types", "top_crime_type",
        "mean_hour", "std_hour", "night_prop", "top_crime_code",
    ]
    key_cols = [c for c in key_cols if c in df.columns]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    order = [h.asc()] + [F.col(c).asc_nulls_first() for c in df.columns]
    ranked = global_row_number(df, order, "row_id", salt=True)
    n = df.select(F.count(F.lit(1))).scalar()
    n_test = F.ceil(n.cast("double") * F.lit(test_fraction))
    return ranked.withColumn("is_test", F.col("row_id") <= n_test)


def with_folds(train: DataFrame, stratify_col: str | None = None, seed: int = SPLIT_SEED, k: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` in 0..k-1: consecutive ranks in a seeded order cycle through the
    folds, inside each class when ``stratify_col`` is given."""
    h = F.xxhash64(F.lit(seed + 1), F.col("row_id"))
    order = ([F.col(stratify_col).asc()] if stratify_col else []) + [h.asc(), F.col("row_id").asc()]
    ranked = global_row_number(train, order, "_fold_rank")
    return ranked.withColumn("fold", ((F.col("_fold_rank") - 1) % k).cast("int")).drop("_fold_rank")
