"""Explanations of the risk regressor: Shapley values, importance and partial dependence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid.functions.display import score_band
from riskgrid.operators import features as feat
from riskgrid.operators import trees
from riskgrid.operators.ranking import global_row_number
from riskgrid.plans import training as tr
from riskgrid.plans.dashboard import published
from riskgrid.plans.scoring import scored_points

EXPLAINED = "boosted_regressor"
SWEEP_POINTS = 100
SWEEP_LOW, SWEEP_HIGH = 0.05, 0.95


def _bundle(spark: SparkSession, data_dir: str) -> tr.Bundle:
    return tr.ready_bundle(spark, data_dir, (EXPLAINED,))


def scaled_rows(spark: SparkSession, bundle: tr.Bundle, code_zero: bool = False) -> DataFrame:
    """row_id and the model inputs s0, s1, ... of every grid row, scaled as in training."""
    inputs = [
        (F.lit(0.0) if code_zero and name == feat.CODE_FEATURE else c).alias(f"s{i}")
        for i, (name, c) in enumerate(zip(bundle.features, bundle.scaled()))
    ]
    return bundle.table(spark, "frame").select("row_id", *inputs)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact path-dependent Shapley contributions of every feature for every grid row."""
    bundle = _bundle(spark, data_dir)
    leaves = tr.bundle_leaves(spark, bundle, EXPLAINED)
    return trees.shapley_table(scaled_rows(spark, bundle), leaves, list(bundle.features))


#: What a model input is called in the explanation of a scored point, where that differs.
POINT_NAMES = {"mean_hour": "hour", feat.CODE_FEATURE: "category"}


def explain_patrol_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature contributed to every patrol point's predicted score, with the gauge
    figures shown beside it: the score out of 100, its distance from 50 and its colour."""
    bundle = _bundle(spark, data_dir)
    points = scored_points(spark, data_dir).checkpoint()
    inputs = points.select("point_id", *[c.alias(f"s{i}") for i, c in enumerate(bundle.scaled())])
    names = [POINT_NAMES.get(n, n) for n in bundle.features]
    parts = trees.shapley_table(inputs, tr.bundle_leaves(spark, bundle, EXPLAINED), names, "point_id")
    wide = parts.groupBy("point_id").agg(
        F.first("base_value").alias("base_value"),
        *[F.max(F.when(F.col("feature") == n, F.col("contribution"))).alias(f"contribution_{n}") for n in names],
    )
    scores = points.select("point_id", "lat_grid", "lon_grid", F.col("prediction").alias("risk_score"))
    return scores.join(wide, "point_id").withColumns(
        {
            "score_100": 100 * F.col("risk_score"),
            "from_50": 100 * F.col("risk_score") - 50,
            "score_colour": score_band(F.col("risk_score")),
        }
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution per feature over all grid rows (category code set to 0)."""
    bundle = _bundle(spark, data_dir)
    names = list(bundle.features)
    rows = scaled_rows(spark, bundle, code_zero=True)
    contrib = trees.shapley_table(rows, tr.bundle_leaves(spark, bundle, EXPLAINED), names)
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("feature"))
    agg = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    ranked = agg.withColumn(
        "importance_rank",
        F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("mean_abs_contribution").desc(), pos)).cast("int"),
    )
    return ranked.select("feature", "mean_abs_contribution", "importance_rank")


def _exact_percentile(df: DataFrame, col: str, p: float, n: int) -> float:
    """Linear-interpolated percentile from the two order statistics around (n-1)p."""
    h = (n - 1) * p
    lo, hi = int(h), min(int(h) + 1, n - 1)
    ranked = global_row_number(df.select(col), [F.col(col).asc()], "_r")
    vals = {r["_r"] - 1: r[col] for r in ranked.where(F.col("_r").isin(lo + 1, hi + 1)).collect()}
    return vals[lo] + (h - lo) * (vals[hi] - vals[lo])


def sweep_values(df: DataFrame, col: str, points: int = SWEEP_POINTS) -> list[float]:
    """Distinct values when fewer than ``points``, else evenly spaced from the 5th to the 95th percentile."""
    distinct = df.select(F.count_distinct(col)).first()[0]
    if distinct < points:
        return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]  # fewer than 100 values
    n = df.count()
    lo = _exact_percentile(df, col, SWEEP_LOW, n)
    hi = _exact_percentile(df, col, SWEEP_HIGH, n)
    return [lo + (hi - lo) * i / (points - 1) for i in range(points)]


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction as each of the first three features sweeps its range (category code 0)."""
    bundle = _bundle(spark, data_dir)
    rows = scaled_rows(spark, bundle, code_zero=True)
    sweeps = {slot: sweep_values(rows, f"s{slot}") for slot in range(min(3, len(bundle.features)))}
    means = trees.sweep_means(rows, tr.bundle_leaves(spark, bundle, EXPLAINED), sweeps, len(bundle.features))
    names = F.array(*[F.lit(n) for n in bundle.features])
    return means.select(F.get(names, F.col("slot")).alias("feature"), "point", "value", "average_prediction")


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th and 95th percentiles of each scaled numeric feature (rank error under 1%)."""
    raw = feat.raw_features(published(spark, data_dir))
    stats = feat.feature_stats(raw).collect()  # five rows
    means, scales = feat.stats_literals(stats)
    names = feat.LINEAR
    scaled = raw.select(*[c.alias(f"s{i}") for i, c in enumerate(feat.scaled_columns(means, scales))])
    aggs = []
    for i in range(5):
        q = F.percentile_approx(f"s{i}", [SWEEP_LOW, SWEEP_HIGH], 10000)
        aggs.append(F.struct(F.lit(names[i]).alias("feature"), q[0].alias("p05"), q[1].alias("p95")))
    return scaled.agg(F.array(*aggs).alias("a")).select(F.inline("a"))


def explain_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global explanation as one table: importance rows and partial dependence rows.

    Columns: section (importance or dependence), feature, point (rank or sweep
    index), value (sweep value; null for importance) and score (mean absolute
    contribution or average prediction).
    """
    imp = shap_summary(spark, data_dir).select(
        F.lit("importance").alias("section"),
        "feature",
        F.col("importance_rank").alias("point"),
        F.lit(None).cast("double").alias("value"),
        F.col("mean_abs_contribution").alias("score"),
    )
    dep = partial_dependence(spark, data_dir).select(
        F.lit("dependence").alias("section"), "feature", "point", "value", F.col("average_prediction").alias("score")
    )
    return imp.unionByName(dep)
