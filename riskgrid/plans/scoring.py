"""Bulk scoring: patrol points, raw requests and hourly risk curves.

Every point is matched to its nearest published grid row, featurised like a
grid row (the asked hour in the mean-hour slot, the asked category as its
code), scaled with the bundle's saved statistics and scored by the served
regressor and classifier, all inside one Spark plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.functions.display import decode_label
from riskgrid.functions.hours import hour_cos, hour_sin
from riskgrid.operators import requests as rq
from riskgrid.operators import trees
from riskgrid.operators.features import CODE_FEATURE, slots
from riskgrid.plans import training as tr
from riskgrid.plans.dashboard import published
from riskgrid.plans.matching import patrol_points, point_features
from riskgrid.session import work_path
from riskgrid.sources.store import fresh_folder
from riskgrid.sources.tables import read_table


def _raw_columns(f: DataFrame, bundle: tr.Bundle) -> DataFrame:
    """Point features as the columns x0, x1, ... that the bundle's models were trained on."""
    hour = F.col("hour_feature")
    values = {
        "total_crimes": F.col("f_total_crimes"),
        "unique_crime_types": F.col("f_unique_crime_types"),
        "mean_hour": hour,
        "hour_sin": hour_sin(hour),
        "hour_cos": hour_cos(hour),
        "std_hour": F.col("f_std_hour"),
        "night_prop": F.col("f_night_prop"),
        CODE_FEATURE: F.col("f_category_code"),
    }
    return f.select("*", *slots(values, bundle.features))


def score_features(features: DataFrame, bundle: tr.Bundle) -> DataFrame:
    """Add prediction, probabilities, predicted_code, predicted label and confidence."""
    vec = features.withColumn("features", bundle.vector())
    reg = bundle.models["boosted_regressor"].transform(vec)
    both = bundle.models["boosted_classifier"].transform(reg)
    return both.withColumn(
        "predicted_label", decode_label(F.col("predicted_code"), bundle.labels_column())
    ).withColumn("confidence", F.array_max("probabilities"))


def served_bundle(spark: SparkSession, data_dir: str) -> tr.Bundle:
    return tr.ready_bundle(spark, data_dir, tr.SERVED)


def scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = served_bundle(spark, data_dir)
    f = point_features(patrol_points(spark, data_dir), published(spark, data_dir), "point_id")
    return score_features(_raw_columns(f, bundle), bundle)


def score_patrol_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted risk score, tier and confidence of every located patrol point, saved as a table."""
    s = scored_points(spark, data_dir).select(
        "point_id",
        "lat_grid",
        "lon_grid",
        "nm_pol",
        F.bround("prediction", 4).alias("risk_score"),
        F.col("predicted_label").alias("risk_type"),
        "confidence",
    )
    out = fresh_folder(work_path(spark, "scored_points"))
    s.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def answer_requests(valid: DataFrame, grid: DataFrame, bundle: tr.Bundle) -> DataFrame:
    """Answers of typed valid requests: echoed input, matched grid row and prediction."""
    asked = {"q_lat": F.col("lat"), "q_lon": F.col("lon"), "q_hour": F.col("hour"), "q_type": F.col("top_crime_type")}
    f = point_features(valid.withColumns(asked), grid, "request_id", *asked)
    return score_features(_raw_columns(f, bundle), bundle).select(
        "request_id",
        F.col("q_lat").alias("lat"),
        F.col("q_lon").alias("lon"),
        F.col("q_hour").alias("hour"),
        F.col("q_type").alias("top_crime_type"),
        "lat_grid",
        "lon_grid",
        F.coalesce(F.col("nm_pol"), F.lit("Unknown")).alias("nm_pol"),
        F.coalesce(F.col("top_crime_type"), F.lit("Unknown")).alias("grid_top_crime_type"),
        "total_crimes",
        F.col("risk_type").alias("grid_risk_type"),
        F.col("risk_score").alias("risk_score_data"),
        F.bround("prediction", 4).alias("risk_score"),
        F.col("predicted_label").alias("risk_type"),
    )


def as_json_record(answers: DataFrame) -> DataFrame:
    """One nested JSON document per answer: input, nearest_grid and prediction."""
    doc = F.struct(
        F.struct("lat", "lon", "hour", "top_crime_type").alias("input"),
        F.struct(
            "lat_grid",
            "lon_grid",
            "nm_pol",
            F.col("grid_top_crime_type").alias("top_crime_type"),
            "total_crimes",
            F.col("grid_risk_type").alias("risk_type"),
            "risk_score_data",
        ).alias("nearest_grid"),
        F.struct("risk_score", "risk_type").alias("prediction"),
    )
    return answers.select("request_id", F.to_json(doc).alias("response"))


def score_risk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every distinct valid request once; invalid ones are quarantined.

    Side outputs in a fresh folder of the work area: ``answers`` (flat),
    ``responses`` (nested JSON) and ``quarantine``.
    """
    raw = read_table(spark, data_dir, "risk_requests")
    bundle = served_bundle(spark, data_dir)
    answers = answer_requests(rq.valid_requests(raw), published(spark, data_dir), bundle)
    base = fresh_folder(work_path(spark, "requests"))
    answers.write.mode("errorifexists").parquet(os.path.join(base, "answers"))
    saved = spark.read.parquet(os.path.join(base, "answers"))
    as_json_record(saved).write.mode("errorifexists").json(os.path.join(base, "responses"))
    rq.invalid_requests(raw).write.mode("errorifexists").parquet(os.path.join(base, "quarantine"))
    return saved


def hour_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted risk score at each hour 0-23 for every located patrol point.

    All 24 hours of a point are read off the trees' leaves at once; see ``operators.trees``.
    """
    name = "boosted_regressor"
    bundle = tr.ready_bundle(spark, data_dir, (name,))
    f = point_features(patrol_points(spark, data_dir), published(spark, data_dir), "point_id")
    inputs = _raw_columns(f, bundle).select("point_id", *[c.alias(f"s{i}") for i, c in enumerate(bundle.scaled())])
    slot = bundle.features.index("mean_hour")
    hours = [(h - bundle.manifest["means"][slot]) / bundle.manifest["scales"][slot] for h in range(24)]
    curve = trees.sweep_rows(inputs, tr.bundle_leaves(spark, bundle, name), slot, hours, "point_id", len(bundle.features))
    return curve.select("point_id", F.col("point").alias("hour"), F.col("prediction").alias("risk_score"))
