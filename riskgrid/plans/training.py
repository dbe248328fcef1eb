"""Training jobs: encode, scale and split the grid, tune and fit six models, and
report held-out metrics.

A model bundle is a folder in the shared work area, made of parts that are written
and finished one by one:

* ``frame``         every grid row with row_id, is_test, the chosen features and targets
* ``scaler``        mean, population deviation and scale of the numbers (training rows)
* ``dictionary``    category codes; ``labels``: tier class codes
* ``manifest``      feature order, hour encoding, labels and scaling
* ``tuning/<model>``, ``models/<model>``, ``metrics/<model>``  for each trained model

A job trains only the models it uses, and a run that stops early is taken up at the
first part it had not finished.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.functions.display import decode_label
from riskgrid.operators import features as feat
from riskgrid.operators import models as mdl
from riskgrid.operators import trees, trials
from riskgrid.operators.dictionary import code_table
from riskgrid.plans.dashboard import published
from riskgrid.session import work_path
from riskgrid.sources.store import complete_attempt, create_text, exists, fresh_folder, list_names, read_text

log = logging.getLogger("riskgrid")

SERVED = ("boosted_regressor", "boosted_classifier")
ALL_MODELS = tuple(mdl.MODEL_NAMES)
# Partitions of the training frame.  MLlib draws row subsamples per partition, so this
# number is part of a model's recipe; raise it for grids of many millions of rows.
TRAINING_PARTITIONS = 2


def part_path(spark: SparkSession, bundle_dir: str, part: str) -> str:
    """The finished folder of a bundle's part; FileNotFoundError when there is none."""
    path = complete_attempt(spark, os.path.join(bundle_dir, part))
    if path is None:
        raise FileNotFoundError(f"model bundle is missing its {part}: {bundle_dir}")
    return path


def keep_part(spark: SparkSession, bundle_dir: str, part: str, write: Callable[[str], None]) -> str:
    """The finished folder of a part, made by ``write(folder)`` unless an earlier run made it."""
    folder = os.path.join(bundle_dir, part)
    path = complete_attempt(spark, folder)
    if path is None:
        path = fresh_folder(folder)
        write(path)
        marker = os.path.join(path, "_SUCCESS")
        if not exists(spark, marker):
            create_text(spark, marker, "")
    return path


def _keep_table(df: Callable[[], DataFrame], spark: SparkSession, bundle_dir: str, part: str, files: int = 1) -> DataFrame:
    path = keep_part(
        spark, bundle_dir, part, lambda p: df().repartition(files).write.mode("errorifexists").parquet(p)
    )
    return spark.read.parquet(path)


@dataclass
class Bundle:
    path: str
    manifest: dict
    models: dict

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.manifest["features"])

    @property
    def labels(self) -> list[str]:
        return self.manifest["labels"]

    def scaled(self) -> list[Column]:
        """The model inputs from the raw feature columns x0, x1, ..."""
        return feat.scaled_columns(self.manifest["means"], self.manifest["scales"])

    def vector(self) -> Column:
        return array_to_vector(F.array(*self.scaled()))

    def labels_column(self) -> Column:
        return F.array(*[F.lit(s) for s in self.labels])

    def table(self, spark: SparkSession, part: str) -> DataFrame:
        return spark.read.parquet(part_path(spark, self.path, part))

    def labelled(self, rows: DataFrame, task: str) -> DataFrame:
        """``rows`` with the vector of model inputs and the target of ``task`` as label."""
        code = F.array_position(self.labels_column(), F.col("risk_type")) - 1
        target = F.col("risk_score") if task == "regression" else code
        return rows.withColumn("features", self.vector()).withColumn("label", target.cast("double"))


def load_bundle(spark: SparkSession, bundle_dir: str, models: tuple[str, ...] = ()) -> Bundle:
    """A saved bundle with the named models; a missing part raises FileNotFoundError naming it."""
    manifest = json.loads(read_text(spark, os.path.join(part_path(spark, bundle_dir, "manifest"), "manifest.json")))
    for part in ("scaler", "dictionary", "labels"):
        part_path(spark, bundle_dir, part)
    loaded = {
        name: mdl.FittedModel.load(name, part_path(spark, bundle_dir, f"models/{name}"), len(manifest["labels"]))
        for name in models
    }
    return Bundle(bundle_dir, manifest, loaded)


def prepare_bundle(spark: SparkSession, grid: DataFrame, bundle_dir: str, features: tuple[str, ...]) -> Bundle:
    """Everything the models of a bundle share: split rows, scaling, dictionaries and manifest."""
    if complete_attempt(spark, os.path.join(bundle_dir, "manifest")) is not None:
        return load_bundle(spark, bundle_dir)
    frame = _keep_table(
        lambda: feat.seeded_split(feat.raw_features(grid, features)), spark, bundle_dir, "frame", TRAINING_PARTITIONS
    )
    labels = _keep_table(lambda: code_table(frame, "risk_type"), spark, bundle_dir, "labels")
    _keep_table(lambda: code_table(frame, "top_crime_type"), spark, bundle_dir, "dictionary")
    stats = _keep_table(lambda: feat.feature_stats(frame.where(~F.col("is_test")), features), spark, bundle_dir, "scaler")
    means, scales = feat.stats_literals(stats.collect(), features)  # one row a feature
    rows = frame.agg(F.count(F.lit(1)), F.count_if("is_test")).first()
    manifest = {
        "features": list(features),
        "encoding": "cyclical" if "hour_sin" in features or "hour_cos" in features else "linear",
        "labels": [r["risk_type"] for r in labels.orderBy("code").collect()],  # a handful of tiers
        "means": means,
        "scales": scales,
        "rows": rows[0],
        "test_rows": rows[1],
    }
    keep_part(
        spark, bundle_dir, "manifest", lambda p: create_text(spark, os.path.join(p, "manifest.json"), json.dumps(manifest))
    )
    return load_bundle(spark, bundle_dir)


def _tune(spark: SparkSession, bundle: Bundle, name: str) -> DataFrame:
    """Search the settings of ``name`` over at most ``trials.SEARCH_ROWS`` training rows."""
    frame = bundle.table(spark, "frame")
    # row_id follows a seeded shuffle, test rows first, so its next values are a random sample.
    last = bundle.manifest["test_rows"] + trials.SEARCH_ROWS
    rows = bundle.labelled(frame.where(~F.col("is_test") & (F.col("row_id") <= last)), mdl.TASK[name])
    sample = feat.with_folds(rows, "label" if mdl.TASK[name] == "classification" else None)
    sample = sample.withColumn("features", F.array(*bundle.scaled()))
    found = [(name, mdl.setting_text(s), v, chosen) for s, v, chosen in mdl.random_search(name, sample, len(bundle.labels))]
    return spark.createDataFrame(found, "model string, setting string, mean_score double, chosen boolean")


def measure(predictions: DataFrame, task: str) -> DataFrame:
    """One row: test_rows, rmse and r2 of a regressor's predictions, or accuracy of a classifier's."""
    error = (F.col("prediction") - F.col("label")) ** 2 if task == "regression" else F.lit(None).cast("double")
    right = (F.col("predicted_code") == F.col("label")).cast("double") if task == "classification" else F.lit(None)
    spread = F.var_pop("label") * F.count(F.lit(1))
    return predictions.agg(
        F.sqrt(F.avg(error)).alias("rmse"),
        F.when(spread > 0, 1 - F.sum(error) / spread).alias("r2"),
        F.avg(right.cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def train_model(spark: SparkSession, bundle: Bundle, name: str) -> None:
    """Tune, fit and measure one model of a bundle, each step saved once it is done."""
    task, n_classes = mdl.TASK[name], len(bundle.labels)
    setting = {}
    if name in mdl.SPACES:
        tuning = _keep_table(lambda: _tune(spark, bundle, name), spark, bundle.path, f"tuning/{name}")
        setting = json.loads(tuning.where("chosen").first()["setting"])
    frame = bundle.table(spark, "frame")

    def fit(path: str) -> None:
        rows = bundle.labelled(frame.where(~F.col("is_test")), task).select("features", "label")
        mdl.fit_model(name, setting, rows, n_classes).save(path)

    fitted = mdl.FittedModel.load(name, keep_part(spark, bundle.path, f"models/{name}", fit), n_classes)

    def figures() -> DataFrame:
        test = fitted.transform(bundle.labelled(frame.where("is_test"), task))
        return measure(test, task).select(F.lit(name).alias("model"), F.lit(task).alias("task"), "*")

    _keep_table(figures, spark, bundle.path, f"metrics/{name}")
    log.info("trained %s with %s", name, setting)


def train_bundle(
    spark: SparkSession,
    grid: DataFrame,
    bundle_dir: str,
    models: tuple[str, ...] = ALL_MODELS,
    features: tuple[str, ...] = feat.LINEAR,
) -> str:
    """Train the models that the bundle in ``bundle_dir`` does not hold yet; returns the folder."""
    bundle = prepare_bundle(spark, grid, bundle_dir, features)
    # Side by side: fits on few rows wait for the scheduler, not for the cores.
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        list(pool.map(lambda name: train_model(spark, bundle, name), models))
    return bundle_dir


def fingerprint(df: DataFrame) -> str:
    """The number of rows and the sum of their hashes: it changes when any value does."""
    row = df.select(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)").alias("h"))
    return "-".join(map(str, row.agg(F.count("h"), F.sum("h")).first()))


def bundle_place(spark: SparkSession, data_dir: str, grid: DataFrame, features: tuple[str, ...]) -> str:
    """Where the bundle for the present content of ``grid`` belongs."""
    key = f"{os.path.abspath(data_dir)}|{fingerprint(grid)}|{','.join(features)}"
    return work_path(spark, "bundles", hashlib.sha1(key.encode()).hexdigest()[:16])


def ensure_bundle(
    spark: SparkSession,
    data_dir: str,
    models: tuple[str, ...] = ALL_MODELS,
    features: tuple[str, ...] = feat.LINEAR,
) -> str:
    """The folder of the published grid's bundle, with at least the named models trained.

    Trained models are used again until the grid's content changes.
    """
    grid = published(spark, data_dir)
    return train_bundle(spark, grid, bundle_place(spark, data_dir, grid, features), models, features)


def ready_bundle(
    spark: SparkSession, data_dir: str, models: tuple[str, ...], features: tuple[str, ...] = feat.LINEAR
) -> Bundle:
    """``ensure_bundle``, loaded with the named models."""
    return load_bundle(spark, ensure_bundle(spark, data_dir, models, features), models)


def predict_frame(spark: SparkSession, bundle: Bundle, name: str) -> DataFrame:
    """Predictions of one bundle model for every grid row of its frame."""
    out = bundle.models[name].transform(bundle.labelled(bundle.table(spark, "frame"), mdl.TASK[name]))
    if mdl.TASK[name] == "classification":
        out = out.withColumn("predicted_label", decode_label(F.col("predicted_code"), bundle.labels_column()))
    return out


def bundle_leaves(spark: SparkSession, bundle: Bundle, name: str) -> trees.Leaves:
    """The leaves of a loaded regressor of the bundle."""
    weights = list(bundle.models[name].model.treeWeights)
    return trees.load_leaves(spark, part_path(spark, bundle.path, f"models/{name}"), weights, len(bundle.features))


def bundle_tables(spark: SparkSession, bundle_dir: str, kind: str, models: tuple[str, ...] = ALL_MODELS) -> DataFrame:
    """The ``tuning`` or ``metrics`` tables of several models as one."""
    return spark.read.parquet(*[part_path(spark, bundle_dir, f"{kind}/{name}") for name in models])


REGRESSORS = tuple(n for n, task in mdl.TASK.items() if task == "regression")
CLASSIFIERS = tuple(n for n, task in mdl.TASK.items() if task == "classification")

# Jobs.  Those that train take the features to use; the default is all six. -----


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of the five numeric features over all grid rows."""
    return feat.feature_stats(feat.raw_features(published(spark, data_dir)))


def standardize_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid row's feature vector: five standardised numbers, then the category code."""
    raw = feat.raw_features(published(spark, data_dir))
    means, scales = feat.stats_literals(feat.feature_stats(raw).collect())  # five rows
    return raw.select(
        "lat_grid", "lon_grid", "nm_pol", feat.scaled_vector(means, scales).alias("features"), "risk_score", "risk_type"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split of grid rows shared by both targets."""
    return feat.seeded_split(feat.raw_features(published(spark, data_dir))).select(
        "lat_grid", "lon_grid", "nm_pol", "is_test"
    )


def tune_by_random_search(spark: SparkSession, data_dir: str, features: tuple[str, ...] = feat.LINEAR) -> DataFrame:
    """Each sampled setting's mean cross-validated score and the chosen one, per tuned model.

    The chosen settings are refitted on all training rows.
    """
    tuned = tuple(mdl.SPACES)
    return bundle_tables(spark, ensure_bundle(spark, data_dir, tuned, features), "tuning", tuned)


def _regression_job(name: str):
    def job(spark: SparkSession, data_dir: str, features: tuple[str, ...] = feat.LINEAR) -> DataFrame:
        bundle = ready_bundle(spark, data_dir, (name,), features)
        return predict_frame(spark, bundle, name).select("lat_grid", "lon_grid", "nm_pol", "is_test", "prediction")

    job.__name__ = f"fit_{name}"
    job.__doc__ = f"Predictions of the {name.replace('_', ' ')} for every grid row."
    return job


def _classification_job(name: str):
    def job(spark: SparkSession, data_dir: str, features: tuple[str, ...] = feat.LINEAR) -> DataFrame:
        bundle = ready_bundle(spark, data_dir, (name,), features)
        return predict_frame(spark, bundle, name).select(
            "lat_grid", "lon_grid", "nm_pol", "is_test", "predicted_code", "predicted_label", "probabilities"
        )

    job.__name__ = f"fit_{name}"
    job.__doc__ = f"Predicted tier and class probabilities of the {name.replace('_', ' ')} for every grid row."
    return job


fit_tree_regressor = _regression_job("tree_regressor")
fit_boosted_regressor = _regression_job("boosted_regressor")
fit_leaf_bounded_regressor = _regression_job("leaf_bounded_regressor")
fit_tree_classifier = _classification_job("tree_classifier")
fit_boosted_classifier = _classification_job("boosted_classifier")
fit_leaf_bounded_classifier = _classification_job("leaf_bounded_classifier")


def regression_metrics(spark: SparkSession, data_dir: str, features: tuple[str, ...] = feat.LINEAR) -> DataFrame:
    """Held-out RMSE and R-squared of the three regressors."""
    path = ensure_bundle(spark, data_dir, REGRESSORS, features)
    return bundle_tables(spark, path, "metrics", REGRESSORS).select("model", "test_rows", "rmse", "r2")


def classification_accuracy(spark: SparkSession, data_dir: str, features: tuple[str, ...] = feat.LINEAR) -> DataFrame:
    """Held-out accuracy of the three classifiers."""
    path = ensure_bundle(spark, data_dir, CLASSIFIERS, features)
    return bundle_tables(spark, path, "metrics", CLASSIFIERS).select("model", "test_rows", "accuracy")


def train_risk_models(spark: SparkSession, data_dir: str, features: tuple[str, ...] = feat.LINEAR) -> DataFrame:
    """Train (or reuse) all six models on the published grid and report held-out metrics."""
    return bundle_tables(spark, ensure_bundle(spark, data_dir, features=features), "metrics").select(
        "model", "task", "rmse", "r2", "accuracy", "test_rows"
    )


def load_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the served models from the saved bundle and re-score every grid row."""
    bundle = ready_bundle(spark, data_dir, SERVED)
    raw = feat.raw_features(published(spark, data_dir), bundle.features).withColumn("features", bundle.vector())
    reg = bundle.models["boosted_regressor"].transform(raw)
    both = bundle.models["boosted_classifier"].transform(reg)
    return both.select(
        "lat_grid",
        "lon_grid",
        "nm_pol",
        "prediction",
        decode_label(F.col("predicted_code"), bundle.labels_column()).alias("predicted_label"),
    )


def feature_ablation(spark: SparkSession, data_dir: str, features: tuple[str, ...] = feat.LINEAR) -> DataFrame:
    """What the models still know without a feature: held-out figures of the depth-6 trees
    fitted on all ``features`` and with each one left out.

    The grid's score and tier are computed from ``total_crimes``; a model that loses most
    of its accuracy without it has only learnt that formula.
    """
    grid, names = published(spark, data_dir), ("tree_regressor", "tree_classifier")

    def figures(left_out: str | None) -> DataFrame:
        used = tuple(n for n in features if n != left_out)
        path = train_bundle(spark, grid, bundle_place(spark, data_dir, grid, used), names, used)
        both = bundle_tables(spark, path, "metrics", names)
        return both.agg(
            F.lit(left_out or "none").alias("left_out"),
            *[F.max(c).alias(c) for c in ("test_rows", "rmse", "r2", "accuracy")],
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(figures, (None, *features)))
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


# Resamples behind each interval: enough to place its ends within half a percentile.
RESAMPLES = 2000


def model_metric_intervals(spark: SparkSession, data_dir: str, resamples: int = RESAMPLES) -> DataFrame:
    """A 95 percent interval for every held-out metric of the six models.

    With few test rows chance decides which model looks best.  Each test row is given a
    Poisson number of copies per resample, drawn from a hash of the row and the resample,
    so all metrics of all resamples come out of one aggregate and never change by rerun.
    """
    bundle = ready_bundle(spark, data_dir, ALL_MODELS)
    tests = []
    for name in ALL_MODELS:
        out = predict_frame(spark, bundle, name).where("is_test")
        got = "prediction" if name in REGRESSORS else "predicted_code"
        tests.append(out.select(F.lit(name).alias("model"), "row_id", F.col(got).cast("double").alias("got"), "label"))
    rows = tests[0]
    for t in tests[1:]:
        rows = rows.unionByName(t)
    values = bundle_tables(spark, bundle.path, "metrics").selectExpr(
        "model", "test_rows", "stack(3, 'rmse', rmse, 'r2', r2, 'accuracy', accuracy) as (metric, value)"
    )
    regressor = F.col("model").isin(*REGRESSORS)
    values = values.where(F.when(regressor, F.col("metric") != "accuracy").otherwise(F.col("metric") == "accuracy"))
    ends = resampled_metrics(rows, resamples).groupBy("model", "metric").agg(
        F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("ends")
    )
    return values.join(ends, ["model", "metric"], "left").select(
        "model", "metric", "test_rows", "value", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")
    )


def resampled_metrics(rows: DataFrame, resamples: int) -> DataFrame:
    """model, metric and value in every resample of ``rows`` (model, row_id, got, label).

    Resamples without a defined value (no rows, or r2 where all labels are equal) are left out.
    """
    # The chance that a Poisson count of mean 1 is at most 0, 1, ..., 9.
    limits, term, total = [], 2.718281828459045 ** -1, 0.0
    for k in range(10):
        total += term
        limits.append(total)
        term /= k + 1
    drawn = rows.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
    chance = F.pmod(F.xxhash64("row_id", "resample"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    reached = F.filter(F.array(*[F.lit(x) for x in limits]), lambda limit: limit <= F.col("u"))
    drawn = drawn.withColumn("u", chance).withColumn("w", F.size(reached).cast("double"))
    w, y = F.col("w"), F.col("label")
    sums = drawn.where(w > 0).groupBy("model", "resample").agg(
        F.sum(w).alias("n"),
        F.sum(w * (F.col("got") - y) ** 2).alias("sse"),
        F.sum(w * y).alias("sy"),
        F.sum(w * y * y).alias("syy"),
        F.sum(F.when(F.col("got") == y, w).otherwise(0.0)).alias("right"),
        F.min(y).alias("least"),
        F.max(y).alias("most"),
    )
    spread = F.when(F.col("most") > F.col("least"), F.col("syy") - F.col("sy") ** 2 / F.col("n"))
    metrics = sums.select(
        "model",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (1 - F.col("sse") / spread).alias("r2"),
        (F.col("right") / F.col("n")).alias("accuracy"),
    )
    return metrics.selectExpr(
        "model", "stack(3, 'rmse', rmse, 'r2', r2, 'accuracy', accuracy) as (metric, value)"
    ).where("value is not null")


_STATION_MODEL_NAMES = {
    "tree_regressor": "decision_tree",
    "boosted_regressor": "boosted",
    "leaf_bounded_regressor": "leaf_bounded",
    "tree_classifier": "decision_tree",
    "boosted_classifier": "boosted",
    "leaf_bounded_classifier": "leaf_bounded",
}


def rebuild_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full batch run: build and save the grid from station counts, then train
    and save the six models on it and report their held-out metrics.

    Every run trains anew, except that one that stopped early is finished first.
    """
    from riskgrid.plans.station_grid import build_risk_grid

    grid = build_risk_grid(spark, data_dir)
    place = os.path.join(bundle_place(spark, data_dir, grid, feat.LINEAR), "rebuilds")
    open_runs = [
        run for run in list_names(spark, place) if not exists(spark, os.path.join(place, run, "finished"))
    ]
    run = os.path.join(place, open_runs[0]) if open_runs else fresh_folder(place)
    m = bundle_tables(spark, train_bundle(spark, grid, run), "metrics")
    create_text(spark, os.path.join(run, "finished"), "")
    name = F.create_map(*[x for k, v in _STATION_MODEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return m.select(name[F.col("model")].alias("model"), "task", "rmse", "r2", "accuracy", "test_rows")
