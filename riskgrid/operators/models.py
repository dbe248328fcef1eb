"""The six MLlib tree models, a multiclass wrapper for boosting, and their search spaces.

Models read ``features`` (a vector) and produce uniform outputs: regressors a
``prediction`` column; classifiers ``probabilities`` (array<double>, one per
class code) and ``predicted_code`` (first arg-max).
"""

from __future__ import annotations

import itertools
import json
import math
import os
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.trials import fold_scores

MODEL_SEED = 42
TREE_DEPTH = 6
# Split candidates per feature; MLlib's own 32 are too coarse for long-tailed counts.
MAX_BINS = 256
# Boosting saves its running predictions after this many trees, so a lost executor costs at most as many.
CHECKPOINT_TREES = 50
# Smallest leaf of the leaf-bounded boosters: the usual default minimum of
# training rows per leaf for leaf-wise boosting.
LEAF_BOUNDED_MIN_ROWS = 20
SEARCH_SEED = 42
REGRESSOR_SAMPLES = 6
CLASSIFIER_SAMPLES = 4

# Search spaces, as (parameter, values) in a fixed order.
SPACES = {
    "boosted_regressor": [
        ("trees", [50, 100, 200]),
        ("depth", [3, 5, 7]),
        ("rate", [0.01, 0.05, 0.1]),
        ("subsample", [0.6, 0.8, 1.0]),
    ],
    "leaf_bounded_regressor": [("trees", [50, 100, 200]), ("leaves", [15, 31, 63]), ("rate", [0.01, 0.05, 0.1])],
    "boosted_classifier": [("trees", [50, 100]), ("depth", [3, 5]), ("rate", [0.05, 0.1])],
    "leaf_bounded_classifier": [("trees", [50, 100]), ("leaves", [15, 31]), ("rate", [0.05, 0.1])],
}
TASK = {
    "tree_regressor": "regression",
    "boosted_regressor": "regression",
    "leaf_bounded_regressor": "regression",
    "tree_classifier": "classification",
    "boosted_classifier": "classification",
    "leaf_bounded_classifier": "classification",
}
MODEL_NAMES = list(TASK)


def depth_for_leaves(leaves: int) -> int:
    """Smallest depth whose full binary tree has at least ``leaves`` leaves."""
    return max(1, math.ceil(math.log2(leaves)))


def sample_settings(model: str, seed: int = SEARCH_SEED) -> list[dict]:
    """The distinct settings the random search evaluates, in sampled order."""
    names = [p for p, _ in SPACES[model]]
    grid = [dict(zip(names, combo)) for combo in itertools.product(*[v for _, v in SPACES[model]])]
    n = REGRESSOR_SAMPLES if TASK[model] == "regression" else CLASSIFIER_SAMPLES
    return random.Random(seed).sample(grid, min(n, len(grid)))


def setting_text(setting: dict) -> str:
    return json.dumps(setting, sort_keys=False)


class OneVsRestBoosted:
    """Three-class (or k-class) boosting from one binary MLlib GBT per class.

    Each class model scores "this class against the rest"; the k positive
    probabilities are normalised to sum to 1.
    """

    def __init__(self, models: list[GBTClassificationModel]):
        self.models = models

    @staticmethod
    def fit(df: DataFrame, n_classes: int, **params) -> "OneVsRestBoosted":
        def fit_class(k: int) -> GBTClassificationModel:
            binary = df.withColumn("_bin", (F.col("label") == F.lit(float(k))).cast("double"))
            return GBTClassifier(labelCol="_bin", seed=MODEL_SEED, **params).fit(binary)

        # Side by side: a fit on few rows waits for the scheduler, not for the cores.
        with ThreadPoolExecutor(max_workers=max(1, n_classes)) as pool:
            return OneVsRestBoosted(list(pool.map(fit_class, range(n_classes))))

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for k, m in enumerate(self.models):
            m = m.copy()
            m.setProbabilityCol(f"_p{k}").setRawPredictionCol(f"_r{k}").setPredictionCol(f"_c{k}")
            out = m.transform(out).withColumn(f"_p{k}", vector_to_array(F.col(f"_p{k}"))[1]).drop(f"_r{k}", f"_c{k}")
        total = sum((F.col(f"_p{k}") for k in range(1, len(self.models))), F.col("_p0"))
        probs = F.array(*[F.col(f"_p{k}") / total for k in range(len(self.models))])
        return out.withColumn("probabilities", probs).drop(*[f"_p{k}" for k in range(len(self.models))])

    def save(self, path: str) -> None:
        for k, m in enumerate(self.models):
            m.write().save(os.path.join(path, f"class_{k}"))

    @staticmethod
    def load(path: str, n_classes: int) -> "OneVsRestBoosted":
        return OneVsRestBoosted([GBTClassificationModel.load(os.path.join(path, f"class_{k}")) for k in range(n_classes)])


@dataclass
class FittedModel:
    """A fitted model of one of the six kinds, with uniform outputs."""

    name: str
    model: object
    n_classes: int = 0

    def transform(self, df: DataFrame) -> DataFrame:
        if TASK[self.name] == "regression":
            m = self.model.copy()
            m.setPredictionCol("prediction")
            return m.transform(df)
        if self.name == "tree_classifier":
            m = self.model.copy()
            m.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
            out = m.transform(df)
            arr = vector_to_array(F.col("_prob"))
            padded = F.array(*[F.coalesce(F.get(arr, k), F.lit(0.0)) for k in range(self.n_classes)])
            out = out.withColumn("probabilities", padded).drop("_prob", "_raw", "_pred")
        else:
            out = self.model.transform(df)
        return out.withColumn("predicted_code", first_argmax(F.col("probabilities")))

    def save(self, path: str) -> None:
        if isinstance(self.model, OneVsRestBoosted):
            self.model.save(path)
        else:
            self.model.write().save(path)

    @staticmethod
    def load(name: str, path: str, n_classes: int) -> "FittedModel":
        loaders = {
            "tree_regressor": DecisionTreeRegressionModel.load,
            "boosted_regressor": GBTRegressionModel.load,
            "leaf_bounded_regressor": GBTRegressionModel.load,
            "tree_classifier": DecisionTreeClassificationModel.load,
        }
        if name in loaders:
            return FittedModel(name, loaders[name](path), n_classes)
        return FittedModel(name, OneVsRestBoosted.load(path, n_classes), n_classes)


def first_argmax(probs):
    """0-based index of the first largest element of an array column."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def boosting(setting: dict) -> dict:
    """A sampled setting as trees, depth, rate, min_rows and subsample."""
    bounded = "leaves" in setting
    return {
        "trees": setting["trees"],
        "depth": depth_for_leaves(setting["leaves"]) if bounded else setting["depth"],
        "rate": setting["rate"],
        "min_rows": LEAF_BOUNDED_MIN_ROWS if bounded else 1,
        "subsample": setting.get("subsample", 1.0),
    }


def fit_model(name: str, setting: dict, df: DataFrame, n_classes: int) -> FittedModel:
    """Fit model kind ``name`` with ``setting`` on rows with ``features`` and ``label``."""
    common = dict(featuresCol="features", maxBins=MAX_BINS)
    if name == "tree_regressor":
        return FittedModel(name, DecisionTreeRegressor(maxDepth=TREE_DEPTH, seed=MODEL_SEED, **common).fit(df))
    if name == "tree_classifier":
        est = DecisionTreeClassifier(maxDepth=TREE_DEPTH, seed=MODEL_SEED, **common)
        return FittedModel(name, est.fit(df), n_classes)
    b = boosting(setting)
    common |= dict(
        maxIter=b["trees"], maxDepth=b["depth"], stepSize=b["rate"], minInstancesPerNode=b["min_rows"],
        subsamplingRate=b["subsample"], checkpointInterval=CHECKPOINT_TREES,
    )
    if TASK[name] == "regression":
        return FittedModel(name, GBTRegressor(seed=MODEL_SEED, lossType="squared", **common).fit(df))
    return FittedModel(name, OneVsRestBoosted.fit(df, n_classes, **common), n_classes)


def random_search(name: str, sample: DataFrame, n_classes: int) -> list[tuple[dict, float, bool]]:
    """(setting, mean fold score, chosen) of every sampled setting of ``name``.

    Chosen is the lowest squared error or the highest accuracy; ties go to the first
    sampled.  ``sample`` has features (array), label and fold; see ``trials``.
    """
    settings = sample_settings(name)
    classes = 0 if TASK[name] == "regression" else n_classes
    scores = fold_scores(sample, [boosting(s) for s in settings], classes, MAX_BINS)
    best = scores.index(max(scores) if classes else min(scores))
    return [(s, v, i == best) for i, (s, v) in enumerate(zip(settings, scores))]
