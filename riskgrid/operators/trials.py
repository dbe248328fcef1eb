"""Cross-validation trials of boosted trees, each one Spark task.

A random search fits the same few thousand small trees over and over.  Fitted one
after another by MLlib, each tree costs several Spark jobs, whatever its size.  Here
every trial (a setting, a fold and, for classifiers, a class) is a task of one job,
which boosts over a sample of the training rows.  The sample holds at most
``SEARCH_ROWS`` rows, so it fits in any executor; the chosen setting is then refitted
by MLlib on all training rows.

``boost`` follows MLlib's boosting step for step (variance splits half-way between
neighbouring values, an unweighted first tree, the same residuals), so a trial scores
like the model that MLlib would have fitted on the same rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Shipped to Python workers by value, so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The search looks at no more training rows than this; the final fit uses them all.
SEARCH_ROWS = 50_000


def split_points(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Candidate thresholds of one feature: half-way between neighbouring values, or
    between evenly filled bins where there are more values than bins."""
    values = np.unique(column)
    if len(values) > max_bins:
        ranks = np.linspace(0, len(column) - 1, max_bins).astype(int)
        values = np.unique(np.sort(column)[ranks])
    return (values[:-1] + values[1:]) / 2


def grow_tree(bins: np.ndarray, fit: np.ndarray, target: np.ndarray, depth: int, min_rows: int) -> np.ndarray:
    """One regression tree over binned features; returns its prediction for every row.

    Only the rows marked in ``fit`` decide splits and leaf values.  A node is split where
    the squared error falls most, and stays a leaf where it would not fall.
    """
    n, n_features = bins.shape
    width = max(2, int(bins.max()) + 1)
    node = np.zeros(n, dtype=np.int64)
    value = np.full(1, target[fit].mean())
    open_nodes = np.array([True])
    for _ in range(depth):
        nodes = len(value)
        rows = np.flatnonzero(fit & open_nodes[node])
        if not len(rows):
            break
        at, residual = node[rows], target[rows]
        cells = (at[:, None] * n_features + np.arange(n_features)) * width + bins[rows]
        size = nodes * n_features * width
        count = np.bincount(cells.ravel(), minlength=size).reshape(nodes, n_features, width)
        total = np.bincount(cells.ravel(), np.repeat(residual, n_features), size).reshape(count.shape)
        left_n, left_sum = count.cumsum(2)[..., :-1], total.cumsum(2)[..., :-1]
        all_n, all_sum = count[:, :1].sum(2, keepdims=True), total[:, :1].sum(2, keepdims=True)
        right_n, right_sum = all_n - left_n, all_sum - left_sum
        valid = (left_n >= min_rows) & (right_n >= min_rows)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sum**2 / left_n + right_sum**2 / right_n - all_sum**2 / all_n
        gain = np.where(valid, gain, 0.0).reshape(nodes, -1)
        best = gain.argmax(1)
        picked = np.arange(nodes)
        squares = np.bincount(at, residual**2, nodes)
        splits = gain[picked, best] > 1e-12 * np.maximum(squares, 1e-300)
        feature, cut = np.divmod(best, width - 1)
        # Children of node k are 2k and 2k + 1; an unsplit node hands its value to child 2k.
        right = splits[node] & (bins[np.arange(n), feature[node]] > cut[node])
        flat = (picked, best)
        means = np.repeat(value, 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            left_mean = (left_sum / left_n).reshape(nodes, -1)[flat]
            right_mean = (right_sum / right_n).reshape(nodes, -1)[flat]
        means[0::2] = np.where(splits, left_mean, value)
        means[1::2] = np.where(splits, right_mean, value)
        node, value, open_nodes = 2 * node + right, means, np.repeat(splits, 2)
    return value[node]


def boost(
    x: np.ndarray, y: np.ndarray, fit: np.ndarray, trees: int, depth: int, rate: float,
    min_rows: int = 1, subsample: float = 1.0, logistic: bool = False, max_bins: int = 256, seed: int = 42,
) -> np.ndarray:
    """Boosted score of every row, learnt from the rows marked in ``fit``.

    With ``logistic``, ``y`` is -1 or 1 and the score is half the log-odds of 1.
    """
    max_bins = min(max_bins, int(fit.sum()))
    bins = np.stack([np.searchsorted(split_points(c[fit], max_bins), c, side="left") for c in x.T], axis=1)
    draw = np.random.default_rng(seed)
    score = np.zeros(len(y))
    for k in range(trees):
        if k == 0:
            target, weight = y, 1.0
        elif logistic:
            target, weight = 4 * y / (1 + np.exp(2 * y * score)), rate
        else:
            target, weight = 2 * (y - score), rate
        used = fit & (draw.random(len(y)) < subsample) if subsample < 1 else fit
        score += weight * grow_tree(bins, used if used.any() else fit, target, depth, min_rows)
    return score


def fold_scores(sample: DataFrame, settings: list[dict], n_classes: int, max_bins: int) -> list[float]:
    """Mean score of each setting over the sample's folds: squared error, or accuracy of
    the most likely class where ``n_classes`` is not 0.

    ``sample`` has features (array), label and fold, and at most SEARCH_ROWS rows.  A
    setting holds trees, depth, rate, min_rows and subsample.
    """
    spark = sample.sparkSession
    rows = sample.select("features", "label", "fold").toPandas()
    if rows.empty:
        raise ValueError("there are no training rows to search over")
    x, y, fold = np.stack(rows["features"]), rows["label"].to_numpy(float), rows["fold"].to_numpy()
    shared = spark.sparkContext.broadcast((x, y, fold, settings))
    folds = sorted(set(fold.tolist()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, y, fold, settings = shared.value
        for batch in batches:
            for trial in batch["id"]:
                i, f = divmod(int(trial), len(folds))
                held = fold == folds[f]
                fit = ~held if (~held).any() else held
                if n_classes:
                    votes = [boost(x, np.where(y == k, 1.0, -1.0), fit, logistic=True, max_bins=max_bins, **settings[i])
                             for k in range(n_classes)]
                    chance = 1 / (1 + np.exp(-2 * np.stack(votes)))
                    value = float((chance.argmax(0) == y)[held].mean())
                else:
                    value = float(((boost(x, y, fit, max_bins=max_bins, **settings[i]) - y)[held] ** 2).mean())
                yield pd.DataFrame({"setting": [i], "score": [value]})

    trials = spark.range(0, len(settings) * len(folds), 1, len(settings) * len(folds))
    scored = trials.mapInPandas(run, "setting int, score double").collect()  # one row a trial
    by_setting: dict[int, list[float]] = {}
    for r in scored:
        by_setting.setdefault(r["setting"], []).append(r["score"])
    return [sum(sorted(by_setting[i])) / len(by_setting[i]) for i in range(len(settings))]
