"""Saved tree ensembles as a list of leaves, and what can be read off it.

A leaf is a box: for each feature an interval (low, high] that a row must lie in to
reach it.  From the boxes follow, per Arrow batch and without copying a row,

* the prediction at every point of a sweep over one feature: a leaf's value is added
  where its interval starts and taken off where it ends, and running sums do the rest;
* each feature's Shapley contribution, leaf by leaf, in time that grows with the
  depth of the trees and not with the number of features' subsets.

The leaves are broadcast: their number is bounded by the trees and their depth, not
by the data.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shipped to Python workers by value, so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows held at once as rows x leaves.
BLOCK = 256


@dataclass
class Leaves:
    """Boxes of an ensemble's leaves; arrays of leaves x features, and a value per leaf.

    ``share`` is the part of training rows that went the leaf's way at the splits on
    that feature: what a row counts for there when the feature is unknown.
    """

    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    used: np.ndarray


def load_leaves(spark: SparkSession, model_path: str, weights: list[float], n_features: int) -> Leaves:
    """The leaves of a saved MLlib tree ensemble, each value weighted by its tree."""
    nodes = spark.read.parquet(os.path.join(model_path, "data")).select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.rawCount").alias("count"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).toPandas()
    found = []
    for tree, table in nodes.groupby("treeID"):
        by_id = {r["id"]: r for r in table.to_dict("records")}
        box = (np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features), np.zeros(n_features, bool))
        pending = [(0, *box)]
        while pending:
            at, low, high, share, used = pending.pop()
            node = by_id[at]
            if node["left"] is None or math.isnan(node["left"]) or node["left"] < 0:
                found.append((float(weights[int(tree)]) * node["value"], low, high, share, used))
                continue
            f, cut = int(node["feature"]), node["threshold"]
            sizes = [by_id[int(node[side])]["count"] for side in ("left", "right")]
            for side, size in zip(("left", "right"), sizes):
                lo, hi, sh, us = low.copy(), high.copy(), share.copy(), used.copy()
                if side == "left":
                    hi[f] = min(hi[f], cut)
                else:
                    lo[f] = max(lo[f], cut)
                sh[f] *= size / sum(sizes) if sum(sizes) > 0 else 0.5
                us[f] = True
                pending.append((int(node[side]), lo, hi, sh, us))
    return Leaves(*[np.array([leaf[i] for leaf in found]) for i in range(5)])


def inside(leaves: Leaves, x: np.ndarray, features: list[int]) -> np.ndarray:
    """rows x leaves: whether each row lies in the leaf's intervals of all ``features``."""
    out = np.ones((len(x), len(leaves.value)), dtype=bool)
    for f in features:
        out &= (x[:, f, None] > leaves.low[:, f]) & (x[:, f, None] <= leaves.high[:, f])
    return out


def sweep(leaves: Leaves, x: np.ndarray, feature: int, points: np.ndarray) -> np.ndarray:
    """rows x points: the prediction with ``feature`` set to each of the ascending ``points``."""
    others = [f for f in range(x.shape[1]) if f != feature]
    start = np.searchsorted(points, leaves.low[:, feature], side="right")
    end = np.searchsorted(points, leaves.high[:, feature], side="right")
    # What each leaf adds at the point where it starts and takes off where it ends.
    steps = np.zeros((len(leaves.value), len(points) + 1))
    leaf = np.arange(len(leaves.value))
    np.add.at(steps, (leaf, start), leaves.value)
    np.add.at(steps, (leaf, end), -leaves.value)
    runs = steps.cumsum(1)[:, :-1]
    parts = [inside(leaves, x[i : i + BLOCK], others) @ runs for i in range(0, len(x), BLOCK)]
    return np.concatenate(parts) if parts else np.zeros((0, len(points)))


def sweep_rows(df: DataFrame, leaves: Leaves, feature: int, points: list[float], id_col: str, width: int) -> DataFrame:
    """id, point (0, 1, ...) and prediction of every row at every sweep point."""
    shared = df.sparkSession.sparkContext.broadcast((leaves, np.array(points, dtype=float)))
    cols = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, at = shared.value
        for batch in batches:
            out = sweep(table, batch[cols].to_numpy(dtype=float), feature, at)
            yield pd.DataFrame(
                {
                    id_col: np.repeat(batch[id_col].to_numpy(), len(at)),
                    "point": np.tile(np.arange(len(at), dtype=np.int32), len(batch)),
                    "prediction": out.ravel(),
                }
            )

    return df.select(id_col, *cols).mapInPandas(run, f"{id_col} bigint, point int, prediction double")


def sweep_means(df: DataFrame, leaves: Leaves, sweeps: dict[int, list[float]], width: int) -> DataFrame:
    """feature (slot), point, value and the mean prediction of all rows there.

    ``sweeps`` maps a slot to its ascending sweep points.  Each batch sends one sum per
    point, so the shuffle doesn't grow with the rows.
    """
    shared = df.sparkSession.sparkContext.broadcast((leaves, {f: np.array(p, dtype=float) for f, p in sweeps.items()}))
    cols = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, points = shared.value
        for batch in batches:
            x = batch[cols].to_numpy(dtype=float)
            for f, at in points.items():
                total = sweep(table, x, f, at).sum(0)
                yield pd.DataFrame(
                    {"slot": f, "point": np.arange(len(at), dtype=np.int32), "value": at, "total": total, "n": len(x)}
                )

    sums = df.select(*cols).mapInPandas(run, "slot int, point int, value double, total double, n bigint")
    return sums.groupBy("slot", "point", "value").agg((F.sum("total") / F.sum("n")).alias("average_prediction"))


def shapley(leaves: Leaves, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Exact path-dependent Shapley contributions (rows x features), predictions and base value.

    In a leaf, the features on its path form a game of their own: a known feature counts
    1 or 0 as the row lies in the leaf's interval or not, an unknown one its share of the
    training rows.  The coefficients of prod (share + known * t) over the other path
    features sum the coalitions by size.
    """
    width = max(1, int(leaves.used.sum(1).max(initial=0)))
    path = np.argsort(~leaves.used, axis=1, kind="stable")[:, :width]
    pick = np.arange(len(path))[:, None]
    # Slots past a leaf's own path are filled with features off the path, which change nothing.
    low, high, share = (a[pick, path] for a in (leaves.low, leaves.high, leaves.share))
    by_size = [math.factorial(k) * math.factorial(width - k - 1) / math.factorial(width) for k in range(width)]
    goes_to = [np.eye(x.shape[1])[path[:, a]] for a in range(width)]
    parts, predictions = [], []
    for i in range(0, len(x), BLOCK):
        block = x[i : i + BLOCK][:, path]
        known = ((block > low) & (block <= high)).astype(float)
        phi = np.zeros((len(block), x.shape[1]))
        for a in range(width):
            sums = [np.ones(known.shape[:2])]
            for b in range(width):
                if b == a:
                    continue
                with_b = [s * known[:, :, b] for s in sums]
                without = [s * share[:, b] for s in sums]
                sums = [without[0], *[p + q for p, q in zip(without[1:], with_b)], with_b[-1]]
            weighted = sum(w * s for w, s in zip(by_size, sums))
            phi += (leaves.value * (known[:, :, a] - share[:, a]) * weighted) @ goes_to[a]
        parts.append(phi)
        predictions.append(known.prod(2) @ leaves.value)
    if not parts:
        return np.zeros((0, x.shape[1])), np.zeros(0), 0.0
    return np.concatenate(parts), np.concatenate(predictions), float((leaves.value * leaves.share.prod(1)).sum())


def shapley_table(df: DataFrame, leaves: Leaves, names: list[str], id_col: str = "row_id") -> DataFrame:
    """One row per row and feature: value, contribution, base_value and prediction.

    ``df`` holds ``id_col`` and the model inputs s0, s1, ..., one for each of ``names``.
    """
    shared = df.sparkSession.sparkContext.broadcast(leaves)
    cols, m = [f"s{i}" for i in range(len(names))], len(names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[cols].to_numpy(dtype=float)
            phi, prediction, base = shapley(shared.value, x)
            yield pd.DataFrame(
                {
                    id_col: np.repeat(batch[id_col].to_numpy(), m),
                    "feature": np.tile(np.array(names, dtype=object), len(batch)),
                    "value": x.ravel(),
                    "contribution": phi.ravel(),
                    "base_value": base,
                    "prediction": np.repeat(prediction, m),
                }
            )

    schema = f"{id_col} bigint, feature string, value double, contribution double, base_value double, prediction double"
    return df.select(id_col, *cols).mapInPandas(run, schema)
