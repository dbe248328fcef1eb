"""Scores, curves and explanations read off the trained trees."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskgrid.operators import trees
from riskgrid.plans import explain as ex
from riskgrid.plans import scoring
from riskgrid.plans import training as tr


def leaves(*rows):
    """(value, {feature: (low, high, share)}) of each leaf over three features."""
    low, high = np.full((len(rows), 3), -np.inf), np.full((len(rows), 3), np.inf)
    share, used = np.ones((len(rows), 3)), np.zeros((len(rows), 3), bool)
    for i, (_, box) in enumerate(rows):
        for f, (lo, hi, part) in box.items():
            low[i, f], high[i, f], share[i, f], used[i, f] = lo, hi, part, True
    return trees.Leaves(np.array([v for v, _ in rows], dtype=float), low, high, share, used)


INF = math.inf
# x0 <= 1 (3 of 4 rows): 2; otherwise x1 <= 5 (half of the rest): 6, else 10.
WORKED = leaves(
    (2, {0: (-INF, 1, 0.75)}), (6, {0: (1, INF, 0.25), 1: (-INF, 5, 0.5)}), (10, {0: (1, INF, 0.25), 1: (5, INF, 0.5)})
)


def test_shapley_case_worked_out_by_hand():
    # Row (2, 7, 0) scores 10.  Knowing nothing: 3.5; x0 alone: 8; x1 alone: 0.75 * 2 + 0.25 * 10 = 4.
    # x0 adds 4.5 first or 6 second, x1 adds 0.5 first or 2 second; x2 plays no part.
    phi, prediction, base = trees.shapley(WORKED, np.array([[2.0, 7.0, 0.0]]))
    assert base == 3.5 and prediction.tolist() == [10.0]
    assert phi[0].tolist() == pytest.approx([5.25, 1.25, 0.0])


def test_shapley_equals_the_sum_over_all_coalitions():
    draw = np.random.default_rng(6)
    boxes = []
    for _ in range(12):
        box = {}
        for f in range(3):
            if draw.random() < 0.7:
                lo, hi = sorted(draw.normal(size=2))
                box[f] = (lo, hi, draw.random())
        boxes.append((draw.normal(), box))
    table, x = leaves(*boxes), draw.normal(size=(40, 3))

    def value(row, known):
        inside = (row > table.low) & (row <= table.high)
        factor = np.where([f in known for f in range(3)], inside, table.share)
        return float((table.value * factor.prod(1)).sum())

    phi, _, _ = trees.shapley(table, x)
    for row, got in zip(x, phi):
        for f in range(3):
            others, expected = [g for g in range(3) if g != f], 0.0
            for k in range(3):
                weight = math.factorial(k) * math.factorial(2 - k) / 6
                expected += weight * sum(value(row, {*s, f}) - value(row, s) for s in itertools.combinations(others, k))
            assert got[f] == pytest.approx(expected, abs=1e-12)


def test_sweep_includes_the_upper_end_of_an_interval():
    out = trees.sweep(WORKED, np.array([[0.0, 7.0, 0.0], [0.0, 5.0, 0.0]]), 0, np.array([0.0, 1.0, 1.5]))
    assert out.tolist() == [[2, 2, 10], [2, 2, 6]]


@pytest.fixture(scope="module")
def bundle(spark, sf001):
    return tr.ready_bundle(spark, sf001, tr.SERVED)


def test_shapley_values_add_up_to_the_model(spark, sf001, bundle):
    parts = ex.shap_values(spark, sf001).toPandas()
    wide = parts.groupby("row_id").agg(total=("contribution", "sum"), base=("base_value", "first"))
    model = {r["row_id"]: r["prediction"] for r in tr.predict_frame(spark, bundle, ex.EXPLAINED).collect()}
    assert len(wide) == len(model)
    for i, r in wide.iterrows():
        assert r["total"] + r["base"] == pytest.approx(model[i], rel=1e-9)


def test_importance_is_the_mean_size_of_contributions(spark, sf001, bundle):
    rows = ex.scaled_rows(spark, bundle, code_zero=True).toPandas()
    phi, _, _ = trees.shapley(tr.bundle_leaves(spark, bundle, ex.EXPLAINED), rows[[f"s{i}" for i in range(6)]].to_numpy())
    expected = dict(zip(bundle.features, np.abs(phi).mean(0)))
    got = ex.shap_summary(spark, sf001).collect()
    assert {r["feature"]: r["mean_abs_contribution"] for r in got} == pytest.approx(expected)
    by_rank = [r["mean_abs_contribution"] for r in sorted(got, key=lambda r: r["importance_rank"])]
    assert by_rank == sorted(by_rank, reverse=True)


def test_partial_dependence_equals_the_model_on_changed_rows(spark, sf001, bundle):
    got = ex.partial_dependence(spark, sf001).collect()
    rows = ex.scaled_rows(spark, bundle, code_zero=True)
    for slot in range(3):
        points = sorted((r["point"], r["value"], r["average_prediction"]) for r in got if r["feature"] == bundle.features[slot])
        assert [p for p, _, _ in points] == list(range(len(points))) and points == sorted(points, key=lambda p: p[1])
        for _, value, average in (points[0], points[len(points) // 2], points[-1]):
            inputs = F.array(*[F.lit(value) if i == slot else F.col(f"s{i}") for i in range(6)])
            out = bundle.models[ex.EXPLAINED].transform(rows.select(array_to_vector(inputs).alias("features")))
            assert average == pytest.approx(out.agg(F.avg("prediction")).first()[0], rel=1e-9)
    both = ex.explain_risk_model(spark, sf001).groupBy("section").count().collect()
    assert {r["section"]: r["count"] for r in both} == {"importance": 6, "dependence": len(got)}


def test_hour_curve_meets_the_point_scores(spark, sf001, bundle):
    scores = {r["point_id"]: r for r in scoring.scored_points(spark, sf001).collect()}
    curve = {}
    for r in scoring.hour_curve(spark, sf001).collect():
        curve.setdefault(r["point_id"], {})[r["hour"]] = r["risk_score"]
    assert set(curve) == set(scores) and all(sorted(c) == list(range(24)) for c in curve.values())
    checked = 0
    for i, r in scores.items():
        if r["hour_feature"] in range(24):
            assert curve[i][int(r["hour_feature"])] == pytest.approx(r["prediction"], rel=1e-9)
            checked += 1
    assert checked > 100


def test_point_scores_are_the_models_answers(spark, sf001, bundle):
    saved = {r["point_id"]: r for r in scoring.score_patrol_points(spark, sf001).collect()}
    for r in scoring.scored_points(spark, sf001).collect():
        got = saved[r["point_id"]]
        assert got["risk_score"] == pytest.approx(r["prediction"], abs=5.1e-5)
        assert got["risk_type"] == bundle.labels[r["probabilities"].index(max(r["probabilities"]))]
        assert got["confidence"] == max(r["probabilities"]) >= 1 / 3


def test_point_explanations_add_up(spark, sf001, bundle):
    for r in ex.explain_patrol_scores(spark, sf001).collect():
        parts = sum(v for k, v in r.asDict().items() if k.startswith("contribution_"))
        assert parts + r["base_value"] == pytest.approx(r["risk_score"], rel=1e-9)
        assert r["from_50"] == pytest.approx(100 * r["risk_score"] - 50)


def test_feature_percentiles_bound_the_middle_ninety(spark, sf001):
    vectors = np.array([r["features"] for r in tr.standardize_grid_features(spark, sf001).collect()])
    for r in ex.approx_feature_percentiles(spark, sf001).collect():
        column = vectors[:, tr.feat.LINEAR.index(r["feature"])]
        assert (column < r["p05"]).mean() <= 0.06 and (column > r["p95"]).mean() <= 0.06
