"""Splitting, tuning, fitting, saving and measuring the risk models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskgrid.operators import features as feat
from riskgrid.operators import models as mdl
from riskgrid.operators import trials
from riskgrid.plans import training as tr


@pytest.fixture(scope="module")
def bundle_path(spark, sf001):
    return tr.ensure_bundle(spark, sf001)


@pytest.fixture(scope="module")
def small_grid(spark):
    """Sixty invented grid rows whose tier follows from their total."""
    rows = []
    for i in range(60):
        total = (i * 37) % 60 + 1
        tier = "low" if total <= 20 else "medium" if total <= 40 else "high"
        category = ("theft", "murder", "robbery")[i % 3]
        rows.append((i * 0.02, 70.0, f"S{i}", total, i % 5 + 1, category, float(i % 24), 2.0, (i % 7) / 7, total / 60, tier, i % 3))
    return spark.createDataFrame(
        rows,
        "lat_grid double, lon_grid double, nm_pol string, total_crimes bigint, unique_crime_types bigint, "
        "top_crime_type string, mean_hour double, std_hour double, night_prop double, risk_score double, "
        "risk_type string, top_crime_code bigint",
    )


def test_split_has_exact_test_size(spark, sf001):
    split = tr.train_test_split(spark, sf001)
    assert split.where("is_test").count() == math.ceil(0.2 * split.count())


def test_split_ignores_partitioning(spark, sf001):
    grid = tr.published(spark, sf001)
    cols = ("row_id", "lat_grid", "lon_grid", "nm_pol", "is_test")
    a = feat.seeded_split(feat.raw_features(grid)).select(*cols)
    b = feat.seeded_split(feat.raw_features(grid.repartition(5))).select(*cols)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_search_settings_come_from_the_spaces():
    for name, space in mdl.SPACES.items():
        settings = mdl.sample_settings(name)
        assert len({mdl.setting_text(s) for s in settings}) == len(settings)
        assert all(s[p] in values for s in settings for p, values in space)


def _labelled(spark, x, y):
    rows = [(row.tolist(), float(v)) for row, v in zip(x, y)]
    from pyspark.ml.functions import array_to_vector

    df = spark.createDataFrame(rows, "a array<double>, label double").coalesce(1)
    return df.select(array_to_vector("a").alias("features"), "label")


@pytest.mark.parametrize("min_rows", [1, 20])
def test_regression_trial_equals_the_mllib_fit(spark, min_rows):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(150, 4)).round(1)
    y = x[:, 0] ** 2 + x[:, 1] + draw.normal(size=150) * 0.1
    fit = np.arange(150) < 110
    setting = {"trees": 8, "depth": 3, "rate": 0.1}
    name = "boosted_regressor"
    if min_rows > 1:
        setting, name = {"trees": 8, "leaves": 8, "rate": 0.1}, "leaf_bounded_regressor"
    score = trials.boost(x, y, fit, **mdl.boosting(setting))
    model = mdl.fit_model(name, setting, _labelled(spark, x[fit], y[fit]), 0)
    expected = [r["prediction"] for r in model.transform(_labelled(spark, x, y)).collect()]
    same = np.isclose(score, expected, atol=1e-9)
    # Two cuts without a fitted row between them are equally good; other rows may fall between.
    assert same[fit].all() and same[~fit].mean() > 0.9


def test_classification_trial_equals_the_mllib_fit(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(150, 3)).round(1)
    y = (x[:, 0] + x[:, 1] ** 2 + draw.normal(size=150) * 0.3 > 0.5).astype(float)
    setting = {"trees": 6, "depth": 3, "rate": 0.1}
    score = trials.boost(x, 2 * y - 1, np.ones(150, bool), logistic=True, **mdl.boosting(setting))
    rows = _labelled(spark, x, y)
    model = mdl.fit_model("boosted_classifier", setting, rows, 2)
    expected = [r["_p1"] for r in _positive(model.model.models[1], rows).collect()]
    assert np.allclose(1 / (1 + np.exp(-2 * score)), expected, atol=1e-9)


def _positive(model, rows):
    from pyspark.ml.functions import vector_to_array

    return model.transform(rows).select(vector_to_array("probability")[1].alias("_p1"))


def test_trials_accept_constant_features_and_one_fold(spark):
    rows = [([1.0, 1.0], float(i % 2), 0) for i in range(4)]
    sample = spark.createDataFrame(rows, "features array<double>, label double, fold int")
    assert trials.fold_scores(sample, [mdl.boosting({"trees": 2, "depth": 2, "rate": 0.1})], 0, 256) == [0.25]


def test_metrics_and_tuning(spark, sf001, bundle_path):
    m = {r["model"]: r for r in tr.train_risk_models(spark, sf001).collect()}
    assert set(m) == set(mdl.MODEL_NAMES)
    tuning = tr.tune_by_random_search(spark, sf001).collect()
    assert len(tuning) == 20
    assert sorted(r["model"] for r in tuning if r["chosen"]) == sorted(mdl.SPACES)


def test_metrics_follow_from_the_predictions(spark, sf001, bundle_path):
    truth = {r["row_id"]: r for r in tr.load_bundle(spark, bundle_path).table(spark, "frame").where("is_test").collect()}
    regression = {r["model"]: r for r in tr.regression_metrics(spark, sf001).collect()}
    accuracy = {r["model"]: r for r in tr.classification_accuracy(spark, sf001).collect()}
    assert set(regression) == set(tr.REGRESSORS) and set(accuracy) == set(tr.CLASSIFIERS)
    bundle = tr.load_bundle(spark, bundle_path, tr.ALL_MODELS)
    for name in tr.ALL_MODELS:
        rows = tr.predict_frame(spark, bundle, name).where("is_test").collect()
        assert len(rows) == len(truth)
        if name in regression:
            y = np.array([truth[r["row_id"]]["risk_score"] for r in rows])
            e = np.array([r["prediction"] for r in rows]) - y
            assert regression[name]["rmse"] == pytest.approx(math.sqrt((e**2).mean()))
            assert regression[name]["r2"] == pytest.approx(1 - (e**2).sum() / ((y - y.mean()) ** 2).sum())
        else:
            right = [r["predicted_label"] == truth[r["row_id"]]["risk_type"] for r in rows]
            assert accuracy[name]["accuracy"] == pytest.approx(sum(right) / len(right))


def test_classifier_probabilities(spark, sf001, bundle_path):
    for job in (tr.fit_tree_classifier, tr.fit_boosted_classifier, tr.fit_leaf_bounded_classifier):
        for r in job(spark, sf001).collect():
            p = r["probabilities"]
            assert abs(sum(p) - 1) < 1e-9 and all(0 <= x <= 1 for x in p)
            assert r["predicted_code"] == p.index(max(p))
            assert r["predicted_label"] == ("high", "low", "medium")[r["predicted_code"]]


def test_regressors_predict_every_row(spark, sf001, bundle_path):
    n = tr.published(spark, sf001).count()
    lo, hi = tr.published(spark, sf001).select(F.min("risk_score"), F.max("risk_score")).first()
    for job in (tr.fit_tree_regressor, tr.fit_boosted_regressor, tr.fit_leaf_bounded_regressor):
        predictions = [r["prediction"] for r in job(spark, sf001).collect()]
        assert len(predictions) == n and all(math.isfinite(p) for p in predictions)
    tree = {r["prediction"] for r in tr.fit_tree_regressor(spark, sf001).collect()}
    assert len(tree) <= 64 and all(lo - 1e-12 <= p <= hi + 1e-12 for p in tree)


def test_reload_reproduces_predictions(spark, sf001, bundle_path):
    reloaded = {}
    for r in tr.load_model_bundle(spark, sf001).collect():
        reloaded.setdefault((r["lat_grid"], r["lon_grid"], r["nm_pol"]), set()).add((r["prediction"], r["predicted_label"]))
    bundle = tr.load_bundle(spark, bundle_path, tr.SERVED)
    scores = {r["row_id"]: r for r in tr.predict_frame(spark, bundle, "boosted_regressor").collect()}
    tiers = {r["row_id"]: r["predicted_label"] for r in tr.predict_frame(spark, bundle, "boosted_classifier").collect()}
    trained = {}
    for i, r in scores.items():
        trained.setdefault((r["lat_grid"], r["lon_grid"], r["nm_pol"]), set()).add((r["prediction"], tiers[i]))
    assert reloaded == trained


def test_missing_bundle_part_fails_clearly(spark, small_grid, tmp_path):
    with pytest.raises(FileNotFoundError, match="manifest"):
        tr.load_bundle(spark, str(tmp_path / "nothing"))
    path = tr.train_bundle(spark, small_grid, str(tmp_path / "bundle"), ("tree_regressor",))
    with pytest.raises(FileNotFoundError, match="models/tree_classifier"):
        tr.load_bundle(spark, path, ("tree_classifier",))


def test_stopped_training_goes_on_where_it_was(spark, small_grid, tmp_path, monkeypatch):
    place, fit, fitted = str(tmp_path / "bundle"), mdl.fit_model, []

    def stops_at_the_classifier(name, *rest):
        if name == "tree_classifier":
            raise RuntimeError("stopped")
        fitted.append(name)
        return fit(name, *rest)

    names = ("tree_regressor", "tree_classifier")
    monkeypatch.setattr(mdl, "fit_model", stops_at_the_classifier)
    with pytest.raises(RuntimeError, match="stopped"):
        tr.train_bundle(spark, small_grid, place, names)
    monkeypatch.setattr(mdl, "fit_model", lambda name, *rest: fitted.append(name) or fit(name, *rest))
    tr.train_bundle(spark, small_grid, place, names)
    assert fitted == ["tree_regressor", "tree_classifier"]
    assert tr.bundle_tables(spark, place, "metrics", names).count() == 2


def test_models_follow_the_grid(spark, small_grid, tmp_path):
    small_grid.write.parquet(str(tmp_path / "published_grid.parquet"))
    assert len({r["prediction"] for r in tr.fit_tree_regressor(spark, str(tmp_path)).collect()}) > 10
    small_grid.withColumn("risk_score", F.lit(0.25)).write.mode("overwrite").parquet(str(tmp_path / "published_grid.parquet"))
    assert {r["prediction"] for r in tr.fit_tree_regressor(spark, str(tmp_path)).collect()} == {0.25}
    assert tr.bundle_place(spark, "d", small_grid, feat.LINEAR) != tr.bundle_place(
        spark, "d", small_grid.withColumn("risk_score", F.lit(0.0)), feat.LINEAR
    )


def test_models_train_without_the_total(spark, small_grid, tmp_path):
    used = ("unique_crime_types", "night_prop", "top_crime_code")
    path = tr.train_bundle(spark, small_grid, str(tmp_path / "bundle"), ("tree_regressor",), used)
    bundle = tr.load_bundle(spark, path, ("tree_regressor",))
    assert bundle.features == used and len(bundle.manifest["means"]) == 3
    before = {r["row_id"]: r["prediction"] for r in tr.predict_frame(spark, bundle, "tree_regressor").collect()}
    assert len(before) == 60
    with pytest.raises(ValueError, match="moon_phase"):
        feat.raw_features(small_grid, ("moon_phase",))


def test_ablation_shows_what_the_total_gives_away(spark, small_grid, tmp_path):
    small_grid.write.parquet(str(tmp_path / "published_grid.parquet"))
    rows = {r["left_out"]: r for r in tr.feature_ablation(spark, str(tmp_path)).collect()}
    assert set(rows) == {"none", *feat.LINEAR}
    assert rows["none"]["accuracy"] > 0.8 > rows["total_crimes"]["accuracy"]
    assert rows["total_crimes"]["rmse"] > 3 * rows["none"]["rmse"]
    full = {r["model"]: r for r in tr.regression_metrics(spark, str(tmp_path)).collect()}["tree_regressor"]
    assert (rows["none"]["rmse"], rows["none"]["r2"]) == (full["rmse"], full["r2"])


def test_intervals_match_plain_resampling(spark):
    draw = np.random.default_rng(5)
    label = draw.normal(size=60)
    got = label + draw.normal(size=60) * 0.5
    rows = spark.createDataFrame(
        [("m", i, float(g), float(y)) for i, (g, y) in enumerate(zip(got, label))], "model string, row_id bigint, got double, label double"
    )
    ours = {}
    for r in tr.resampled_metrics(rows, 2000).where("metric != 'accuracy'").collect():
        ours.setdefault(r["metric"], []).append(r["value"])
    pick = draw.integers(0, 60, size=(20000, 60))
    e, y = (got - label)[pick], label[pick]
    plain = {
        "rmse": np.sqrt((e**2).mean(1)),
        "r2": 1 - (e**2).sum(1) / ((y - y.mean(1, keepdims=True)) ** 2).sum(1),
    }
    for metric, values in plain.items():
        low, high = np.percentile(ours[metric], [2.5, 97.5])
        assert 0.01 < (values <= low).mean() < 0.045 and 0.955 < (values <= high).mean() < 0.99


def test_metric_intervals_hold_their_value(spark, sf001, bundle_path):
    rows = tr.model_metric_intervals(spark, sf001, 200).collect()
    assert len(rows) == 9 and all(r["low"] <= r["high"] for r in rows)
    assert all(r["low"] >= 0 for r in rows if r["metric"] == "rmse")
    assert all(0 <= r["low"] and r["high"] <= 1 for r in rows if r["metric"] == "accuracy")


def test_feature_scaling(spark, sf001):
    stats = {r["feature"]: r for r in tr.feature_statistics(spark, sf001).collect()}
    grid = tr.published(spark, sf001).toPandas()
    assert stats["total_crimes"]["mean"] == pytest.approx(grid["total_crimes"].mean())
    assert stats["total_crimes"]["std"] == pytest.approx(grid["total_crimes"].std(ddof=0))
    assert stats["std_hour"]["mean"] == pytest.approx(grid["std_hour"].fillna(0).mean())
    vectors = np.array([r["features"] for r in tr.standardize_grid_features(spark, sf001).collect()])
    assert np.allclose(vectors[:, :5].mean(0), 0, atol=1e-9) and np.allclose(vectors[:, :5].std(0), 1)
    assert sorted(vectors[:, 5]) == sorted(grid["top_crime_code"])


def test_rebuild_trains_on_the_fresh_grid(spark, sf0001):
    rows = tr.rebuild_and_retrain(spark, sf0001).collect()
    assert len(rows) == 6 and {r["model"] for r in rows} == {"decision_tree", "boosted", "leaf_bounded"}

