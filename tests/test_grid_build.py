"""The saved risk grid against a plain calculation, and the answers' nested records."""

import json
from collections import Counter, defaultdict

import pytest

from riskgrid.plans import scoring
from riskgrid.plans import station_grid as sg

WEIGHTS = {
    "murder": ("murder", 20), "gangrape": ("gangrape", 18), "rape": ("rape", 15), "sexual_harassment": ("sexual harassement", 15),
    "assault_murders": ("assualt murders", 12), "robbery": ("robbery", 8), "theft": ("theft", 1),
}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_grid_equals_a_plain_calculation(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    cells = defaultdict(Counter)
    for r in sg.stations(spark, data_dir).collect():
        if r["lat"] is None or r["lon"] is None:
            continue
        key = (round(r["lat"] / 0.02), round(r["lon"] / 0.02), r["nm_pol"])
        for column, (category, weight) in WEIGHTS.items():
            if r[column]:
                cells[key][category] += max(1, r[column] * weight)
    largest = max(c.total() for c in cells.values())
    order = sorted(cells, key=lambda k: (cells[k].total(), k[0], k[1], k[2] is not None, k[2]))
    want = {}
    for rank, key in enumerate(order):
        by_size = sorted(cells[key].items(), key=lambda x: (-x[1], x[0]))
        top = by_size[0][0]
        if top == "theft" and len(by_size) > 1 and by_size[1][1] / by_size[0][1] > 0.4:
            top = by_size[1][0]
        tier = "low" if 3 * rank <= len(order) - 1 else "medium" if 3 * rank <= 2 * (len(order) - 1) else "high"
        want[key] = (cells[key].total(), len(by_size), top, pytest.approx(cells[key].total() / largest), tier)
    codes = {c: i for i, c in enumerate(sorted({w[2] for w in want.values()}))}
    got = sg.build_risk_grid(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        key = (round(r["lat_grid"] / 0.02), round(r["lon_grid"] / 0.02), r["nm_pol"])
        assert (r["total_crimes"], r["unique_crime_types"], r["top_crime_type"], r["risk_score"], r["risk_type"]) == want[key]
        assert r["top_crime_code"] == codes[r["top_crime_type"]]
        assert 0 <= r["mean_hour"] <= 23 and r["std_hour"] >= 0 and 0 <= r["night_prop"] <= 1


def test_answers_become_nested_records(spark):
    row = (7, 28.5, 77.2, 13, "theft", 28.5, 77.2, "NORTH", "rape", 40, "low", 0.2, 0.3, "medium")
    names = ["request_id", "lat", "lon", "hour", "top_crime_type", "lat_grid", "lon_grid", "nm_pol", "grid_top_crime_type",
             "total_crimes", "grid_risk_type", "risk_score_data", "risk_score", "risk_type"]
    record = scoring.as_json_record(spark.createDataFrame([row], names)).first()
    assert record["request_id"] == 7 and json.loads(record["response"]) == {
        "input": {"lat": 28.5, "lon": 77.2, "hour": 13, "top_crime_type": "theft"},
        "nearest_grid": {"lat_grid": 28.5, "lon_grid": 77.2, "nm_pol": "NORTH", "top_crime_type": "rape", "total_crimes": 40,
                         "risk_type": "low", "risk_score_data": 0.2},
        "prediction": {"risk_score": 0.3, "risk_type": "medium"},
    }
