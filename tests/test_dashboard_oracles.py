"""Published-grid reports against their reference SQL."""

import pytest

from riskgrid.plans import dashboard as dash

JOBS = [
    "read_published_grid",
    "top_category_distribution",
    "diversity_check",
    "grid_centroid",
    "available_categories",
    "risk_kpis",
    "tier_distribution",
    "grid_rows_by_tier",
    "top_categories",
    "hot_spots",
    "safe_zones",
    "map_layer",
    "score_band_vs_tier",
    "category_dictionary",
    "risk_class_codes",
    "published_grid_quality",
    "retier_published_grid",
    "grid_tier_changes",
]


def test_tier_advice_lists(spark, odd_dir):
    rows = {r["risk_type"]: r for r in dash.tier_advice(spark, odd_dir).collect()}
    assert rows["high"]["n_advice"] == 4
    assert rows["medium"]["n_advice"] == 3
    others = [r["advice"] for k, r in rows.items() if k not in ("high", "medium")]
    assert others and all(a == others[0] and len(a) == 3 for a in others)
    assert all(s for r in rows.values() for s in r["advice"])


def test_retier_tiers_are_monotone_in_score(spark, odd_dir):
    rows = sorted(dash.retier_published_grid(spark, odd_dir).collect(), key=lambda r: r["rank"])
    level = {"low": 0, "medium": 1, "high": 2}
    tiers = [level[r["risk_type"]] for r in rows]
    assert tiers == sorted(tiers)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_dashboard_snapshot_has_every_section(spark, sf001):
    sections = {r[0] for r in dash.dashboard_snapshot(spark, sf001).select("section").distinct().collect()}
    assert sections == {"kpis", "centre", "tiers", "categories", "hot_spots", "safe_zones", "map"}
