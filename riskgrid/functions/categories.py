"""The seven crime categories, their spellings and their weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Count columns of the station file, in file order, and the category name each
# one stands for.  Two names keep the incident feed's spelling.
COUNT_COLUMNS = [
    "murder",
    "rape",
    "gangrape",
    "robbery",
    "theft",
    "assault_murders",
    "sexual_harassment",
]
CATEGORY_OF_COLUMN = {
    "murder": "murder",
    "rape": "rape",
    "gangrape": "gangrape",
    "robbery": "robbery",
    "theft": "theft",
    "assault_murders": "assualt murders",
    "sexual_harassment": "sexual harassement",
}
CATEGORIES = [CATEGORY_OF_COLUMN[c] for c in COUNT_COLUMNS]

# Fixed per-category weights that replace the balancing weights.
WEIGHT_OVERRIDES = {
    "murder": 20.0,
    "gangrape": 18.0,
    "rape": 15.0,
    "sexual harassement": 15.0,
    "assualt murders": 12.0,
    "robbery": 8.0,
    "theft": 1.0,
}

# Balancing weight parameters: min(cap, factor * sqrt(largest total / total)).
BALANCE_CAP = 20.0
BALANCE_FACTOR = 3.0

# The category that yields to a close runner-up, and the ratio it must exceed.
DOMINANT_CATEGORY = "theft"
RUNNER_UP_RATIO = 0.4

# Fewer distinct top categories than this in a grid is reported as low diversity.
MIN_TOP_DIVERSITY = 5


def normalise_category(raw: Column) -> Column:
    """Trim spaces and tabs, lower-case, and keep the value if it is a category."""
    cleaned = F.lower(F.regexp_replace(raw, r"^[ \t]+|[ \t]+$", ""))
    return F.when(cleaned.isin(*CATEGORIES), cleaned)


def weight_of(category: Column, weights: dict[str, float] | None = None) -> Column:
    """The final weight of a category as a column expression."""
    weights = weights or WEIGHT_OVERRIDES
    expr = None
    for name, value in weights.items():
        cond = category == F.lit(name)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return expr


def weighted_count(n: Column, weight: Column) -> Column:
    """max(1, floor(n * weight)) for a positive count, else 0."""
    return F.when(
        n > 0, F.greatest(F.lit(1).cast("bigint"), F.floor(n * weight).cast("bigint"))
    ).otherwise(F.lit(0).cast("bigint"))
