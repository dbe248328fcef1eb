"""Display rules of the dashboard: colours, labels and advice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score bands: red above 0.66, orange above 0.33, otherwise green (both strict).
RED_ABOVE = 0.66
ORANGE_ABOVE = 0.33

TIER_LABELS = ["low", "medium", "high"]

# What a patrol planner should do in a cell of each tier.
ADVICE = {
    "high": [
        "Schedule two crews per shift and overlap their handover.",
        "Review the last thirty days of incidents with the station every week.",
        "Ask the municipality for a repair list of cameras and lamps.",
        "Place the cell on the standby unit's shortest route.",
    ],
    "medium": [
        "Pass through once per shift, at a different hour each day.",
        "Compare the dominant category with last quarter before changing the roster.",
        "Brief relief crews on the cell's busiest hours.",
    ],
    "other": [
        "Cover the cell by request only.",
        "Recheck its tier after the next grid build.",
        "Use its free patrol hours for neighbouring cells of a higher tier.",
    ],
}


def score_band(score: Column) -> Column:
    return (
        F.when(score > F.lit(RED_ABOVE), "red")
        .when(score > F.lit(ORANGE_ABOVE), "orange")
        .otherwise("green")
    )


def tier_colour(tier: Column) -> Column:
    return F.when(tier == "high", "red").when(tier == "medium", "orange").otherwise("green")


def tier_advice(tier: Column) -> Column:
    """array<string> of advice for a tier; any tier other than high or medium gets the general list."""
    def lit_array(items):
        return F.array(*[F.lit(s) for s in items])

    return (
        F.when(tier == "high", lit_array(ADVICE["high"]))
        .when(tier == "medium", lit_array(ADVICE["medium"]))
        .otherwise(lit_array(ADVICE["other"]))
    )


def decode_label(code: Column, labels: Column) -> Column:
    """Label of a 0-based class code from an array of labels; 'unknown' when out of range."""
    return F.coalesce(F.get(labels, code.cast("int")), F.lit("unknown"))
