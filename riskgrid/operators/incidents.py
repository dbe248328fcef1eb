"""Incident feed: current version per incident, validation and quarantine.

The feed redelivers records and corrects them under the same incident_id with
a later ``recorded_at``.  The current version of an incident is its latest
record; ``max_by`` picks it in one aggregation with a map-side partial step,
so redeliveries of a hot incident are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.categories import CATEGORIES

CURRENT_COLUMNS = [
    "incident_id",
    "nm_pol",
    "crime_type",
    "lat",
    "lon",
    "occurred_at",
    "hour",
    "reported_at",
    "recorded_at",
]
QUARANTINE_COLUMNS = ["incident_id", "reason", "raw_crime_type", "recorded_at"]
# Columns of a feed record that ingestion keeps (the narrative is not needed).
RECORD_COLUMNS = ["incident_id", "nm_pol", "crime_type", "lat", "lon", "occurred_at", "reported_at", "recorded_at"]


def trimmed_lower(raw: Column) -> Column:
    """Spaces and tabs removed at both ends, lower-cased."""
    return F.lower(F.regexp_replace(raw, r"^[ \t]+|[ \t]+$", ""))


def latest_versions(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One record per incident_id: the one with the latest recorded_at.

    Output: the record columns plus any ``extra`` feed columns.
    """
    cols = [c for c in RECORD_COLUMNS if c != "incident_id"] + list(extra)
    latest = feed.groupBy("incident_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("recorded_at")).alias("_v")
    )
    return latest.select("incident_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def invalid_reason(df: DataFrame) -> Column:
    """First failing rule of a record, or null when the record is valid."""
    norm = trimmed_lower(F.col("crime_type"))
    return (
        F.when(F.col("crime_type").isNull(), F.lit("missing_type"))
        .when(~norm.isin(*CATEGORIES), F.lit("unknown_type"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing_coordinates"))
        .when((F.col("lat") == 0) | (F.col("lon") == 0), F.lit("zero_coordinates"))
        .when(F.col("occurred_at").isNull(), F.lit("missing_time"))
    )


def with_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("reason", invalid_reason(records))


def current_valid(records_with_reason: DataFrame) -> DataFrame:
    """Valid current records in the output shape, category normalised and hour derived."""
    return records_with_reason.where(F.col("reason").isNull()).select(
        "incident_id",
        "nm_pol",
        trimmed_lower(F.col("crime_type")).alias("crime_type"),
        "lat",
        "lon",
        "occurred_at",
        F.hour("occurred_at").cast("int").alias("hour"),
        "reported_at",
        "recorded_at",
    )


def quarantined(records_with_reason: DataFrame) -> DataFrame:
    return records_with_reason.where(F.col("reason").isNotNull()).select(
        "incident_id", "reason", F.col("crime_type").alias("raw_crime_type"), "recorded_at"
    )


def corrections(feed: DataFrame) -> DataFrame:
    """Incidents with two or more distinct versions and how their category changed.

    Versions of an incident have distinct recorded_at (equal ones are copies),
    so they are counted and ordered by recorded_at alone.
    """
    versions = feed.groupBy("incident_id", "recorded_at").agg(F.first("crime_type").alias("crime_type"))
    per = versions.groupBy("incident_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.min_by(F.struct("crime_type"), F.col("recorded_at")).alias("_first"),
        F.max_by(F.struct("crime_type"), F.col("recorded_at")).alias("_last"),
    )
    first_t = F.col("_first.crime_type")
    last_t = F.col("_last.crime_type")
    return per.where(F.col("versions") >= 2).select(
        "incident_id",
        "versions",
        "first_recorded_at",
        "last_recorded_at",
        first_t.alias("first_crime_type"),
        last_t.alias("last_crime_type"),
        (~trimmed_lower(first_t).eqNullSafe(trimmed_lower(last_t))).alias("category_changed"),
    )
