"""Jobs that run the streaming pipelines over a table and return their result.

Each job consumes the whole table as a stream (stopping when it is consumed)
into state kept in the shared work area, then reads the maintained table.  The
three incident jobs share one pipeline and its state: whichever runs first
consumes the feed, and the others resume it (picking up only new files).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from riskgrid.plans.dashboard import published
from riskgrid.plans.scoring import served_bundle
from riskgrid.session import work_path
from riskgrid.sources.tables import table_path
from riskgrid.streaming import incidents as sinc
from riskgrid.streaming import requests as sreq


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    return work_path(spark, "streams", name, hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12])


def stream_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-incidents table kept up to date from the feed stream."""
    store = sinc.run(spark, table_path(data_dir, "incident_log"), _root(spark, "incident_stream", data_dir))
    return sinc.current_table(store)


def stream_daily_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incident counts per cell, revised by late and corrected reports."""
    store = sinc.run(spark, table_path(data_dir, "incident_log"), _root(spark, "incident_stream", data_dir))
    return sinc.daily_table(store)


def stream_incident_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident-based risk grid maintained from the feed stream."""
    store = sinc.run(spark, table_path(data_dir, "incident_log"), _root(spark, "incident_stream", data_dir))
    return sinc.grid_table(store)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests answered from the request stream, each request_id once."""
    bundle = served_bundle(spark, data_dir)
    root = sreq.run(
        spark, table_path(data_dir, "risk_requests"), published(spark, data_dir), bundle,
        _root(spark, "score_requests", data_dir),
    )
    return sreq.answers(spark, root)
