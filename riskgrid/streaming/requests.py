"""Scoring requests answered as they arrive, each request_id exactly once.

Retried copies are dropped by the stream's own de-duplication on request_id,
whose state lives in the checkpoint and survives restarts.  Each micro-batch
writes its answers, JSON responses and quarantine rows into a fresh attempt
folder under its batch id and marks it done at the end; a batch replayed after
a failure finds a done attempt and writes nothing, so no answer is repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskgrid import schemas
from riskgrid.operators import requests as rq
from riskgrid.sources.store import complete_attempt, create_text, fresh_folder, list_names
from riskgrid.streaming.source import read_stream, run_once

DONE = "_DONE"


def run(spark: SparkSession, requests_path: str, grid: DataFrame, bundle, root: str,
        max_files_per_trigger: int | None = None) -> str:
    """Answer the request stream at ``requests_path`` into ``root``; returns ``root``."""
    from riskgrid.plans.scoring import answer_requests, as_json_record

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_dir = os.path.join(root, "batches", f"b{batch_id:010d}")
        if complete_attempt(spark, batch_dir, DONE) is not None:
            run_once(batch)
            return  # answered before a restart
        attempt = fresh_folder(batch_dir, "a")
        # Answers and quarantine both read the batch; keep it so the stream's
        # de-duplication runs once per batch.
        batch = batch.persist()
        out = answer_requests(rq.valid_requests(batch), grid, bundle)
        out.write.mode("errorifexists").parquet(os.path.join(attempt, "answers"))
        saved = spark.read.parquet(os.path.join(attempt, "answers"))
        as_json_record(saved).write.mode("errorifexists").json(os.path.join(attempt, "responses"))
        rq.invalid_requests(batch).write.mode("errorifexists").parquet(os.path.join(attempt, "quarantine"))
        create_text(spark, os.path.join(attempt, DONE), "")
        batch.unpersist()

    stream = read_stream(spark, requests_path, schemas.RISK_REQUESTS, max_files_per_trigger)
    (
        stream.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return root


def answers(spark: SparkSession, root: str, output: str = "answers") -> DataFrame | None:
    """All answers (or ``quarantine`` rows) of the done batches under ``root``."""
    base = os.path.join(root, "batches")
    paths = [complete_attempt(spark, os.path.join(base, b), DONE) for b in list_names(spark, base)]
    paths = [os.path.join(p, output) for p in paths if p]
    return spark.read.parquet(*paths) if paths else None
