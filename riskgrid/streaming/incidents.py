"""Incremental incident jobs over the feed read as a stream.

1. Every micro-batch is reduced to the latest record of each incident that it touches.  What
   came before is only in the stored tables, so no executor's memory grows with the feed.
2. ``foreachBatch`` looks up what these records replace, only for the ids in the batch, and
   turns old and new versions into signed contributions (-1 and +1, when valid):

   * ``daily``  incidents per (cell, day of occurrence), so late and corrected reports
     revise past days;
   * ``cells``  per (cell, station name) category counts and hour sums, from which the
     incident-based risk grid is finished when it is read.

   Records and contributions go to the batch's own folder, and a marker written last makes
   them count.  So a batch costs what it brings, no table is rewritten, and a batch replayed
   after a stop finds its marker and changes nothing.
3. Compaction folds finished batches into one base: the latest record per incident, and the
   sums.  Readers take the base and the few batches after it.

Files of records are sorted by incident id and carry the range of ids that a record is in.
Ids are given out in order, so most batches concern few ranges, and a lookup skips the parts
of a file that hold others.  A batch writes as many files as it has tasks, however many ranges.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid import schemas
from riskgrid.functions.categories import CATEGORIES
from riskgrid.operators import gridding
from riskgrid.operators import incidents as inc
from riskgrid.session import shared_dir
from riskgrid.sources.store import SnapshotTable, complete_attempt, create_text, fresh_folder, list_names
from riskgrid.streaming.source import read_stream

DONE = "_DONE"
# Ids per range of incident ids, as a power of two.
ID_RANGE_BITS = 20
_CELL_SUMS = [gridding._cat_col(c) for c in CATEGORIES] + ["h_n", "h_sum", "h_sumsq", "h_night"]
_RECORD = (
    "incident_id long, nm_pol string, crime_type string, lat double, lon double, "
    "occurred_at timestamp_ntz, reported_at timestamp_ntz, recorded_at timestamp_ntz, batch long, id_range long"
)
# Stored tables: schema, and for sums the columns that are added up.
_TABLES = {
    "records": _RECORD,
    "daily": "lat_index long, lon_index long, day date, incidents long",
    "cells": "lat_index long, lon_index long, nm_pol string, " + ", ".join(f"{c} long" for c in _CELL_SUMS),
}
_SUMS = {"daily": (["lat_index", "lon_index", "day"], ["incidents"]), "cells": (["lat_index", "lon_index", "nm_pol"], _CELL_SUMS)}


@dataclass(frozen=True)
class IncidentState:
    """The tables that the incident stream keeps below ``root``."""

    spark: SparkSession
    root: str

    @property
    def base(self) -> SnapshotTable:
        return SnapshotTable(self.spark, os.path.join(self.root, "base"))

    def batch_folder(self, batch: int) -> str:
        return os.path.join(self.root, "log", f"b{batch:010d}")

    def finished(self, after: int = -1) -> list[tuple[int, str]]:
        """(batch id, folder) of every finished batch after ``after``."""
        names = [n for n in list_names(self.spark, os.path.join(self.root, "log")) if int(n[1:]) > after]
        found = [(int(n[1:]), complete_attempt(self.spark, os.path.join(self.root, "log", n), DONE)) for n in names]
        return sorted((b, p) for b, p in found if p)

    def parts(self, table: str, before: int | None = None) -> list[str]:
        """Folders with the rows of ``table``: the base's and those of the finished batches (``before`` one)."""
        base = self.base.commit()
        paths = [p for b, p in self.finished(-1 if base is None else base.batch) if before is None or b < before]
        return ([base.paths[table]] if base else []) + [os.path.join(p, table) for p in paths]

    def read(self, table: str, before: int | None = None) -> DataFrame:
        """The stored rows of ``table``."""
        parts = self.parts(table, before)
        if not parts:
            return self.spark.createDataFrame([], _TABLES[table])
        return self.spark.read.schema(_TABLES[table]).parquet(*parts)

    def latest(self, before: int | None = None) -> DataFrame:
        """The latest stored record of every incident."""
        records = self.read("records", before)
        # The base and each batch hold one record an incident.
        return _latest_stored(records) if len(self.parts("records", before)) > 1 else records


def _contributions(valid: DataFrame, sign: int) -> tuple[DataFrame, DataFrame]:
    """Signed per-day and per-cell contributions of current valid incidents."""
    snapped = gridding.snap(valid)
    s = F.lit(sign).cast("bigint")
    daily = snapped.select(
        "lat_index", "lon_index", F.to_date("occurred_at").alias("day"), s.alias("incidents")
    )
    cells = snapped.select(
        "lat_index",
        "lon_index",
        "nm_pol",
        *[((F.col("crime_type") == F.lit(c)).cast("bigint") * s).alias(gridding._cat_col(c)) for c in CATEGORIES],
        s.alias("h_n"),
        (F.col("hour").cast("bigint") * s).alias("h_sum"),
        (F.col("hour").cast("bigint") * F.col("hour").cast("bigint") * s).alias("h_sumsq"),
        (F.when(F.col("hour").between(0, 6), 1).otherwise(0).cast("bigint") * s).alias("h_night"),
    )
    return daily, cells


def _latest_stored(records: DataFrame) -> DataFrame:
    """The latest record per incident; of equally late ones, that which was stored first."""
    cols = [c for c in inc.RECORD_COLUMNS if c != "incident_id"] + ["batch", "id_range"]
    order = F.struct("recorded_at", -F.col("batch"))
    latest = records.groupBy("incident_id").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return latest.select("incident_id", "_r.*")


def _summed(rows: DataFrame, table: str) -> DataFrame:
    keys, sums = _SUMS[table]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def _added_up(rows: DataFrame, table: str) -> DataFrame:
    """The sums over everything so far, without groups that no incident is left in."""
    return _summed(rows, table).where(F.col("incidents" if table == "daily" else "h_n") != 0)


def replaced(state: IncidentState, records: DataFrame, batch_id: int) -> DataFrame:
    """The batch's records that are news, each with the record it replaces as ``old`` (or null)."""
    # One number a range; a batch of new incidents has a few, late corrections add some.
    ranges = [r[0] for r in records.select("id_range").distinct().collect()]
    known = state.read("records", before=batch_id).where(F.col("id_range").isin(ranges))
    known = _latest_stored(known.join(records.select("incident_id"), "incident_id", "left_semi"))
    old = known.select(F.col("incident_id").alias("_id"), F.struct(*inc.RECORD_COLUMNS).alias("old"))
    both = records.join(old, F.col("incident_id") == F.col("_id"), "left")
    later = (F.col("recorded_at") > F.col("old.recorded_at")) | F.col("old.recorded_at").isNull()
    return both.where(F.col("old").isNull() | (F.col("recorded_at").isNotNull() & later))


def apply_changes(state: IncidentState, newest: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch: the latest record of every incident that it touched."""
    spark = newest.sparkSession
    if complete_attempt(spark, state.batch_folder(batch_id), DONE) is not None:
        return  # already applied before a restart
    attempt = fresh_folder(state.batch_folder(batch_id), "a")
    records_path = os.path.join(attempt, "records")
    keyed = newest.withColumns(
        {"batch": F.lit(batch_id).cast("bigint"), "id_range": F.shiftright("incident_id", ID_RANGE_BITS)}
    )
    keyed.sortWithinPartitions("incident_id").write.parquet(records_path)
    records = spark.read.schema(_RECORD).parquet(records_path)
    signed = [(records, 1)]
    if state.parts("records", before=batch_id):
        shared_dir(spark)
        news = replaced(state, records, batch_id).checkpoint()
        signed = [(news.select(*inc.RECORD_COLUMNS), 1), (news.where("old is not null").select("old.*"), -1)]
    changes = [_contributions(inc.current_valid(inc.with_reason(rows)), sign) for rows, sign in signed]
    for table, parts in zip(_SUMS, zip(*changes)):
        _summed(reduce(DataFrame.unionByName, parts), table).write.parquet(os.path.join(attempt, table))
    create_text(spark, os.path.join(attempt, DONE), "")


def changes_stream(batch: DataFrame) -> DataFrame:
    """The latest record of every incident that a micro-batch touches."""
    return inc.latest_versions(batch)


def run(spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None,
        available_now: bool = True, compact_after: int = 20) -> IncidentState:
    """Consume the incident feed at ``feed_path`` into the state under ``root``.

    With ``available_now`` the stream processes what has arrived and stops, then folds
    finished batches into the base once ``compact_after`` of them are waiting; otherwise it
    keeps running in the background and ``compact_log`` is run on a schedule of the user's
    choosing.
    """
    state = IncidentState(spark, root)
    stream = read_stream(spark, feed_path, schemas.INCIDENT_LOG, max_files_per_trigger)
    writer = (
        stream.select(*inc.RECORD_COLUMNS)
        .writeStream.foreachBatch(lambda df, batch_id: apply_changes(state, changes_stream(df), batch_id))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        compact_log(state, min_batches=compact_after)
    else:
        writer.start()
    return state


def compact_log(state: IncidentState, min_batches: int = 1) -> int:
    """Fold finished batches into the base; return the last batch that it covers (-1: none).

    The new base is written to fresh folders and committed with its last batch, so a
    compaction stopped half-way leaves the previous one current.  Nothing is folded while
    fewer than ``min_batches`` wait.
    """
    base = state.base.commit()
    upto = -1 if base is None else base.batch
    waiting = state.finished(upto)
    if not waiting or len(waiting) < min_batches:
        return upto
    last = waiting[-1][0]
    paths = {table: state.base.new_path(table) for table in _TABLES}
    state.latest(before=last + 1).sortWithinPartitions("incident_id").write.parquet(paths["records"])
    for table in _SUMS:
        _added_up(state.read(table, before=last + 1), table).write.parquet(paths[table])
    state.base.commit_paths(paths, last)
    return last


def _latest_records(state: IncidentState) -> DataFrame:
    return inc.with_reason(state.latest().select(*inc.RECORD_COLUMNS))


def current_table(state: IncidentState) -> DataFrame:
    """Current valid incidents: the latest record of each incident, when valid."""
    return inc.current_valid(_latest_records(state)).select(*inc.CURRENT_COLUMNS)


def quarantine_table(state: IncidentState) -> DataFrame:
    return inc.quarantined(_latest_records(state))


def daily_table(state: IncidentState) -> DataFrame:
    return _added_up(state.read("daily"), "daily").select(
        gridding.cell_centre(F.col("lat_index")).alias("lat_grid"),
        gridding.cell_centre(F.col("lon_index")).alias("lon_grid"),
        "day",
        "incidents",
    )


def grid_table(state: IncidentState) -> DataFrame:
    """The incident-based risk grid, finished from the per-cell sums."""
    return gridding.finish_grid(gridding.aggregate_cells(_added_up(state.read("cells"), "cells"), with_hours=True), with_hours=True)
