"""Versioned tables in the shared folder, written without deleting anything.

The image has no table format with MERGE, so tables that a job replaces or
upserts (the saved grid, the current incidents, stream state) are kept as
numbered versions.  A version is written to a fresh folder and then committed
by creating a new, never rewritten, commit file; the table is the version of
the highest commit.  A job stopped half-way leaves its folder uncommitted, so
the previous version stays current and a restart neither loses nor duplicates
rows.  Commits also record the last applied stream batch, which makes replayed
batches no-ops.  Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jio = spark.sparkContext._jvm.java.io
        reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file at ``path`` (an existing file is an error, never replaced).

    The text is written to a unique temporary name and then renamed, so
    readers never see a half-written file.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(f"could not create {path}")


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its success marker exists)."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def complete_attempt(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The first attempt folder below ``folder`` that holds ``marker``, if any."""
    for name in list_names(spark, folder):
        path = os.path.join(folder, name)
        if exists(spark, os.path.join(path, marker)):
            return path
    return None


def fresh_folder(base: str, prefix: str = "run") -> str:
    """A new, unused folder name below ``base``."""
    return os.path.join(base, f"{prefix}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Commit:
    version: int
    batch: int
    paths: dict


class SnapshotTable:
    """Numbered versions of one or more tables under ``root``, with commit files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def commit(self) -> Commit | None:
        names = [n for n in list_names(self.spark, self._commits) if n.endswith(".json")]
        if not names:
            return None
        d = json.loads(read_text(self.spark, f"{self._commits}/{names[-1]}"))
        return Commit(int(d["version"]), int(d["batch"]), dict(d["paths"]))

    def read(self, table: str) -> DataFrame | None:
        return self.read_version(self.commit(), table)

    def read_version(self, c: Commit | None, table: str) -> DataFrame | None:
        """``table`` as of commit ``c``, or None where it did not exist yet."""
        if c is None or table not in c.paths:
            return None
        return self.spark.read.parquet(c.paths[table])

    def new_path(self, table: str) -> str:
        """A fresh folder for the next version of ``table``."""
        return fresh_folder(f"{self.root}/{table}", "v")

    def write(self, frames: dict[str, DataFrame], batch: int = -1) -> int:
        """Write a new version of every table in ``frames`` and commit it with the
        current versions of the other tables; return the version number."""
        paths = {}
        for name, df in frames.items():
            path = self.new_path(name)
            df.write.mode("errorifexists").parquet(path)
            paths[name] = path
        return self.commit_paths(paths, batch)

    def commit_on(self, base: Commit | None, paths: dict[str, str], batch: int = -1) -> int:
        """Commit written table folders as the version that follows ``base``.

        Raises ``FileExistsError`` when another writer has committed since ``base``
        was read; a job that merged into ``base`` must then merge again.
        """
        version = 0 if base is None else base.version + 1
        merged = ({} if base is None else base.paths) | paths
        text = json.dumps({"version": version, "batch": batch, "paths": merged})
        create_text(self.spark, f"{self._commits}/{version:010d}.json", text)
        return version

    def commit_paths(self, paths: dict[str, str], batch: int = -1, attempts: int = 5) -> int:
        """Commit written table folders as the next version, whatever the newest is.

        For tables that are replaced as a whole: their content must not depend on an
        earlier version, or another writer's changes would be lost (see ``commit_on``).
        """
        for _ in range(attempts):
            try:
                return self.commit_on(self.commit(), paths, batch)
            except FileExistsError:
                continue
        raise FileExistsError(f"could not commit a new version under {self.root}")
