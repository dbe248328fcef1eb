"""Versioned tables: new versions never overwrite, commits are immutable."""

import os
import tempfile

import pytest

from riskgrid.sources.store import SnapshotTable, complete_attempt, create_text, list_names


def test_versions_commit_and_read(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    table = SnapshotTable(spark, root)
    assert table.commit() is None and table.read("a") is None
    table.write({"a": spark.range(3)}, batch=0)
    table.write({"a": spark.range(5), "b": spark.range(1)}, batch=1)
    c = table.commit()
    assert (c.version, c.batch) == (1, 1)
    assert table.read("a").count() == 5 and table.read("b").count() == 1
    assert len(list_names(spark, os.path.join(root, "a"))) == 2  # the old version is kept, not replaced


def test_commit_files_are_never_replaced(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    create_text(spark, os.path.join(root, "f.json"), "{}")
    with pytest.raises(FileExistsError):
        create_text(spark, os.path.join(root, "f.json"), "{}")


def test_competing_commit_moves_to_the_next_version(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    table = SnapshotTable(spark, root)
    table.write({"a": spark.range(1)})
    create_text(spark, os.path.join(root, "_commits", f"{1:010d}.json"), '{"version": 1, "batch": 3, "paths": {}}')
    assert table.commit_paths({"b": root}, 4) == 2
    assert table.commit().batch == 4


def test_only_finished_attempts_count(spark):
    base = tempfile.mkdtemp(prefix="attempts-", dir="/tmp")
    os.makedirs(os.path.join(base, "a-1", "_temporary"))
    assert complete_attempt(spark, base) is None
    spark.range(2).write.parquet(os.path.join(base, "a-2"))
    assert complete_attempt(spark, base).endswith("a-2")
