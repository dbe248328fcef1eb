"""Streaming reads of a table that may be one file or a folder of files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(f"stream source not found: {path}")
    return fs.getFileStatus(p).isDirectory()


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over Parquet files at ``path`` with a declared schema.

    A folder is read file by file as files arrive; a single file is read
    through its folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_once(batch: DataFrame) -> None:
    """Run a replayed micro-batch whose output already exists.  Its state must still be saved:
    the stream cannot go on from a batch whose stateful steps never ran."""
    batch.write.format("noop").mode("overwrite").save()
