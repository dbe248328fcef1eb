"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.session import shared_dir

KEY = ["_k1", "_k2"]
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_dir(spark)}/riskgrid-llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` to the shared folder and read it back: later steps start from the saved
    rows, whichever executors are lost meanwhile.  Its shuffle files go at once, as nothing reads
    them again; left to garbage collection, those of many steps would add up on disk."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_key(docs: DataFrame) -> DataFrame:
    """Add ``_k1`` and ``_k2``, 128 bits that stand for the text; a null text becomes an empty one."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    return docs.withColumns({"_k1": F.xxhash64("text"), "_k2": F.xxhash64(F.lit(1), "text")})


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row for each different text with its number of copies, saved in buckets of its key
    so that later joins on the key leave the texts in place."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = fresh_folder(spark, "texts")
    table = "texts_" + name.rpartition("-")[2]
    (
        docs.groupBy(*KEY)
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        .write.bucketBy(buckets, *KEY)
        .option("path", name)
        .option("compression", "zstd")  # a quarter smaller than Spark's default, and texts fill most of the disk
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)


@contextmanager
def in_buckets(df: DataFrame, name: str, *keys: str) -> Iterator[DataFrame]:
    """``df`` saved in buckets of ``keys``, so that joins on them leave its rows in place.

    The catalog knows the table until the end of the ``with`` block; its files stay.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    table = f"{name}_{path.rpartition('-')[2]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *keys).option("path", path).format("parquet").saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
