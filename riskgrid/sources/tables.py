"""Typed readers for the input tables.

Every reader declares its schema instead of inferring it, so a file that lacks
a column or carries a different type is noticed at the read, not deep inside a
job.  Readers accept Parquet (the default) or headered CSV, the format the
station file is exported in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid import schemas
from riskgrid.functions.categories import COUNT_COLUMNS
from riskgrid.session import shared_dir
from riskgrid.sources.store import exists


# Comma-separated files as spreadsheets and other tools write them: quotes are doubled
# inside quoted text, which may span lines, and white space belongs to the text.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A number as text, white space around it allowed.
NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def _ensure_exists(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` with the declared columns that the file actually carries.

    Columns of ``schema`` absent from the file are left out rather than read
    as nulls, so callers can tell a missing column from missing values.
    """
    _ensure_exists(spark, path)
    if fmt == "parquet":
        present = set(spark.read.parquet(path).columns)
        declared = T.StructType([f for f in schema.fields if f.name in present])
        return spark.read.schema(declared).parquet(path)
    if fmt == "csv":
        header = csv_header(spark, path)
        names = [schemas.STATION_FILE_HEADERS.get(h, h) for h in header]
        types = {f.name: f.dataType for f in schema.fields}
        stored = T.StructType([T.StructField(h, types.get(n, T.StringType())) for h, n in zip(header, names, strict=True)])
        rows = spark.read.schema(stored).options(enforceSchema=False, **CSV_OPTIONS).csv(path).toDF(*names)
        # An empty cell is a missing value, quoted or not.
        texts = {f.name for f in schema.fields if f.dataType == T.StringType()}
        cells = {n: F.nullif(F.col(n), F.lit("")) if n in texts else F.col(n) for n in names}
        return rows.select(*[cells[f.name].alias(f.name) for f in schema.fields if f.name in names])
    raise ValueError(f"unsupported format {fmt!r}")


def csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the five input tables from ``data_dir`` with its schema.

    Where the folder has no Parquet table of that name, its CSV file (``<name>.csv``) is read.
    """
    path, text = table_path(data_dir, name), os.path.join(data_dir, f"{name}.csv")
    if not exists(spark, path) and exists(spark, text):
        return read_declared(spark, text, schemas.TABLES[name], "csv")
    return read_declared(spark, path, schemas.TABLES[name])


def split_station_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The station file's well-formed records and its malformed ones.

    A record is malformed if it has more or fewer cells than the header (``wrong_length``),
    or else if a count or coordinate is neither empty nor a number (``bad_number``, with
    the first such cell as ``bad_column`` and ``bad_text``).  Other columns reject nothing:
    what is no number there becomes null.  Malformed records keep their own text in ``record``.
    """
    _ensure_exists(spark, path)
    header = csv_header(spark, path)
    names = [schemas.STATION_FILE_HEADERS.get(h, h) for h in header]
    used = [n for n in names if n in (*COUNT_COLUMNS, "long", "lat")]
    fields = [T.StructField(n, T.DoubleType() if n in used else T.StringType()) for n in names]
    rows = spark.read.schema(T.StructType([*fields, T.StructField("_record", T.StringType())])).options(
        columnNameOfCorruptRecord="_record", columnPruning=False, **CSV_OPTIONS
    ).csv(path)
    # Both results come from one parse of the file.
    shared_dir(spark)
    rows = rows.checkpoint()

    declared = [f for f in schemas.STATION_REPORTS.fields if f.name in names]
    values = {}
    for f in declared:
        cell = F.col(f.name) if f.name in used or f.dataType == T.StringType() else F.col(f.name).try_cast("double")
        if f.name == "report_id":
            cell = F.col(f.name)
        values[f.name] = F.nullif(cell, F.lit("")) if f.dataType == T.StringType() else cell.try_cast(f.dataType)
    good = rows.where("_record is null").select(*[values[f.name].alias(f.name) for f in declared])

    # Only malformed records are taken apart again, cell by cell.
    cells = T.StructType([*(T.StructField(n, T.StringType()) for n in names), T.StructField("_excess", T.StringType())])
    options = {k: str(v) for k, v in CSV_OPTIONS.items() if k not in ("header", "multiLine")}
    record = F.regexp_replace("_record", r"[\r\n]+$", "")
    parsed = rows.where("_record is not null").select(
        record.alias("record"), F.from_csv(record, F.lit(cells.simpleString()), {"columnNameOfCorruptRecord": "_excess", **options}).alias("c")
    )
    numbers = F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"c.{n}").alias("text")) for n in used])
    wrong = F.filter(numbers, lambda x: x["text"].isNotNull() & (x["text"] != "") & ~x["text"].rlike(NUMBER))
    short = F.col("c._excess").isNotNull()
    first = F.when(~short, F.get(wrong, F.lit(0)))
    key = F.col("c.report_id").try_cast("bigint") if "report_id" in names else F.lit(None).cast("bigint")
    bad = parsed.select(
        key.alias("report_id"),
        F.when(short, "wrong_length").otherwise("bad_number").alias("reason"),
        first["column"].alias("bad_column"),
        first["text"].alias("bad_text"),
        "record",
    )
    return good, bad


def read_station_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The wide station file reduced to the columns the grid build uses.

    Output: report_id, nm_pol (exactly as stored), the seven count columns
    that exist in the file, lat, and lon (from the source column ``long``).
    A missing file raises ``FileNotFoundError``.  The police's own station file has no
    report_id; there a hash of the row stands in, so equal rows share an id and every
    read gives the same ones.
    """
    raw = read_declared(spark, path, schemas.STATION_REPORTS, fmt)
    if "report_id" not in raw.columns:
        raw = raw.withColumn("report_id", F.xxhash64(*raw.columns))
    cols = [F.col("report_id"), F.col("nm_pol")]
    cols += [F.col(c) for c in COUNT_COLUMNS if c in raw.columns]
    cols += [F.col("lat"), F.col("long").alias("lon")]
    return raw.select(*cols)
