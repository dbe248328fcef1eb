"""Alphabetical code tables built from a column's distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.ranking import global_row_number


def code_table(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """Distinct non-null values of ``col`` with 0-based codes in code-point order, and row counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    ranked = global_row_number(counts, [F.col(col).asc()], "_pos")
    return ranked.select(col, (F.col("_pos") - 1).cast("int").alias(code), "rows")
