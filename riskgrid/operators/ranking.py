"""Whole-table ranks and rank tiers without an unpartitioned window.

A window with no PARTITION BY moves every row into one task.  Instead the rows
are range-partitioned on the sort key, sorted inside each partition and
numbered locally; a tiny per-partition count (one row per partition, so its
size is bounded by the partition count) gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.session import shared_dir

_LOCAL_BITS = 33


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, salt: bool = False
) -> DataFrame:
    """Add ``name`` = 1..n in the order ``order`` (a list of sort expressions).

    Rows equal in every sort expression take consecutive numbers in an
    unspecified order, so give a total order when it matters.  With more than
    one partition the range-sorted, locally numbered rows are checkpointed to
    the shared folder once, so the partition sizes and the numbered rows come
    from the same materialised data.

    With ``salt`` a row id is appended to the sort key, so rows equal in every
    sort expression (exact copies, possibly a large share of the table) are
    spread over several range partitions instead of landing in one.
    """
    n_parts = partitions or _partitions(df)
    sort_cols = [c if isinstance(c, Column) else F.col(c) for c in order]
    if salt:
        df = df.withColumn("_rn_salt", F.monotonically_increasing_id())
        sort_cols = sort_cols + [F.col("_rn_salt")]
    ranged = (
        df.repartitionByRange(n_parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rn_id", F.monotonically_increasing_id())
    )
    local = F.col("_rn_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    if n_parts == 1:
        return ranged.withColumn(name, local + F.lit(1)).drop("_rn_id", "_rn_salt")
    shared_dir(df.sparkSession)
    ranged = ranged.withColumn("_rn_part", F.shiftright(F.col("_rn_id"), _LOCAL_BITS)).checkpoint(eager=True)
    sizes = ranged.groupBy("_rn_part").agg(F.count(F.lit(1)).alias("_rn_size"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select(
        "_rn_part",
        F.coalesce(
            F.sum("_rn_size").over(
                Window.orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rn_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_rn_part")
        .withColumn(name, F.col("_rn_offset") + local + F.lit(1))
        .drop("_rn_id", "_rn_part", "_rn_offset", "_rn_salt")
    )


def rank_tier(rank: Column, n: Column, labels: tuple[str, str, str] = ("low", "medium", "high")) -> Column:
    """Three right-closed quantile bins of a 1-based rank among n rows.

    low if 3(r-1) <= n-1, medium if 3(r-1) <= 2(n-1), else high.
    """
    r3 = F.lit(3) * (rank - F.lit(1))
    return (
        F.when(r3 <= n - F.lit(1), F.lit(labels[0]))
        .when(r3 <= F.lit(2) * (n - F.lit(1)), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def score_rank_tier(
    grid: DataFrame,
    total_col: str = "total_crimes",
    tie_order: list[Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """risk_score = total / largest total (0 when that is 0), rank by score then
    ``tie_order``, and the rank tier ``risk_type``.

    The largest total and the row count are scalar subqueries, so no join is
    needed to attach them.
    """
    max_total = grid.select(F.max(F.col(total_col))).scalar()
    n_rows = grid.select(F.count(F.lit(1))).scalar()
    scored = grid.withColumn(
        "risk_score",
        F.when(max_total > 0, F.col(total_col).cast("double") / max_total.cast("double")).otherwise(
            F.lit(0.0)
        ),
    )
    order = [F.col("risk_score").asc()] + (tie_order or [])
    ranked = global_row_number(scored, order, rank_col)
    return ranked.withColumn("risk_type", rank_tier(F.col(rank_col), n_rows))
