"""Connected components of a graph given as links between any two ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``top``, the smallest id of its component, for every id in ``links`` (``a``, ``b``).

    Each round ties every id's neighbours to the smallest of them, first the larger ones
    and then the smaller ones, until all point at their component's smallest id.  Paths
    shrink by a constant factor a round, and no step lists a component in one place.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        )
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", F.col("least").alias("b")))
        links = written(links.where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("top")).union(links.select("b", "b").distinct())
