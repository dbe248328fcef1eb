"""URL filters: rules by host and path, and trust that spreads over links between hosts.

Hosts of allowed pages pass trust along their links (personalised PageRank).  Hosts of
blocked pages pass distrust back to those that link to them.  A page that no rule fits is
blocked if its host has gathered more distrust than trust.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import written

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` urls of all absolute links in ``html``."""
    return pages.select(F.col("url").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target"))


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits.  A rule such as
    ``("block", "example.com/en/")`` fits its host and all subdomains where the path starts alike."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        inside = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits.append(F.when(inside & F.col("path").startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return pages.withColumn("_fit", F.coalesce(*fits)).withColumns({"rule": F.col("_fit.rule"), "verdict": F.col("_fit.verdict")}).drop("_fit")


def spread(seeds: DataFrame, edges: DataFrame, settled: float = 1e-6, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank for each ``kind``: ``seeds`` has ``kind``, ``host`` and ``seed`` (summing to
    1), ``edges`` has ``kind``, ``source``, ``target`` and ``share`` of the source's score.

    Scores spread until a round changes them by less than ``settled`` in all, summed over hosts
    and kinds.  Each round's change is at most ``damping`` times the last one's, so this ends.
    """
    ranks = seeds.withColumnRenamed("seed", "score")
    none = F.lit(0.0)
    start = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("score"), none.alias("before"))
    while True:
        moved = ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
        moved = moved.select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"), none.alias("before"))
        before = ranks.select("kind", "host", none.alias("score"), F.col("score").alias("before"))
        both = moved.union(start).union(before).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before"))
        ranks = written(both, "ranks")
        if (ranks.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0) < settled:
            return ranks.drop("before")


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]], tolerance: float = 1.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page.

    Without a fitting rule, a page is blocked if its host's distrust is over ``tolerance`` times
    its trust, so hosts that no seed reaches are allowed.  A url that is null or has no
    ``://`` has an empty host and path.  Repeated pages are judged alike.
    Columns of these names that ``pages`` brings along give way.
    """
    pages = with_rule(pages.drop("trust", "distrust").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))}), rules)
    seeded = pages.where("rule is not null").groupBy("verdict", "host").count()
    kind = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    totals = seeded.groupBy("verdict").agg(F.sum("count").alias("all"))
    seeds = written(seeded.join(F.broadcast(totals), "verdict").select(kind.alias("kind"), "host", (F.col("count") / F.col("all")).alias("seed")), "seeds")
    found = links.select(host(F.col("source")).alias("source"), host(F.col("target")).alias("target"))
    found = found.where("source != target and source != '' and target != ''").groupBy("source", "target").count()
    both = found.select(F.lit("trust").alias("kind"), "source", "target", "count").union(
        found.select(F.lit("distrust"), F.col("target"), F.col("source"), "count")
    )
    sums = both.groupBy("kind", "source").agg(F.sum("count").alias("all"))
    edges = written(both.join(sums, ["kind", "source"]).select("kind", "source", "target", (F.col("count") / F.col("all")).alias("share")), "edges")
    scores = spread(seeds, edges).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )
    judged = pages.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", own))
