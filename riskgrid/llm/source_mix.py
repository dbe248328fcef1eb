"""Mix overlapping sources to target weights with a min-cost flow.

Documents that belong to the same set of sources are one pattern.  Each pattern offers
its words once at cost 0, a second time at cost 1, a third time at cost 2 and so on; each
source wants its quota.  The cheapest flow fills the quotas with as little repetition as
possible.  A seeded order then picks the documents that supply each pattern's words.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def capped_targets(sizes: dict, weights: dict, most_repeats: int = 3) -> dict:
    """Share the sum of ``sizes`` by ``weights``; no key gets over ``most_repeats`` times its
    size, and what that leaves is shared again by weight among the others."""
    left, open_keys, targets = float(sum(sizes.values())), [k for k in sizes if sizes[k] > 0], {k: 0.0 for k in sizes}
    while open_keys:
        unit = left / sum(weights[k] for k in open_keys)
        full = [k for k in open_keys if unit * weights[k] > most_repeats * sizes[k]]
        for k in full or open_keys:
            targets[k] = float(most_repeats * sizes[k]) if full else unit * weights[k]
            left -= targets[k]
        open_keys = [k for k in open_keys if k not in set(full)] if full else []
    return targets


def cheapest_flow(patterns: dict[tuple, int], quotas: dict, most_repeats: int) -> dict[tuple, int]:
    """Words that each pattern supplies.  ``patterns``: words by tuple of sources."""
    links: defaultdict = defaultdict(list)  # node -> indexes of its edges; an edge's reverse is its index ^ 1
    to, room, cost = [], [], []

    def edge(a, b, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            links[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)

    for sources, size in patterns.items():
        for again in range(most_repeats):
            edge("start", ("pattern", sources), size, again)
        for s in sources:
            edge(("pattern", sources), ("source", s), most_repeats * size, 0)
    for s, quota in quotas.items():
        edge(("source", s), "end", round(quota), 0)
    while True:
        best, came, waiting = {"start": 0}, {}, deque(["start"])
        while waiting:
            a = waiting.popleft()
            for e in links[a]:
                if room[e] and best[a] + cost[e] < best.get(to[e], float("inf")):
                    best[to[e]], came[to[e]] = best[a] + cost[e], e
                    waiting.append(to[e])
        if "end" not in best:
            break
        path, node = [], "end"
        while node != "start":
            path.append(came[node])
            node = to[came[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    return {p: sum(room[e ^ 1] for e in links[("pattern", p)] if not e & 1) for p in patterns}


def connected(patterns: dict[tuple, int]) -> list[dict[tuple, int]]:
    """Patterns split into groups that share no source, so each flow stays small."""
    group: dict = {}

    def top(s):
        while group.setdefault(s, s) != s:
            s = group[s]
        return s

    for sources in patterns:
        for s in sources[1:]:
            group[top(s)] = top(sources[0])
    parts: defaultdict = defaultdict(dict)
    for sources, size in patterns.items():
        parts[top(sources[0])][sources] = size
    return list(parts.values())


def mix(docs: DataFrame, quotas: dict, most_repeats: int = 3, seed: int = 17, key: str = "doc_id") -> DataFrame:
    """Add ``taken``, the words that the mix takes from each document, repeats counted.

    ``docs`` has ``key``, ``size`` (words) and ``sources`` (array of source names, null is a
    source too); ``quotas`` gives the words wanted by source name.  A document without words
    or sources gives none.  Whole documents are taken, so a source misses its quota by less
    than one document.  Rows that are equal in every column are taken one by one.  Only one
    row a pattern reaches the driver; patterns are as few as the combinations of sources.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_pattern", F.array_sort(F.array_distinct("sources")))
    sums = docs.where("size > 0 and size(sources) > 0").groupBy("_pattern").agg(F.sum("size").alias("size")).collect()
    shares = []
    for part in connected({tuple(r["_pattern"]): r["size"] for r in sums}):
        wanted = {s: quotas.get(s, 0) for sources in part for s in sources}
        for sources, words in cheapest_flow(part, wanted, most_repeats).items():
            shares.append((list(sources), words // part[sources], words % part[sources]))
    kind = docs.schema["_pattern"].dataType.simpleString()
    plan = spark.createDataFrame(shares, f"_wanted {kind}, _full long, _rest long")
    # Running sums in seeded order: first within slices of a pattern, then over the slices.
    dealt = docs.withColumn("_order", F.xxhash64(F.lit(seed), key, "size")).withColumn("_slice", F.pmod("_order", F.lit(SLICES)))
    slices = dealt.groupBy("_pattern", "_slice").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("_pattern").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("_pattern").alias("_of"), F.col("_slice").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    ).join(F.broadcast(plan), F.col("_of").eqNullSafe(F.col("_wanted")), "left")
    inside = Window.partitionBy("_pattern", "_slice").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    return (
        dealt.withColumn("_upto", F.sum("size").over(inside))
        .join(slices, F.col("_pattern").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")), "left")
        .withColumn("taken", F.coalesce(F.col("size") * (F.col("_full") + (middle < F.col("_rest")).cast("long")), F.lit(0)))
        .drop(*[c for c in ("_pattern", "_order", "_slice", "_upto", "_of", "_at", "_before", "_wanted", "_full", "_rest")])
    )


def mix_by_weight(docs: DataFrame, most_repeats: int = 3, seed: int = 17, key: str = "doc_id") -> DataFrame:
    """Mix documents of single sources (``key``, ``size``, ``source``): sources in code point
    order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the sum of all sizes.

    Adds ``source_size``, ``target`` and ``taken``.  An empty table gives an empty table.
    Columns of these names that ``docs`` brings along, or one named ``sources``, give way.
    """
    docs = docs.drop("source_size", "target", "taken")
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, most_repeats)
    table = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in names], "_name string, source_size long, target double"
    )
    mixed = mix(docs.withColumn("sources", F.array("source")), targets, most_repeats, seed, key).drop("sources")
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
