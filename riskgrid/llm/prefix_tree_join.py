"""Jaccard join of word n-gram sets: which documents are linked, directly or through others.

Sets are kept in one global order, rarest n-gram first, so two sets that are alike enough
share an n-gram near the start of both.  Only documents with such an n-gram are looked at
further.  A document is compared with all candidates at once: these form a prefix tree,
walked depth first, where sets with a common beginning share its overlap, and a subtree
is left as soon as what remains of the document could no longer reach the threshold.

Counting n-grams would cost most.  So the n-grams of a block of texts travel together, each
once, and only a byte for each comes back: how frequent it is in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm import words
from riskgrid.llm.components import components
from riskgrid.llm.storage import in_buckets, written

BLOCK_BYTES = 2 << 20
# An n-gram is 48 bits of its hash; above them stands its frequency class, so that numbers sort in global order.
_BITS = np.uint64(48)
_CELL = np.uint64((1 << 48) - 1)
SETS = "key string, doc_id long, n long, tokens binary"


@dataclass(frozen=True)
class Alike:
    """Sets of ``words`` consecutive words are linked from ``percent`` of 100 in common."""

    words: int = 4
    percent: int = 85

    def probe(self, n):
        """How many first n-grams of a set of ``n`` can be its first one in common with a smaller set."""
        return n + (-self.percent * n // 100) + 1

    def index(self, n):
        """The same for a larger set or one of equal size."""
        return n + (-2 * self.percent * n // (100 + self.percent)) + 1


def shingles(block: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct n-grams, ascending, and the index of each one's text; a shorter text is one n-gram."""
    found = words.split(block)
    parts = []
    for n in range(1, length + 1):
        hashes, at = words.ngrams(found, n)
        text = found.text[at]
        own = found.counts[text] == n if n < length else slice(None)
        parts.append((text[own], hashes[own] & _CELL))
    text, cells = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((cells, text))
    text, cells = text[order], cells[order]
    new = np.ones(len(cells), bool)
    new[1:] = (cells[1:] != cells[:-1]) | (text[1:] != text[:-1])
    return text[new], cells[new]


def pack(cells: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return cells.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def text_blocks(docs: DataFrame, alike: Alike) -> DataFrame:
    """``block``, and the keys, set sizes and n-grams of the texts in it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in words.blocks(words.texts(batch.column(1)), BLOCK_BYTES):
                text, cells = shingles(block, alike.words)
                sizes = np.bincount(text, minlength=len(block)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0).slice(at, len(block)).to_pylist()], pa.list_(pa.int64())),
                        pa.array([sizes], pa.list_(pa.int64())),
                        pa.array([pack(cells)], pa.binary()),
                    ],
                    ["ids", "sizes", "cells"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    gathered = rows.mapInArrow(gather, "ids array<long>, sizes array<long>, cells binary")
    return gathered.withColumn("block", F.monotonically_increasing_id())


def frequency_classes(blocks: DataFrame, ranges: int) -> DataFrame:
    """``block`` and ``classes``: for each range of n-grams, a byte for each different one in the
    block, in ascending order: 0 if no other document has it, and more the more do."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells, counts = np.unique(unpack(data.as_py()), return_counts=True)
                part = cells * np.uint64(ranges) >> _BITS
                edges = np.searchsorted(part, np.arange(ranges + 1))
                used = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int64()),
                        pa.array(np.full(len(used), block), pa.int64()),
                        pa.array([pack(cells[edges[i] : edges[i + 1]]) for i in used], pa.binary()),
                        pa.array([counts[edges[i] : edges[i + 1]].astype("<u4").tobytes() for i in used], pa.binary()),
                    ],
                    ["part", "block", "cells", "counts"],
                )

    def classify(rows: list[tuple]) -> pa.RecordBatch:
        cells = np.concatenate([unpack(r[2]) for r in rows])
        counts = np.concatenate([np.frombuffer(r[3], "<u4") for r in rows])
        _, which = np.unique(cells, return_inverse=True)
        total = np.bincount(which, counts)
        level = np.ceil(2 * np.log2(total)).astype(np.uint8)[which]
        ends = np.cumsum([len(r[3]) // 4 for r in rows])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([x.tobytes() for x in np.split(level, ends[:-1])], pa.binary()),
            ],
            ["block", "part", "level"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and waiting[0][0] != row[0]:
                    yield classify(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield classify(waiting)

    dealt = blocks.select("block", "cells").mapInArrow(deal, "part long, block long, cells binary, counts binary")
    levels = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(count, "block long, part long, level binary")
    parts = F.array_sort(F.collect_list(F.struct("part", "level")))
    return levels.groupBy("block").agg(F.transform(parts, lambda p: p["level"]).alias("classes"))


def ordered_sets(blocks: DataFrame, classes: DataFrame, alike: Alike) -> DataFrame:
    """``doc_id`` and ``n`` of every document.  Where it can have a partner, also ``key``, which
    stands for the whole set, and ``tokens``: the n-grams that others have too, in global order."""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, data, levels in zip(*batch.columns):
                cells, sizes = unpack(data.as_py()), np.array(sizes.as_py(), np.int64)
                level = np.frombuffer(b"".join(levels.as_py() or []), np.uint8)
                level = level[np.searchsorted(np.unique(cells), cells)] if len(cells) else level
                text = np.repeat(np.arange(len(sizes)), sizes)
                common = np.bincount(text[level > 0], minlength=len(sizes))
                able = (sizes > 0) & (sizes - common < alike.probe(sizes))
                tokens = cells | level.astype(np.uint64) << _BITS
                ends = np.cumsum(sizes)
                keys, packed = [None] * len(sizes), [None] * len(sizes)
                for i in np.flatnonzero(able):
                    own = slice(ends[i] - sizes[i], ends[i])
                    spread = words.mix(cells[own] + np.uint64(1))
                    keys[i] = f"{int(spread.sum(dtype=np.uint64)):016x}{int(words.mix(spread).sum(dtype=np.uint64)):016x}"
                    packed[i] = np.sort(tokens[own][level[own] > 0]).astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), ids.values, pa.array(sizes), pa.array(packed, pa.binary())],
                    ["key", "doc_id", "n", "tokens"],
                )

    joined = blocks.join(classes, "block", "left").select("ids", "sizes", "cells", "classes")
    return written(joined.mapInArrow(order, SETS), "sets")


def entries(sets: DataFrame, alike: Alike) -> DataFrame:
    """``token``, ``key``, ``n`` and ``place`` of every n-gram that can be a set's first one in
    common with another; ``early`` where that other one may be larger."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(data, "<i8")
                lone = n - len(tokens)
                tokens = tokens[: max(0, alike.probe(n) - lone)]
                place = np.arange(lone, lone + len(tokens))
                columns = [tokens, [key] * len(tokens), np.full(len(tokens), n), place, place < alike.index(n)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["token", "key", "n", "place", "early"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    return sets.select("key", "n", "tokens").mapInArrow(first, "token long, key string, n long, place long, early boolean")


def linked(pairs: DataFrame, sets: DataFrame, alike: Alike) -> DataFrame:
    """Those of ``pairs`` (``query``, ``key``) that are alike enough, as ``a`` and ``b``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, wanted, n_query = None, np.empty(0, np.int64), 0
        path, overlap, dead = np.empty(0, np.int64), np.zeros(1, np.int64), None
        for batch in batches:
            a, b = [], []
            for name, n_name, mine, key, n, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(tokens, "<i8")
                if name != query:
                    query, wanted, n_query = name, np.frombuffer(mine, "<i8"), n_name
                    path, overlap, dead = tokens[:0], np.zeros(1, np.int64), None
                short = min(len(path), len(tokens))
                differ = np.flatnonzero(path[:short] != tokens[:short])
                shared = int(differ[0]) if len(differ) else short
                if dead is not None and shared >= dead:
                    continue  # in a subtree that was left
                rest = tokens[shared:]
                place = np.searchsorted(wanted, rest)
                hit = wanted[np.minimum(place, len(wanted) - 1)] == rest
                overlap = np.concatenate((overlap[: shared + 1], overlap[shared] + np.cumsum(hit)))
                path = tokens
                # Below a node, the query can only match what it has after the node's n-gram.
                most = overlap[shared + 1 :] + len(wanted) - place - hit
                hopeless = np.flatnonzero(100 * most < alike.percent * n_query)
                dead = shared + int(hopeless[0]) + 1 if len(hopeless) else None
                both = int(overlap[-1])
                if dead is None and 100 * both >= alike.percent * (n + n_query - both):
                    a.append(query)
                    b.append(key)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.string())], ["a", "b"])

    own = sets.select(F.col("key").alias("query"), F.col("n").alias("n_query"), F.col("tokens").alias("wanted"))
    rows = pairs.join(own, "query").join(sets.select("key", "n", "tokens"), "key")
    rows = rows.withColumn("start", F.substring("tokens", 1, 64)).select("query", "n_query", "wanted", "key", "n", "tokens", "start")
    # Ranges keep neighbours in the tree together, and split a query with very many candidates.
    spread = rows.repartitionByRange("query", "start", "key").sortWithinPartitions("query", "tokens", "key").drop("start")
    return spread.mapInArrow(walk, "a string, b string")


def join(docs: DataFrame, alike: Alike = Alike()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked with it, itself included.

    A set holds a text's distinct word n-grams, A-Z in lower case; a text with fewer words
    is one n-gram.  A null or empty text has an empty set and no link.  Repeated rows are
    returned each.  A row without id links others but gives no component its name.
    """
    spark = docs.sparkSession
    with in_buckets(text_blocks(docs, alike), "blocks", "block") as blocks:
        # Saved first, so that the dealt n-grams are off the disk before the sets fill it.
        classes = written(frequency_classes(blocks, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), "classes")
        every = ordered_sets(blocks, classes, alike)
    sets = every.where("key is not null").groupBy("key").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens"))
    sets = written(sets, "different")
    found = written(entries(sets, alike), "entries")
    links, tops = None, sets.select("key", F.col("key").alias("top"))
    # First every n-gram's documents meet one that has it earliest.  Most groups are then of one
    # component and need no more; in the others, growing parts and at last all are tried.
    for tried in (1, 64, None):
        pairs = written(candidates(found, tops, alike, tried), "pairs")
        if pairs.isEmpty():
            continue
        new = written(linked(pairs, sets, alike), "links")
        links = new if links is None else links.union(new)
        if not new.isEmpty():
            joined = written(components(links), "components")
            tops = sets.select("key").join(joined, F.col("key") == F.col("id"), "left").select("key", F.coalesce("top", "key").alias("top"))
    # Most documents can have no partner; they stay where they are.
    lone = every.where("key is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    named = every.where("key is not null").join(tops, "key")
    names = named.groupBy("top").agg(F.min("doc_id").alias("name"))
    return lone.union(named.join(names, "top").select("doc_id", "n", "name"))


def candidates(found: DataFrame, tops: DataFrame, alike: Alike, tried: int | None) -> DataFrame:
    """Pairs (``query``, ``key``) of different components that share an early n-gram.

    With ``tried`` 1, the query is the document that has the n-gram earliest; with more,
    about so many of an n-gram's documents are queries, and with None all are.
    """
    here = found.join(tops, "key")
    groups = here.groupBy("token").agg(
        F.count(F.lit(1)).alias("members"),
        F.min("top").alias("low"),
        F.max("top").alias("high"),
        F.min_by(F.struct("key", "n", "place", "top"), F.struct("place", "key")).alias("first"),
    )
    groups = groups.where("low != high")
    if tried == 1:
        queries = groups.select("token", *[F.col(f"first.{c}").alias(f"q_{c}") for c in ("key", "n", "place", "top")])
        order = F.lit(True)
    else:
        queries = here.where("early").join(groups.select("token", "members"), "token")
        if tried:
            queries = queries.where(F.pmod(F.xxhash64("key"), F.col("members")) < tried)
        queries = queries.select("token", *[F.col(c).alias(f"q_{c}") for c in ("key", "n", "place", "top")])
        order = F.struct("q_n", "q_key") < F.struct("n", "key")
    # Neither set has more left from here on than they must have in common.
    least = alike.percent * (F.col("n") + F.col("q_n"))
    left = F.least(F.col("n") - F.col("place"), F.col("q_n") - F.col("q_place"))
    pairs = here.join(queries, "token").where(order & (F.col("top") != F.col("q_top")) & ((100 + alike.percent) * left >= least))
    return pairs.select(F.col("q_key").alias("query"), "key").distinct()
