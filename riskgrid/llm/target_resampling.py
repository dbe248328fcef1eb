"""Importance resampling: draw the documents that look most like a target set.

Word sequences are hashed into buckets and counted over the corpus and the target.  A
bucket's gain is how much likelier the target is there; a document's weight is the sum of
its gains.  Adding Gumbel noise to the weights and keeping the highest scores draws
without replacement in proportion to the weights.

The scores are ranked by parallel sorting by regular sampling: every partition is sorted
on its own, keys at regular distances in these runs give the splitters, each segment
between two splitters is exchanged and merged in one place, and the sizes of the segments
before it turn places within a segment into exact ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.llm import words
from riskgrid.llm.storage import written

RESULTS = ("n_features", "weight", "score", "rank")
_LOW_BITS = (1 << 33) - 1

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Longer sequences are finished one by one.
_TOGETHER = 32


def _crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32 (the reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


@dataclass(frozen=True)
class Recipe:
    """Sequences of 1 to ``longest`` words in ``buckets`` buckets; of the documents with at
    least ``least_words`` words, ``percent`` of 100 are drawn."""

    longest: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: str = "2024"


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of every byte range of ``data``."""
    crc = np.full(len(start), 0xFFFFFFFF, dtype=np.uint32)
    size = end - start
    active = np.arange(len(start))
    for at in range(_TOGETHER):
        active = active[size[active] > at]
        if not len(active):
            break
        crc[active] = _CRC[(crc[active] ^ data[start[active] + at]) & 0xFF] ^ (crc[active] >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size > _TOGETHER):
        crc[i] = zlib.crc32(data[start[i] + _TOGETHER : end[i]].tobytes(), int(crc[i]))
    return crc


def features(block: list[bytes], recipe: Recipe) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every word sequence of a block, and each text's number of words.

    Words are runs of digits, letters a to z and characters beyond ASCII, in lower case.
    """
    raw = _LOWER[np.frombuffer(b"\n".join([b"", *block, b""]), dtype=np.uint8)]
    inside = _IN_WORD[raw]
    # One space stays behind every word, so a sequence is one range of bytes.
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    data = np.where(inside, raw, np.uint8(32))[keep]
    in_word = inside[keep]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], in_word, [False]))))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(b) + 1 for b in block]) if block else np.zeros(0, np.int64)
    text = np.searchsorted(ends, np.flatnonzero(keep)[start], side="left")
    found, owner = [], []
    for n in range(1, recipe.longest + 1):
        whole = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :])
        found.append(crc32(data, start[whole], end[whole + n - 1]) % np.uint32(recipe.buckets))
        owner.append(text[whole])
    return np.concatenate(found).astype(np.int64), np.concatenate(owner), np.bincount(text, minlength=len(block))


def bucket_counts(texts: DataFrame, recipe: Recipe) -> np.ndarray:
    """How many word sequences of all whole texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(recipe.buckets, np.int64)
        for batch in batches:
            for _, block in words.blocks(words.texts(batch.column(0))):
                total += np.bincount(features(block, recipe)[0], minlength=recipe.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(recipe.buckets, np.int64)
    for row in counted.collect():  # at most one row a bucket
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target."""
    size = len(corpus)
    every, wanted = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array(
        [math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())],
        dtype=np.int64,
    )


def weigh(docs: DataFrame, gain: np.ndarray, recipe: Recipe) -> DataFrame:
    """``docs`` without its text, plus ``n_words``, ``n_features`` and ``weight``."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in kept] + ["n_words", "n_features", "weight"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in words.blocks(words.texts(batch.column(batch.num_columns - 1))):
                bucket, text, n_words = features(block, recipe)
                total = np.zeros(len(block), np.int64)
                np.add.at(total, text, gain[bucket])
                counts = np.bincount(text, minlength=len(block))
                columns = [pa.array(x.astype(np.int64)) for x in (n_words, counts, total)]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(block)).columns[:-1], *columns], names)

    select = [f"`{f.name}`" for f in kept]
    return docs.select(*select, "text").mapInArrow(add, f"{schema}, n_words long, n_features long, weight long")


def segments(rows: DataFrame, splitters: np.ndarray, keys: list[str]) -> DataFrame:
    """Add ``_segment``, the number of ``splitters`` (rows of keys, ascending) at or before the row's keys."""
    names = rows.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [batch.column(names.index(k)).to_numpy(zero_copy_only=False) for k in keys]
            low, high = np.zeros(batch.num_rows, np.int64), np.full(batch.num_rows, len(splitters))
            while (low < high).any():
                open_, middle = low < high, np.minimum((low + high) // 2, len(splitters) - 1)
                reached, equal = np.zeros(batch.num_rows, bool), np.ones(batch.num_rows, bool)
                for i, column in enumerate(own):
                    reached |= equal & (column > splitters[middle, i])
                    equal &= column == splitters[middle, i]
                reached |= equal
                low = np.where(open_ & reached, middle + 1, low)
                high = np.where(open_ & ~reached, middle, high)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], [*names, "_segment"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(place, f"{schema}, _segment long")


def ranked(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, ... by ascending ``keys`` (longs without nulls); null beyond ``most``.

    Rows equal in all keys are told apart by their place in the saved runs.  Only segments
    that hold a rank up to ``most`` are exchanged.
    """
    spark, columns = rows.sparkSession, rows.columns
    runs = written(rows.sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "runs")
    order = [*keys, "_at"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = runs.count()
    # About as many samples from all runs together as there are pairs of segments.
    step = max(1, count // parts**2)
    place = F.col("_at").bitwiseAND(F.lit(_LOW_BITS))
    sampled = runs.where(place % step == step // 2).select(*order).toPandas()  # some parts * parts keys
    sampled = sampled.sort_values(order).to_numpy(np.int64)
    splitters = sampled[[len(sampled) * i // parts for i in range(1, parts)]] if len(sampled) else np.zeros((0, len(order)))
    split = written(segments(runs, splitters, order), "segments") if len(splitters) else runs.withColumn("_segment", F.lit(0))
    sizes = {r["_segment"]: r["count"] for r in split.groupBy("_segment").count().collect()}  # one row a segment
    before, total = [], 0
    for segment in range(len(splitters) + 1):
        before.append(total)
        total += sizes.get(segment, 0)
    offset = F.get(F.lit(before), F.col("_segment").cast("int"))
    own = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    drawn = split.where(offset < most).withColumn("rank", own + offset)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")).cast("long"))
    rest = split.where(offset >= most).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*columns, "rank").union(rest.select(*columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, recipe: Recipe = Recipe(), key: str = "doc_id") -> DataFrame:
    """``docs`` without its text, with ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the drawn documents by falling score, ties by the smaller key, and is
    null for all others.  ``key`` is a whole number; a null one counts as empty for the draw
    and comes last in ties.  A null text has no words; a document without words weighs 0.
    Repeated rows are drawn each.  Without target texts, rare buckets weigh most.  Columns
    of ``docs`` named like a result give way.
    """
    docs = docs.drop(*(c for c in (*RESULTS, "n_words") if c in docs.columns))
    gain = gains(bucket_counts(docs, recipe), bucket_counts(target, recipe))
    digest = F.sha2(F.concat(F.lit(recipe.seed + ":"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = weigh(docs, gain, recipe)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("long"))
    scored = written(scored, "scores")
    able = scored.where(F.col("n_words") >= recipe.least_words)
    most = recipe.percent * able.count() // 100
    last = F.lit((1 << 63) - 1)
    keyed = able.withColumns({"_down": -F.col("score"), "_key": F.coalesce(F.col(key).cast("long"), last)})
    drawn = ranked(keyed, ["_down", "_key"], most).drop("_down", "_key", "n_words")
    rest = scored.where(F.col("n_words") < recipe.least_words).drop("n_words").withColumn("rank", F.lit(None).cast("long"))
    return drawn.union(rest)
