"""Remove long strings that occur more than once anywhere in a corpus, byte by byte.

A window of ``length`` bytes is repeated if the same bytes also start anywhere else.  To
bring equal windows together, each window picks an anchor: the ``core``-byte string inside
it with the smallest hash, so equal windows pick equal anchors.  The windows of a text that
share an anchor form a segment.  Anchors that occur once are settled, and so are segments
that occur twice in full.  The segments left under a common anchor go to one shard, which
sorts their suffixes and reads repeated windows off the common prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm import words
from riskgrid.llm.storage import KEY, distinct_texts, text_key, written
from riskgrid.llm.suffixes import common_prefixes, suffix_array
from riskgrid.llm.words import mix

LENGTH = 400
CORE = 280
SHARD_LETTERS = 1_000_000
CROWDED = 4000
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def hashes(raw: bytes, size: int) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` bytes, built up by doubling."""
    padded = np.frombuffer(raw + bytes(8), np.uint8)
    h = np.ndarray(len(raw) - 7, dtype="<u8", buffer=padded, strides=(1,))
    done = 8
    while done < size:
        step = min(done, size - done)
        h = h[:-step] * _A + h[step:] * _B
        h ^= h >> _HALF
        done += step
    return h


def segments(raw: bytes, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Per segment: its anchor's hash, a hash of all its bytes, the first and the last start of
    its windows, and where its anchor starts."""
    h = hashes(raw, core)
    span, count = length - core + 1, len(raw) - length + 1
    ranked = ((h * _A) >> _HALF << _HALF) | np.arange(len(h), dtype=np.uint64)
    ranked = np.concatenate((ranked, np.full(-len(h) % span, 2**64 - 1, np.uint64))).reshape(-1, span)
    # The smallest of any ``span`` neighbours: the rest of one row and the start of the next.
    rest = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    least = np.minimum(rest, np.minimum.accumulate(ranked, axis=1).ravel()[span - 1 : span - 1 + count])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.concatenate((first[1:], [count])) - 1
    anchor = (least[first] & np.uint64(2**32 - 1)).astype(np.int64)
    whole = mix(h[first] * _A + h[last + length - core] * _B + (last - first).astype(np.uint64))
    return h[anchor].view(np.int64), whole.view(np.int64), first, last, anchor


def all_segments(texts: DataFrame, length: int, core: int) -> DataFrame:
    names = ["anchor", "whole", "first", "last", "at", *KEY]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            found, rows = [], []
            for i, text in enumerate(words.texts(batch.column(2))):
                raw = text.encode("utf-8", "surrogatepass")
                if len(raw) >= length:
                    found.append(segments(raw, length, core))
                    rows.append(np.full(len(found[-1][0]), i))
            if found:
                row = np.concatenate(rows)
                columns = [np.concatenate(x) for x in zip(*found, strict=True)] + [k[row] for k in keys]
                whole = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
                yield from (whole.slice(i, 100_000) for i in range(0, whole.num_rows, 100_000))

    return texts.select(*KEY, "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def flanks(contested: DataFrame, texts: DataFrame, length: int, core: int) -> DataFrame:
    """Contested segments with the bytes left and right of their anchor."""
    raw = F.encode("text", "UTF-8")
    at, first, last = (F.col(c).cast("int") for c in ("at", "first", "last"))
    return contested.join(texts.select(*KEY, "text"), KEY).select(
        "anchor", *KEY, "first", "last", "at", "crowd",
        F.substring(raw, first + 1, at - first).alias("left"),
        F.substring(raw, at + core + 1, last + length - at - core).alias("right"),
    )


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.concatenate(([0], breaks + 1))], starts[np.concatenate((breaks, [len(starts) - 1]))]


def repeated_in_shard(left: list[bytes], right: list[bytes], group: list[int], window: int) -> list[np.ndarray]:
    """For each segment, the starts of its windows that another window of the shard equals.

    The anchor's equal bytes count as one letter, which names its group."""
    numbers = {g: i + 258 for i, g in enumerate(dict.fromkeys(group))}
    letters: list[int] = []
    owner, offset = [], []
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        starts = len(a) + 1 + len(b) - window + 1
        owner += [i] * starts + [-1] * (window - 1 + 1)
        offset += range(len(a) + len(b) + 2)
        letters += [x + 2 for x in a]
        letters.append(numbers[group[i]])
        letters += [x + 2 for x in b]
        letters.append(1)
    order = suffix_array(letters, 258 + len(numbers))
    shared = np.array(common_prefixes(letters, order))[order]
    kind = np.cumsum(shared < window)
    owners = np.array(owner)[order]
    kind, at, own = kind[owners >= 0], np.array(offset)[order][owners >= 0], owners[owners >= 0]
    again = np.bincount(kind)[kind] > 1
    at, own = at[again], own[again]
    sort = np.lexsort((at, own))
    return np.split(at[sort], np.searchsorted(own[sort], np.arange(1, len(left))))


def settle(contested: DataFrame, window: int) -> DataFrame:
    """Repeated windows among segments that share an anchor, as spans of starts."""
    names = [*KEY, "first", "last"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, group = 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != group and size >= SHARD_LETTERS:
                    yield answer(rows)
                    rows, size = [], 0
                group = row[0]
                rows.append(row)
                size += len(row[4]) + len(row[5]) + 2
        if rows:
            yield answer(rows)

    def answer(rows: list[tuple]) -> pa.RecordBatch:
        group, k1, k2, first, left, right = zip(*rows, strict=True)
        out = []
        for i, starts in enumerate(repeated_in_shard(left, right, group, window)):
            if len(starts):
                out += [(k1[i], k2[i], first[i] + a, first[i] + b) for a, b in zip(*map(np.ndarray.tolist, runs(starts)), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else [[]] * 4)], names)

    parts = int(contested.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = contested.select("anchor", *KEY, "first", "left", "right").repartition(parts, "anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(shards, ", ".join(f"{n} long" for n in names))


def settle_crowds(crowded: DataFrame, window: int) -> DataFrame:
    """The same for anchors with too many different segments for one shard: every window
    becomes a row with a hash of its bytes, and rows are counted."""
    each = F.explode(F.sequence(F.lit(0), (F.col("last") - F.col("first")).cast("int")))
    rows = crowded.select("*", each.alias("skip"))
    before = F.length("left") - F.col("skip")
    bytes_ = F.concat(F.expr("substring(left, skip + 1)"), F.substring("right", F.lit(1), F.lit(window - 1) - before))
    rows = rows.select(*KEY, (F.col("first") + F.col("skip")).alias("first"), "anchor", before.alias("before"), F.xxhash64(bytes_).alias("hash"))
    same = ["anchor", "before", "hash"]
    again = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(again, same).select(*KEY, "first", F.col("first").alias("last"))


def repeated_starts(texts: DataFrame, length: int, core: int) -> DataFrame:
    """Spans of window starts that are repeated, by text."""
    pieces = all_segments(texts, length, core)
    common = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pieces = written(pieces.join(common.hint("merge"), "anchor"), "segments")
    place = F.struct("first", "last", "at", *KEY)
    kinds = written(pieces.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "kinds")
    doubled = pieces.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(*KEY, "first", "last")
    crowds = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    contested = written(
        flanks(kinds.join(crowds, "anchor").select("anchor", "crowd", "one.*"), texts, length, core), "contested"
    )
    window = length - core + 1
    small, large = contested.where(F.col("crowd") <= CROWDED), contested.where(F.col("crowd") > CROWDED)
    return doubled.unionByName(settle(small, window)).unionByName(settle_crowds(large, window))


def without_repeats(docs: DataFrame, length: int = LENGTH, core: int = CORE, with_text: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` to every row of ``docs``.

    Every byte that a repeated window covers is removed; windows are judged on the whole
    input, so all copies go.  A null text counts as empty; texts shorter than ``length``
    bytes stay whole.  ``with_text`` also replaces ``text`` by the bytes kept, less any
    characters that a cut has split.  ``core`` must be at least two thirds of ``length``.
    Columns of the new names that ``docs`` brings along give way.
    """
    if 3 * core < 2 * length:
        raise ValueError("core must be at least two thirds of length")
    keyed = text_key(docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256"))
    texts = distinct_texts(keyed.select(*KEY, "text"))
    spans = (
        repeated_starts(texts, length, core)
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    names = [*KEY, *(f.split()[0] for f in fields.split(", "))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copies, found in zip(*(words.texts(batch.column(i)) for i in (2, 3, 4)), strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                if copies > 1 and len(raw) >= length:
                    found = [{"first": 0, "last": len(raw) - length}]
                kept, end, removed, cuts = [], 0, 0, 0
                for span in sorted(found or [], key=lambda s: s["first"]):
                    if span["first"] > end or not cuts:
                        kept.append(raw[end : span["first"]])
                        cuts += 1
                        removed += span["last"] + length - span["first"]
                        end = span["last"] + length
                    elif span["last"] + length > end:
                        removed += span["last"] + length - end
                        end = span["last"] + length
                rest = b"".join([*kept, raw[end:]])
                rows.append((len(raw), removed, cuts, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore") if with_text else None))
            if rows:
                kinds = [pa.int64()] * 3 + [pa.string()] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names)

    results = (
        texts.join(spans, KEY, "left")
        .select(*KEY, "text", "copies", "spans")
        .mapInArrow(cut, f"_k1 long, _k2 long, {fields}")
    )
    if with_text:
        return keyed.drop("text").join(results.withColumnRenamed("kept", "text"), KEY).drop(*KEY)
    return keyed.join(results.drop("kept"), KEY).drop(*KEY)
