"""Near-duplicate texts by consistent weighted sampling over TF-IDF word sequences.

A text is a weighted set of five-word sequences: how often each occurs, times the mean
inverse document frequency of its words.  Weighted samples of two texts agree with
probability equal to their weighted Jaccard similarity.  Texts whose samples agree in a
whole band meet in a bucket.  There each is first compared, word for word, with one centre,
which joins large groups at little cost; then texts of different classes are compared with
each other, so that every similar pair that meets ends up in one class.  Where too many
unlike texts meet, as pages of one template do, they are dealt out again by longer keys from
fresh samples, in so many more bands that similar texts meet as surely as before.  What only
one of these texts has can match nothing, so a text with too much of its own is left out,
and two texts are only compared if the rest of both could still be alike enough.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm import words
from riskgrid.llm.components import components
from riskgrid.llm.storage import KEY, distinct_texts, text_key, written

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 3
CROWD = 32  # texts outside a bucket's largest class, beyond which longer keys split it; more as keys cost more
SKETCHED = 512  # samples that a sketch keeps at most
WORD_BUCKETS = 1 << 16
OWN = ["id", "whole", "private", "sketch"]  # what a text brings to every comparison
_ODD = np.uint64(0x9E3779B97F4A7C15)
_UNIT = np.float32(2.0**-24)
_24 = np.uint64(2**24 - 1)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """ln(1 + texts / texts with the word) for each of WORD_BUCKETS hashed words, all copies counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_BUCKETS + 1, np.int64)
        for batch in batches:
            copies = batch.column(0).to_numpy()
            total[-1] += copies.sum()
            for first, block in words.blocks(words.texts(batch.column(1))):
                found = words.split(block)
                each = np.unique(found.text * WORD_BUCKETS + (found.hash % np.uint64(WORD_BUCKETS)).astype(np.int64))
                total += np.bincount(each % WORD_BUCKETS, copies[first + each // WORD_BUCKETS], WORD_BUCKETS + 1).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("copies", "text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(WORD_BUCKETS + 1)
    total[rows.bucket] = rows.n
    return np.log1p(total[-1] / np.maximum(total[:-1], 1)).astype(np.float32)


def sequences(block: list[bytes], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and weight of each five-word sequence; a shorter text is one sequence."""
    found = words.split(block)
    rare = idf[(found.hash % np.uint64(len(idf))).astype(np.int64)]
    parts = []
    for n in range(1, WORDS + 1):
        if n < WORDS and not (found.counts == n).any():
            continue
        hashes, at = words.ngrams(found, n)
        text = found.text[at]
        if n < WORDS:
            whole = found.counts[text] == n
            hashes, at, text = hashes[whole], at[whole], text[whole]
        parts.append((text, hashes, sum(rare[at + i] for i in range(n)) / np.float32(n)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def weighted_sets(block: list[bytes], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and weight of each different sequence of a text, in order."""
    text, hashes, weight = sequences(block, idf)
    order = np.lexsort((hashes, text))
    text, hashes, weight = text[order], hashes[order], weight[order]
    new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))))
    often = np.diff(np.append(new, len(text)))
    return text[new], hashes[new], weight[new] * often


def private_weights(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``id`` and ``private``: what those sequences of a text weigh that no other of ``texts`` has."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in words.blocks(words.texts(batch.column(2))):
                text, hashes, weight = weighted_sets(block, idf)
                at = pa.array(first + text)
                columns = [pa.array(hashes.view(np.int64)), batch.column(0).take(at), batch.column(1).take(at), pa.array(weight.astype(np.float64))]
                yield pa.RecordBatch.from_arrays(columns, ["sequence", *KEY, "weight"])

    spelled = texts.select(*KEY, "text").mapInArrow(spell, "sequence long, _k1 long, _k2 long, weight double")
    owners = spelled.groupBy("sequence").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*KEY, "weight")).alias("own"))
    alone = owners.where("n = 1").select(F.struct(*[f"own.{k}" for k in KEY]).alias("id"), "own.weight")
    return alone.groupBy("id").agg(F.sum("weight").alias("private"))


def sample(hashes: np.ndarray, log_weight: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One consistent sample a seed of each weighted set; the sets begin at ``starts``.

    Per sample and member: r and c follow Gamma(2, 1) and b is uniform, all drawn from the
    member's hash; the member with the least c / (y e^r) wins, where ln y = r (t - b) and
    t = floor(ln w / r + b).  A sample is a hash of the winner and its t.
    """
    out = np.empty((len(seeds), len(starts)), np.uint32)
    for k, seed in enumerate(seeds):
        one = words.mix(hashes ^ seed)
        two = words.mix(one + seed)
        draw = [((x >> np.uint64(s)) & _24).astype(np.float32) * _UNIT + _UNIT / 2 for x, s in ((one, 40), (one, 16), (two, 40), (two, 16))]
        b = ((one ^ two) & _24 ^ (two & np.uint64(0xFFFF)) << np.uint64(8)).astype(np.float32) * _UNIT
        r = -np.log(draw[0] * draw[1])
        t = np.floor(log_weight / r + b)
        value = np.log(-np.log(draw[2] * draw[3])) - r * (t - b + 1)
        bits = value.view(np.int32)
        rank = (bits ^ ((bits >> 31) | np.int32(-(2**31)))).view(np.uint32).astype(np.uint64)
        name = (one + t.astype(np.int64).astype(np.uint64) * _ODD) >> np.uint64(32)
        out[k] = np.minimum.reduceat(rank << np.uint64(32) | name, starts) & np.uint64(2**32 - 1)
    return out.T


def sketch(samples: np.ndarray) -> np.ndarray:
    """Four bits of each of a text's first SKETCHED samples, as one number for each bit of 64 samples."""
    some = samples[:, :SKETCHED].astype(np.uint64)
    some = np.pad(some, ((0, 0), (0, -some.shape[1] % 64))).reshape(len(some), -1, 1, 64)
    bits = some >> np.arange(4, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.bitwise_or.reduce(bits << np.arange(64, dtype=np.uint64), axis=3).reshape(len(some), -1)


def likely(a: str, b: str, samples: int, least: float) -> Column:
    """Whether two sketches agree as often as those of texts ``least`` alike do, save once in some hundred thousand pairs."""
    samples = min(samples, SKETCHED)
    differ = F.lit(0)
    for i in range(0, -(-samples // 64) * 4, 4):
        bits = [F.get(a, F.lit(j)).bitwiseXOR(F.get(b, F.lit(j))) for j in range(i, i + 4)]
        differ += F.bit_count(bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3]))
    chance = (1 - least) * 15 / 16
    return differ <= samples * chance + 5 * (samples * chance * (1 - chance)) ** 0.5


def possible(least: float) -> Column:
    """Whether two texts could be ``least`` alike if they had in common all that others have too."""
    shared = F.least(F.col("whole") - F.col("private"), F.col("_whole") - F.col("_private"))
    # A little less is enough, as sums of weights are rounded.
    return shared * (1 + least) >= (F.col("whole") + F.col("_whole")) * (least - 1e-4)


def buckets(texts: DataFrame, idf: np.ndarray, rows: int, bands: int) -> DataFrame:
    """``id``, ``rare``, ``whole``, ``sketch`` and ``bucket`` of every text that has words, once for each
    band of ``rows`` samples.

    ``whole`` is the weight of all its sequences and ``rare`` their mean weight: of a text and
    edited versions of it, the text itself has the least, because every edit brings sequences
    that no other has.
    """
    seeds = words.mix((np.arange(1, rows * bands + 1, dtype=np.uint64) + np.uint64((rows - ROWS) << 32)) * _ODD)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in words.blocks(words.texts(batch.column(2))):
                if not any(b.strip(words.SPACES) for b in block):
                    continue
                text, hashes, weight = weighted_sets(block, idf)
                starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
                whole = np.add.reduceat(weight, starts, dtype=np.float64)
                rare = whole / np.diff(np.append(starts, len(text)))
                samples = sample(hashes, np.log(weight).astype(np.float32), starts, seeds)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(samples), bands))
                for i in range(rows):
                    keys = words.mix(keys * _ODD + samples[:, i::rows] + np.uint64(1))
                at = pa.array(first + text[starts])
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (sketch(samples), keys)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(rare), pa.array(whole), *lists], names)

    names = [*KEY, "rare", "whole", "sketch", "keys"]
    kinds = ["long", "long", "double", "double", "array<long>", "array<long>"]
    signed = texts.select(*KEY, "text").mapInArrow(sign, ", ".join(map(" ".join, zip(names, kinds))))
    return written(signed, "signed").select(F.struct(*KEY).alias("id"), "rare", "whole", "sketch", F.explode("keys").alias("bucket"))


def similar(pairs: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The pairs (``a``, ``b``, ``text_a``, ``text_b``) whose weighted Jaccard similarity is ``least`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, bool)
            sizes = np.cumsum(pc.add(pc.binary_length(batch.column(2)), pc.binary_length(batch.column(3))).to_numpy(False), dtype=np.int64)
            # About a megabyte of pairs at a time.
            cuts = [0, *(np.flatnonzero(np.diff(sizes // words.BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for at, end in itertools.pairwise(cuts if batch.num_rows else []):
                some = batch.slice(at, end - at)
                both = [t.as_py().encode("utf-8", "surrogatepass") for pair in zip(some.column(2), some.column(3)) for t in pair]
                text, hashes, weight = sequences(both, idf)
                order = np.lexsort((hashes, text // 2))
                text, hashes, weight = text[order], hashes[order], weight[order]
                new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] // 2 != text[:-1] // 2)))
                member = np.cumsum(new) - 1
                left, right = (np.bincount(member, text % 2 == side) for side in (0, 1))
                pair, weight = text[new] // 2, weight[new]
                shared = np.bincount(pair, np.minimum(left, right) * weight)
                near[at : at + len(shared)] = shared >= least * np.bincount(pair, np.maximum(left, right) * weight)
            yield pa.RecordBatch.from_arrays(batch.filter(pa.array(near)).columns[:2], ["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def rivals(mixed: DataFrame, most: int) -> tuple[DataFrame, DataFrame, Column]:
    """Members of buckets with several classes, those they are compared with, and which of these pairs to take.

    ``mixed`` has a row for each text (``OWN``) and ``bucket``, with the text's class ``top``, the
    bucket's ``largest`` class and the number of texts in the ``rest``.  Where these are up to
    ``most``, all pairs of different classes are taken, but two texts that share several such
    buckets only in one of them.  A more crowded bucket tries about two texts as centres, which
    joins most of a loose group before the next keys.
    """
    calm = F.col("rest") <= most
    met = [F.sort_array(F.collect_list(F.when(calm, F.col("bucket")))).alias("calm"), F.collect_list(F.struct("bucket", "largest", "rest")).alias("met")]
    by_text = written(mixed.groupBy("id").agg(*[F.first(c).alias(c) for c in (*OWN[1:], "top")], *met), "mixed")
    mixed = by_text.select(*OWN, "top", "calm", F.inline("met"))
    tried = calm | (F.pmod(F.xxhash64("bucket", "id"), F.col("rest")) < 2)
    mixed = mixed.withColumn("centre", (F.col("top") != F.col("largest")) & tried)
    others = mixed.where("centre").select("bucket", *[F.col(c).alias(f"_{c}") for c in (*OWN, "top", "calm")])
    here = F.coalesce(F.get(F.array_intersect("calm", "_calm"), F.lit(0)), F.col("bucket")) == F.col("bucket")
    return mixed, others, (F.col("top") != F.col("_top")) & here & (~F.col("centre") | (F.col("id") < F.col("_id")))


def links(texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Similar pairs of different texts, enough of them to connect every group."""
    idf = inverse_frequencies(texts)
    by_key = texts.select(*KEY, "text")

    def near(members: DataFrame, others: DataFrame, fit: Column, samples: int) -> DataFrame:
        """The similar pairs of ``members`` and ``others`` that share a bucket and ``fit``."""
        pairs = members.join(others, "bucket").where(fit & possible(least) & likely("sketch", "_sketch", samples, least))
        pairs = pairs.select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b")).distinct()
        pairs = pairs.select("a", "b", "a.*").join(by_key.withColumnRenamed("text", "text_a"), KEY)
        pairs = pairs.select("a", "b", "text_a", "b.*").join(by_key.withColumnRenamed("text", "text_b"), KEY)
        return written(similar(pairs, idf, least), "near")

    rows, bands = ROWS, BANDS
    members = buckets(texts, idf, rows, bands).withColumn("private", F.lit(0.0))
    centres = members.groupBy("bucket").agg(F.min(F.struct("rare", *OWN)).alias("centre"), F.count(F.lit(1)).alias("n"))
    centres = centres.where("n > 1").select("bucket", *[F.col(f"centre.{c}").alias(f"_{c}") for c in OWN])
    found = near(members, centres, F.col("id") != F.col("_id"), rows * bands)
    while True:
        members = members.drop("private").join(components(found), "id", "left").withColumn("top", F.coalesce("top", "id"))
        several = members.groupBy("bucket").agg(F.min("top").alias("low"), F.max("top").alias("high")).where("low != high")
        members = written(members.join(several.select("bucket"), "bucket"), "several")
        private = private_weights(by_key.join(members.select("id.*").distinct(), KEY, "left_semi"), idf)
        members = members.join(private, "id", "left").fillna(0.0, ["private"]).where(F.col("private") <= (1 - least + 1e-4) * F.col("whole"))
        members = written(members, "members")
        parts = members.groupBy("bucket", "top").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket")
        parts = parts.agg(F.max(F.struct("n", "top")).alias("largest"), F.sum("n").alias("n"))
        parts = parts.select("bucket", F.col("largest.top").alias("largest"), (F.col("n") - F.col("largest.n")).alias("rest")).where("rest > 0")
        most = CROWD * bands // BANDS
        mixed, others, fit = rivals(members.join(parts, "bucket"), most)
        found = found.union(near(mixed, others, fit, rows * bands))
        crowded = written(mixed.where(F.col("rest") > most).select("id.*").distinct(), "crowded")
        if crowded.isEmpty():
            return found
        rows += ROWS
        bands = math.ceil(BANDS * math.log1p(-(SIMILARITY**ROWS)) / math.log1p(-(SIMILARITY**rows)))
        members = buckets(by_key.join(crowded, KEY, "left_semi"), idf, rows, bands).withColumn("private", F.lit(0.0))


def classes(docs: DataFrame, least: float = SIMILARITY, key: str = "doc_id") -> DataFrame:
    """Add ``class_id`` to every row of ``docs``: the smallest ``key`` among the texts that are
    linked to its own, directly or through others.

    Equal texts share a class, null and empty ones too (both count as empty).  A text
    without words is like no other.  A class where every key is null has a null id.
    A ``class_id`` that ``docs`` brings along gives way.
    """
    keyed = text_key(docs.drop("class_id"))
    texts = distinct_texts(keyed.select(*KEY, "text"))
    tops = components(links(texts, least)).select("id.*", F.col("top").alias("_top"))
    rows = keyed.drop("text").join(tops, KEY, "left").withColumn("_class", F.coalesce("_top", F.struct(*KEY))).drop("_top", *KEY)
    names = rows.groupBy("_class").agg(F.min(key).alias("class_id"))
    return rows.join(names, "_class").drop("_class")


def one_of_each(docs: DataFrame, least: float = SIMILARITY, key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all columns.

    Of equal texts the row with the smallest ``key`` stays.  A null text comes back empty.
    """
    keyed = text_key(docs)
    texts = distinct_texts(keyed.select(*KEY, "text"))
    others = components(links(texts, least)).where("id != top").select("id.*")
    rest = [c for c in docs.columns if c not in (key, "text")]
    rows = keyed.groupBy(*KEY).agg(F.min(F.struct(key, *rest)).alias("_row"))
    kept = texts.select(*KEY, "text").join(others, KEY, "left_anti").join(rows, KEY)
    return kept.select("_row.*", "text").select(docs.columns)
