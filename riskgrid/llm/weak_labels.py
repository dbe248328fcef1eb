"""A quality classifier trained without hand-made labels.

Simple labellers vote on each text: good, bad or no opinion.  Expectation-maximisation
over the vote patterns of the whole corpus estimates how often each labeller is right, and
with it how likely each text is good.  These probabilities train a linear scorer over
hashed words and word shapes, which then judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm import words
from riskgrid.llm.storage import KEY, text_key

#: Each labeller reads one measure: up to the first bound it votes good, from the second on bad.
LABELLERS = {
    "symbols_per_word": (0.05, 0.3),
    "marks_per_word": (0.3, 1.0),
    "upper_share": (0.15, 0.5),
    "repeated_neighbours": (0.02, 0.1),
    "bars_per_word": (0.02, 0.1),
    "share_of_one_word": (0.15, 0.3),
}
HASHED = 1 << 14
SHAPES = 48
_UPPER, _LETTER, _SYMBOL, _MARK = (np.isin(np.arange(256), list(x)) for x in (range(65, 91), [*range(65, 91), *range(97, 123)], b"#*$%&<>", b"#*$%&<>!?"))


def votes(found: words.Words) -> np.ndarray:
    """A row of votes per text: 1 good, 0 bad, 2 no opinion.  A text without words gets no votes."""
    count = np.maximum(found.counts, 1)

    def letters(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(kind[found.data])))
        return words.text_sums(found, sums[found.end] - sums[found.start])

    text = found.text
    same = np.zeros(len(found.hash), bool)
    same[1:] = (found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1])
    key = np.sort(text.astype(np.uint64) << np.uint64(40) | found.hash >> np.uint64(24))
    new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    most = np.zeros(len(count), np.int64)
    np.maximum.at(most, (key[new] >> np.uint64(40)).astype(np.int64), np.diff(np.append(new, len(key))))
    measures = [
        letters(_SYMBOL) / count,
        letters(_MARK) / count,
        letters(_UPPER) / np.maximum(letters(_LETTER), 1),
        words.text_sums(found, same) / count,
        letters(np.arange(256) == ord("|")) / count,
        np.where(count < 20, 0.2, most / count),
    ]
    out = np.stack([np.where(m <= low, 1, np.where(m >= high, 0, 2)) for m, (low, high) in zip(measures, LABELLERS.values(), strict=True)], 1)
    out[found.counts == 0] = 2
    return out


def features(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every word, one for the word and one for its shape, and their texts."""
    text = found.text
    last = found.data[found.end - 1]
    ending = np.select([_LETTER[last] | (last > 127), np.isin(last, list(b".,;:")), np.isin(last, list(b"!?")), _SYMBOL[last], last == ord("|")], range(5), 5)
    again = np.zeros(len(text), np.int64)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1])
    second = found.data[np.minimum(found.start + 1, found.end - 1)]
    shape = ((ending * 2 + again) * 2 + _UPPER[found.data[found.start]]) * 2 + _UPPER[second]
    hashed = (found.hash % np.uint64(HASHED)).astype(np.int64)
    return np.stack((hashed, HASHED + shape), 1).ravel(), np.repeat(text, 2)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text with each vote pattern is good.  Labellers are taken to err
    independently.  Each knows one kind of bad text, so at the start it catches three bad texts in
    ten and faults one good text in a thousand; nine texts in ten are good."""
    given = np.array([[[0.3, 0.7], [0.001, 0.999]]] * patterns.shape[1])  # labeller, truth, vote
    good = 0.9
    for _ in range(rounds):
        log = np.log([1 - good, good])[None, :].repeat(len(patterns), 0)
        for j in range(patterns.shape[1]):
            cast = patterns[:, j] < 2
            log[cast] += np.log(given[j][:, patterns[cast, j]]).T
        chance = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))
        weight = np.stack((1 - chance, chance)) * counts
        good = np.clip(weight[1].sum() / max(counts.sum(), 1), 1e-6, 1 - 1e-6)
        for j in range(patterns.shape[1]):
            for vote in (0, 1):
                given[j][:, vote] = weight[:, patterns[:, j] == vote].sum(1) + 0.1
            given[j] /= given[j].sum(1, keepdims=True)
    return chance


def fit(rows: list[tuple[np.ndarray, float, float]], rounds: int = 150) -> np.ndarray:
    """Weights of a logistic scorer over mean feature counts, the last one for all texts alike.
    Each row has a text's features, its chance to be good and how many texts it stands for."""
    size = HASHED + SHAPES
    rows = [r for r in rows if len(r[0])]
    weights = np.zeros(size + 1)
    if not rows:
        return weights
    number = np.concatenate([r[0] for r in rows])
    counts = np.array([len(r[0]) for r in rows])
    starts, chance = np.concatenate(([0], np.cumsum(counts)[:-1])), np.array([r[1] for r in rows])
    part = np.array([r[2] for r in rows]) / sum(r[2] for r in rows)
    share = np.repeat(2 / counts, counts)
    squares = np.full(size + 1, 1e-8)
    for _ in range(rounds):
        score = np.add.reduceat(weights[number] * share, starts) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - chance) * part
        slope = np.append(np.bincount(number, np.repeat(error, counts) * share, size), error.sum()) + 1e-6 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def classify(docs: DataFrame, sample: int = 4000, lowest: float = 0.5) -> DataFrame:
    """Add ``label_chance`` (from the votes alone), ``good_chance`` (the scorer's) and ``kept``.

    The votes of all texts are counted; the scorer is fitted on at most about ``sample`` different
    texts, taken by a hash of the text.  A text with n copies is n times as likely to be taken;
    one that is sure to be taken counts by its copies instead.  Texts below ``lowest`` are not
    kept.  Null and empty texts show nothing bad: they get the scorer's chance for a text
    without features.  Equal texts get equal results.  Columns of these names that ``docs`` brings along give way.
    """
    docs = docs.drop("label_chance", "good_chance", "kept")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in words.blocks(words.texts(batch.column(0))):
                rows = votes(words.split(block, fold_case=False)) @ powers
                kinds, counts = np.unique(rows, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts)], ["pattern", "n"])

    powers = 3 ** np.arange(len(LABELLERS))
    patterns = docs.select("text").mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    chances = np.full(3 ** len(LABELLERS), 0.5)
    chances[patterns.pattern] = estimate(patterns.pattern.to_numpy()[:, None] // powers % 3, patterns.n.to_numpy())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in words.blocks(words.texts(batch.column(0))):
                found = words.split(block, fold_case=False)
                number, _ = features(found)
                parts = [x.astype(np.int32).tobytes() for x in np.split(number, 2 * found.first[1:-1])]
                stands_for = batch.column(1).slice(first, len(block))
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), pa.array(chances[votes(found) @ powers]), stands_for], ["numbers", "chance", "stands_for"])

    share = min(1.0, sample / max(int(patterns.n.sum()), 1))
    keyed = text_key(docs.select("text"))
    expected = F.count(F.lit(1)) * F.lit(share)  # how many copies a sample of rows would have
    place = F.pmod(F.xxhash64(F.lit(5), "_k1", "_k2"), F.lit(1 << 40)) / (1 << 40)
    taken = keyed.groupBy(*KEY).agg(expected.alias("expected")).where(place < F.col("expected"))
    taken = taken.select(*KEY, F.greatest("expected", F.lit(1.0)).alias("stands_for"))
    chosen = keyed.join(F.broadcast(taken), KEY).groupBy(*KEY).agg(F.first("text").alias("text"), F.first("stands_for").alias("stands_for"))
    rows = chosen.select("text", "stands_for").mapInArrow(describe, "numbers binary, chance double, stands_for double").collect()
    weights = fit([(np.frombuffer(r.numbers, np.int32), r.chance, r.stands_for) for r in sorted(rows)])
    kept = [f for f in docs.schema.fields]
    names = [f.name for f in kept] + ["label_chance", "good_chance"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in words.blocks(words.texts(batch.column(at))):
                found = words.split(block, fold_case=False)
                number, text = features(found)
                total = np.bincount(text, weights[number], len(block)) / np.maximum(found.counts, 1) + weights[-1]
                good = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
                own = batch.slice(first, len(block)).columns
                yield pa.RecordBatch.from_arrays([*own, pa.array(chances[votes(found) @ powers]), pa.array(good)], names)

    at = docs.columns.index("text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["label_chance double", "good_chance double"]
    return docs.mapInArrow(score, ", ".join(fields)).withColumn("kept", F.col("good_chance") >= lowest)
