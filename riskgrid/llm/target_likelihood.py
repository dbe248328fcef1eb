"""Quality rules: is a text more like a trusted target than like the raw corpus?

Two multinomials over hashed one- and two-word sequences are counted, one over all
texts and one over the trusted ones.  A text's score is its mean log-likelihood ratio
per sequence, so long and short texts compare; texts below ``lowest`` are dropped.
Base rules drop texts that are too short or mostly repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm import words

BUCKETS = 1 << 14
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"


def buckets(found: words.Words, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair of neighbours, and the index of its first word."""
    pairs, at = words.ngrams(found, 2)
    hashes = np.concatenate((found.hash, pairs))
    return (hashes % np.uint64(count)).astype(np.int64), np.concatenate((np.arange(len(found.hash)), at))


def sequence_counts(docs: DataFrame, trusted: str, count: int = BUCKETS) -> np.ndarray:
    """Sequences per bucket over all texts (row 0) and over those where ``trusted`` is true
    (row 1).  Each task adds up its own texts first; the result has ``count`` columns."""

    def count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, count), np.int64)
        for batch in batches:
            good = np.array([bool(x) for x in batch.column(1).to_pylist()])
            for first, block in words.blocks(words.texts(batch.column(0))):
                found = words.split(block, fold_case=False)
                bucket, at = buckets(found, count)
                total[0] += np.bincount(bucket, minlength=count)
                total[1] += np.bincount(bucket[good[first + found.text[at]]], minlength=count)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["bucket", "raw", "target"])

    rows = (
        docs.select("text", trusted)
        .mapInArrow(count_block, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    total = np.zeros((2, count), np.int64)
    total[0, rows.bucket], total[1, rows.bucket] = rows.raw, rows.target
    return total


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """ln(target probability / raw probability) of each bucket, one added to every count."""
    raw, target = counts + 1.0
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def repeated_words(found: words.Words, length: int = 3) -> np.ndarray:
    """Per text, the words inside a sequence of ``length`` words that the text has twice or more."""
    hashes, at = words.ngrams(found, length)
    key = words.mix(hashes + found.text[at].astype(np.uint64))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(found.hash), bool)
    for i in range(length):
        covered[at[again] + i] = True
    return words.text_sums(found, covered)


def measure(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``docs`` without its text, plus each whole text's base measures and its score."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [MEASURES])
    ratio = ratio.astype(np.float64)

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(batch.num_columns - 1).to_pylist()]
            parts = []
            for first, block in words.blocks(texts):
                found = words.split(block, fold_case=False)
                bucket, at = buckets(found, len(ratio))
                per_word = np.bincount(at, ratio[bucket], minlength=len(found.hash))
                sequences = np.maximum(2 * found.counts - 1, 1)
                lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in texts[first : first + len(block)]]
                own = texts[first : first + len(block)]
                parts.append(
                    (
                        found.counts,
                        [len(t) - sum(map(t.count, SPACES)) for t in own],
                        [sum(map(t.count, SYMBOLS)) for t in own],
                        [len(x) - len(set(x)) for x in lines],
                        repeated_words(found),
                        words.text_sums(found, per_word) / sequences,
                    )
                )
            if parts:
                columns = [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    names = [f.name for f in kept] + [x.split()[0] for x in MEASURES.split(", ")]
    return docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(measure_batches, schema)


def judge(docs: DataFrame, trusted: DataFrame, lowest: float = -0.18, key: str = "doc_id") -> DataFrame:
    """Judge every text of ``docs``; ``trusted`` lists the keys of the target texts.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``ratio`` (the score), ``base_failed`` and ``kept``.  The default ``lowest`` is where a
    text's sequences are on average 1.2 times likelier in the corpus than in the target.

    A null or empty text has no words and fails the base rules.  Without trusted texts every
    bucket's target count is equal, so pass some.  Repeated rows are judged each.
    """
    marks = trusted.select(F.col(key).alias("_key")).dropDuplicates().withColumn("_trusted", F.lit(True))
    texts = docs.select(key, "text")
    # A merge join at every size: the list of trusted texts may outgrow a broadcast.
    marked = texts.join(marks.hint("merge"), F.col(key) == F.col("_key"), "left")
    counts = sequence_counts(marked, "_trusted")
    measured = measure(texts, log_ratio(counts))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= lowest))
