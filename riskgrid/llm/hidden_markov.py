"""A hidden Markov language model over word classes, trained and scored in Spark.

A word's class is a hash of its last three bytes, so words of one language or form tend to
share classes.  States emit classes, and a class emits its words by their smoothed corpus
counts.  Baum-Welch sums expected counts over all training texts; the forward recursion,
scaled at every step, gives the exact probability of a whole text.

Texts are kept in blocks: each lists its different words once and spells its texts as
numbers into that list, so corpus counts reach a block once per word, not once per token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm import words
from riskgrid.llm.storage import written

STATES = 8
CLASSES = 4096  # class CLASSES is the end of a text
ROUNDS = 6
PIECE = 128
BLOCK = 12 << 20


def held_out(key: object) -> bool:
    """One text in five is never trained on, by a checksum of its key."""
    return zlib.crc32(str(key).encode()) % 5 == 1


def word_classes(found: words.Words) -> np.ndarray:
    """The class of every word, from its last three bytes."""
    size = found.end - found.start
    last = [np.where(size > i, found.data[found.end - 1 - i], 0).astype(np.uint64) for i in range(3)]
    mixed = words.mix((last[2] << np.uint64(16) | last[1] << np.uint64(8) | last[0]) + np.uint64(1))
    return (mixed % np.uint64(CLASSES)).astype(np.int32)


def spell(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word of a block, and each text's number of words.

    A megabyte at a time is split, so that only these three arrays are ever as long as the block.
    """
    parts = [split_part(block[first : first + count]) for first, count in parts_of(block)]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def parts_of(block: list[bytes], most: int = words.BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """First text and number of texts of each part of a block; a part ends once it holds ``most`` bytes."""
    part = np.cumsum([0] + [len(b) for b in block])[:-1] // most
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    yield from zip(starts.tolist(), np.diff(np.append(starts, len(block))).tolist())


def split_part(part: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = words.split(part)
    return found.hash, word_classes(found), found.counts


def encode(docs: DataFrame, key: str) -> DataFrame:
    """Blocks of texts: keys, word counts, tokens as numbers of the block's different words, and
    per word its hash, its class and how often training texts have it."""

    def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, block in words.blocks(words.texts(batch.column(1)), BLOCK):
                every, kinds, counts = spell(block)
                hashes, one, tokens = np.unique(every, return_index=True, return_inverse=True)
                own = keys[first : first + len(block)]
                train = np.repeat([not held_out(k) for k in own], counts)
                trained = np.bincount(tokens[train], minlength=len(hashes))
                row = {
                    "block": [number], "keys": [own], "counts": [counts.astype(np.int32).tobytes()],
                    "tokens": [tokens.astype(np.int32).tobytes()], "hashes": [hashes.view(np.int64)],
                    "classes": [kinds[one]], "trained": [trained],
                }
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types, strict=True)], list(row))
                number += 1

    kind = docs.schema[key].dataType.simpleString()
    probe = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    types = [pa.int64(), pa.list_(probe), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
    schema = f"block long, keys array<{kind}>, counts binary, tokens binary, hashes array<long>, classes array<int>, trained array<long>"
    return written(docs.select(key, "text").mapInArrow(block_rows, schema), "blocks")


def sequences(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all the block's tokens, each text closed by its end, and where texts start."""
    counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(counts + 1)))
    out = np.full(starts[-1], CLASSES)
    inside = np.ones(len(out), bool)
    inside[starts[1:] - 1] = False
    out[inside] = np.asarray(row["classes"], np.int64)[np.frombuffer(row["tokens"], np.int32)]
    return out, starts


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: (c[i].values.to_numpy(False) if name != "keys" and pa.types.is_list(c.type) and c[i].is_valid else c[i].as_py()) for name, c in zip(batch.schema.names, batch.columns, strict=True)}


def expected_counts(tokens: np.ndarray, opening: np.ndarray, begin: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple:
    """Expected starts, transitions and emissions of equally long pieces (rows of ``tokens``; class
    CLASSES + 1 pads).  Pieces that open a text start from ``begin``, the others from any state."""
    count, steps = tokens.shape
    states = len(begin)
    table = np.vstack((emit.T, np.ones((1, states), np.float32)))
    seen = table[tokens.T]
    ahead = np.empty((steps, count, states), np.float32)
    now = np.where(opening[:, None], begin, np.float32(1 / states)) * seen[0]
    for t in range(steps):
        if t:
            now = (ahead[t - 1] @ move) * seen[t]
        ahead[t] = now / now.sum(1, keepdims=True)
    back = np.ones((count, states), np.float32)
    moves = np.zeros((states, states))
    real = (tokens <= CLASSES).T
    for t in range(steps - 1, -1, -1):
        chance = ahead[t] * back
        chance /= chance.sum(1, keepdims=True)
        later = seen[t] * back
        ahead[t] = chance * real[t][:, None]
        if t:
            # ahead[t - 1] still holds the forward values of the step before.
            later /= ((ahead[t - 1] @ move) * later).sum(1, keepdims=True)
            moves += (ahead[t - 1] * real[t][:, None]).T @ later
            back = later @ move.T
            back /= back.sum(1, keepdims=True)
    flat = tokens.T.ravel()
    emitted = np.stack([np.bincount(flat, ahead[:, :, s].ravel(), CLASSES + 2)[:-1] for s in range(states)])
    return ahead[0][opening].sum(0), moves * move, emitted


def train(blocks: DataFrame, states: int = STATES, rounds: int = ROUNDS, seed: int = 3) -> tuple:
    """Baum-Welch over every training text; only the summed counts, one a parameter, reach the driver."""
    random = np.random.default_rng(seed)
    begin = np.full(states, 1 / states)
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    emit = random.uniform(0.2, 1.0, (states, CLASSES + 1))
    emit /= emit.sum(1, keepdims=True)
    for _ in range(rounds):
        model = [x.astype(np.float32) for x in (begin, move, emit)]

        def expect(batches: Iterator[pa.RecordBatch], model: list = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states * (1 + states + CLASSES + 1))
            for row in rows_of(batches):
                tokens, starts = sequences(row)
                pieces, opening = [], []
                for i, key in enumerate(row["keys"]):
                    if not held_out(key):
                        cuts = np.arange(starts[i], starts[i + 1], PIECE)
                        pieces.append(np.stack((cuts, np.minimum(cuts + PIECE, starts[i + 1])), 1))
                        opening.append(cuts == starts[i])
                if not pieces:
                    continue
                pieces, opening = np.concatenate(pieces), np.concatenate(opening)
                for at in range(0, len(pieces), 4000):
                    some = pieces[at : at + 4000]
                    place = some[:, :1] + np.arange(PIECE)
                    table = np.where(place < some[:, 1:], tokens[np.minimum(place, len(tokens) - 1)], CLASSES + 1)
                    total += np.concatenate([x.ravel() for x in expected_counts(table, opening[at : at + 4000], *model)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

        sums = blocks.select("keys", "counts", "tokens", "classes").mapInArrow(expect, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(states * (2 + states + CLASSES))
        total[sums["at"]] = sums["n"]
        begin, move, emit = np.split(total, [states, states + states**2])
        move, emit = move.reshape(states, states) + 0.1, emit.reshape(states, -1) + 0.01
        begin = (begin + 0.1) / (begin + 0.1).sum()
        move /= move.sum(1, keepdims=True)
        emit /= emit.sum(1, keepdims=True)
    return begin, move, emit


def log_probability(tokens: np.ndarray, starts: np.ndarray, begin: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """log10 of each sequence's exact probability, by the scaled forward recursion."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    open_at = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")  # texts longer than t
    table, out = emit.T.copy(), np.zeros(len(sizes))
    now = np.tile(begin, (len(sizes), 1))
    for t, count in enumerate(open_at):
        now = (now[:count] @ move if t else now[:count]) * table[tokens[starts[order[:count]] + t]]
        scale = now.sum(1)
        out[order[:count]] += np.log10(scale)
        now /= scale[:, None]
    return out


def score(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Train on the texts that are not held out and score all of them.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (a smoothed unigram model) and ``score``, both log10
    probabilities of the whole text.  A null text is empty: it has only its end.  Rows
    without a key are told apart from others by the checksum of the word None.
    """
    blocks = encode(docs, key)
    each = blocks.select("block", F.posexplode(F.arrays_zip("hashes", "classes", "trained")).alias("at", "word")).select("block", "at", "word.*")
    known = written(each.groupBy("hashes", "classes").agg(F.sum("trained").alias("n")), "counts")
    by_class = known.groupBy("classes").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v")).toPandas()
    sizes, kinds = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    sizes[by_class.classes], kinds[by_class.classes] = by_class.n, by_class.v
    ends = blocks.select(F.explode("keys").alias("key")).select(F.count_if(F.pmod(F.crc32(F.coalesce(F.col("key").cast("string"), F.lit("None")).cast("binary")), F.lit(5)) != 1)).first()[0]
    sizes[CLASSES], kinds[CLASSES] = ends, int(ends > 0)
    total, different = int(sizes.sum()), int(kinds.sum())
    looked_up = (
        each.select("block", "at", "hashes").join(known.select("hashes", "n"), "hashes")
        .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", "n"))).getField("n").alias("corpus"))
    )
    model = train(blocks)

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            tokens, starts = sequences(row)
            keys, own = row["keys"], np.frombuffer(row["tokens"], np.int32)
            counts = np.asarray(row["corpus"] if row["corpus"] is not None else [], np.int64)
            kind = np.asarray(row["classes"], np.int64)
            inside = np.log10((counts + 0.5) / (sizes[kind] + 0.5 * (kinds[kind] + 1)))
            base = np.log10((counts + 0.5) / (total + 0.5 * (different + 1)))
            first = np.concatenate(([0], np.cumsum(np.diff(starts) - 1)))

            def sums(values: np.ndarray, end: float) -> np.ndarray:
                run = np.concatenate(([0], np.cumsum(values[own])))
                return run[first[1:]] - run[first[:-1]] + end

            columns = [
                pa.array(keys, probe), pa.array([held_out(k) for k in keys]), pa.array(np.diff(starts)),
                pa.array(sums(counts > 0, int(ends > 0)).astype(np.int64)), pa.array(np.full(len(keys), total)),
                pa.array(sums(base, np.log10((ends + 0.5) / (total + 0.5 * (different + 1))))),
                pa.array(log_probability(tokens, starts, *model) + sums(inside, np.log10((ends + 0.5) / (ends + 0.5 * (kinds[CLASSES] + 1))))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[key].dataType.simpleString()
    probe = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    fields = f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    names = [key, *[f.split()[0] for f in fields.split(", ")[1:]]]
    needed = blocks.select("block", "keys", "counts", "tokens", "classes").join(looked_up, "block", "left")
    return needed.select("keys", "counts", "tokens", "classes", "corpus").mapInArrow(score_block, fields)
