"""SentencePiece encoding: the best-scoring split of a text into vocabulary pieces.

An Aho-Corasick automaton over the pieces reads the text once.  At each position it
reports every piece that ends there, and each of these may improve the best score of a
split up to that position (Viterbi).  Characters that no piece covers become byte pieces.
The different words of a block of texts are read side by side, one character of each at a time.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskgrid.llm import words

BLANK = "▁"
CACHED_WORDS = 100_000  # words in each of two generations
LONG_WORD = 64  # characters; longer words are too few to be read side by side
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


@dataclass
class Pieces:
    """A vocabulary: ``text`` of each id, the ``score`` of ids that a text can match, the ids of
    the 256 byte pieces (or none), and the id for characters that nothing else covers."""

    text: list[str]
    score: dict[int, float]
    bytes: list[int]
    unknown: int


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model file.  Pieces of a merge model carry their merge rank as
    score; rank r then counts as log probability -ln(r + 1), which favours few, common pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    text = [model.id_to_piece(i) for i in ids]
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    raw = [model.get_score(i) for i in plain]
    ranks = all(s == int(s) for s in raw)
    score = {i: -math.log(1 - s) if ranks else s for i, s in zip(plain, raw, strict=True)}
    return Pieces(text, score, [i for i in ids if model.is_byte(i)], model.unk_id())


class SideBySide:
    """The automaton in arrays, which reads many words at once.  A node stands for the characters
    that lead to it from the root, node 0; as a piece, the root is a character that nothing covers."""

    def __init__(self, pieces: Pieces, worst: float):
        nodes: dict[tuple[int, str], int] = {}
        size, ends = [0], {}
        for i in pieces.score:
            node = 0
            for character in pieces.text[i]:
                above, node = node, nodes.setdefault((node, character), len(size))
                if node == len(size):
                    size.append(size[above] + 1)
            if node:
                ends[node] = i
        # From each node: the one for its longest shorter suffix, and for its longest suffix that is a piece.
        suffix, piece = [0] * len(size), [0] * len(size)
        for (above, character), node in sorted(nodes.items(), key=lambda edge: size[edge[1]]):
            while above and not suffix[node]:
                above = suffix[above]
                suffix[node] = nodes.get((above, character), 0)
            piece[node] = node if node in ends else piece[suffix[node]]
        self.suffix, self.piece = np.array(suffix), np.array(piece)
        self.shorter = self.piece[self.suffix]
        self.size = np.array([1, *size[1:]])
        self.id = np.array([ends.get(node, -1) for node in range(len(size))], np.int32)
        self.score = np.array([pieces.score[ends[node]] if node in ends else worst for node in range(len(size))])
        edges = np.array([(above << 21 | ord(c), node) for (above, c), node in nodes.items()] + [(2**62, 0)])
        self.edge, self.below = edges[np.argsort(edges[:, 0])].T.copy()

    def follow(self, node: np.ndarray, character: np.ndarray) -> np.ndarray:
        """The nodes of the longest suffixes of what was read, ``character`` included."""
        reached, rows = np.zeros(len(node), np.int64), np.arange(len(node))
        while len(rows):
            edge = node << 21 | character
            at = np.searchsorted(self.edge, edge)
            found = self.edge[at] == edge
            reached[rows[found]] = self.below[at[found]]
            left = np.flatnonzero(~found & (node > 0))
            rows, node, character = rows[left], self.suffix[node[left]], character[left]
        return reached

    def best_splits(self, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word's best split, one word after the other, and how many each has.  A
        character that no piece covers is -1 less its code.  The longest words come first; of
        equal splits, the one whose last piece is longest counts."""
        reading = np.searchsorted(-size, -np.arange(size[0]))  # words with a character at each place
        column = np.concatenate(([0], len(size) + np.cumsum(reading) - reading))
        best, last = np.zeros(len(size) + reading.sum()), np.zeros(len(size) + reading.sum(), np.int64)
        node, every = np.zeros(len(size), np.int64), np.arange(len(size))
        for at, count in enumerate(reading.tolist()):
            node = self.follow(node[:count], text[start[:count] + at])
            piece = self.piece[node]
            value = best[column[at + 1 - self.size[piece]] + every[:count]] + self.score[piece]
            other = self.shorter[piece]
            rows = np.flatnonzero(other)
            other = other[rows]
            while len(rows):
                found = best[column[at + 1 - self.size[other]] + rows] + self.score[other]
                better = np.flatnonzero(found > value[rows])
                value[rows[better]], piece[rows[better]] = found[better], other[better]
                other = self.shorter[other]
                left = np.flatnonzero(other)
                rows, other = rows[left], other[left]
            best[column[at + 1] : column[at + 1] + count] = value
            last[column[at + 1] : column[at + 1] + count] = piece
        steps, counts, rows, end = [], np.zeros(len(size), np.int64), every, size
        while len(rows):
            piece = last[column[end] + rows]
            ids = self.id[piece]
            bare = np.flatnonzero(ids < 0)
            ids[bare] = -1 - text[start[rows[bare]] + end[bare] - 1]
            steps.append((rows, ids))
            counts[rows] += 1
            end = end - self.size[piece]
            left = np.flatnonzero(end)
            rows, end = rows[left], end[left]
        after, ids = np.cumsum(counts), np.empty(counts.sum(), np.int32)
        for back, (rows, found) in enumerate(steps, 1):
            ids[after[rows] - back] = found
        return ids, counts


class Encoder:
    """Encodes and decodes single texts; made once a task."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        for i, score in pieces.score.items():
            self.automaton.add_word(pieces.text[i], (len(pieces.text[i]), i, score))
        self.automaton.make_automaton()
        self.worst = min(pieces.score.values()) - 10
        self.side_by_side = SideBySide(pieces, self.worst)
        # Words can be encoded one by one if no piece has a blank after another character.
        self.by_word = all(_WORD.fullmatch(pieces.text[i]) for i in pieces.score)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.outside = [t.replace(BLANK, " ").encode("utf-8", "surrogatepass") for t in pieces.text]
        for value, i in enumerate(pieces.bytes):
            self.outside[i] = bytes([value])

    def _uncovered(self, character: str) -> list[int]:
        raw = character.encode("utf-8", "surrogatepass")
        return [self.pieces.bytes[b] for b in raw] if self.pieces.bytes else [self.pieces.unknown]

    def best_split(self, text: str) -> list[int]:
        """The ids of the best-scoring split; of equal splits, the one whose last piece is longest."""
        best = [0.0] + [-math.inf] * len(text)
        last: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        reached = 0  # best is final up to here
        for at, (length, piece, score) in self.automaton.iter(text):
            while reached < at:
                reached += 1
                if best[reached] == -math.inf:
                    best[reached], last[reached] = best[reached - 1] + self.worst, (1, -1)
            value = best[at + 1 - length] + score
            if value > best[at + 1]:
                best[at + 1], last[at + 1] = value, (length, piece)
        while reached < len(text):
            reached += 1
            if best[reached] == -math.inf:
                best[reached], last[reached] = best[reached - 1] + self.worst, (1, -1)
        ids, at = [], len(text)
        while at:
            length, piece = last[at]
            ids += reversed(self._uncovered(text[at - 1])) if piece < 0 else [piece]
            at -= length
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        """Ids of a word that is not among the ``known``.  Words used since those filled up last
        stay at hand, so that common words are not split again."""
        if len(self.known) >= CACHED_WORDS:
            self.known, self.older = {}, self.known
        found = self.known[word] = self.older.get(word) or array("i", self.best_split(word)).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text.  A blank goes before it, and blanks stand for spaces; a
        character that is itself the blank sign is spelled in bytes, so decoding is exact."""
        if not text:
            return np.empty(0, np.int32)
        known, out = self.known, []
        for i, part in enumerate(text.split(BLANK)):
            if i:
                out.append(np.array(self._uncovered(BLANK), np.int32).tobytes())
            part = (BLANK if i == 0 else "") + part.replace(" ", BLANK)
            out += [known.get(w) or self._word(w) for w in (_WORD.findall(part) if self.by_word else [part] if part else [])]
        return np.frombuffer(b"".join(out), np.int32)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """``encode`` for a block of texts, whose different words are split side by side."""
        plain = [t for t in texts if self.by_word and t and BLANK not in t and len(t) <= words.BLOCK_BYTES]
        found = dict(zip(plain, self._encode_plain(plain), strict=True)) if plain else {}
        return [found[t] if t in found else self.encode(t) for t in texts]

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        text = np.frombuffer("".join([BLANK + t for t in texts]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        text[text == ord(" ")] = ord(BLANK)
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        begins = text == ord(BLANK)
        begins[1:] &= ~begins[:-1]
        begins[first[:-1]] = True
        start = np.flatnonzero(begins)
        size = np.diff(start, append=len(text))
        place = np.arange(len(text)) - np.repeat(start, size)
        hashes = np.add.reduceat(words.mix((text << 32 | place).astype(np.uint64) * _ODD), start)
        _, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.argsort(-size[one], kind="stable")
        kind, one = np.argsort(order)[kind], one[order]
        ids, counts = self._split_all(text, start[one], size[one])
        width = counts[kind]
        ends = np.cumsum(width)
        ids = ids[np.arange(ends[-1]) + np.repeat((np.cumsum(counts) - counts)[kind] - ends + width, width)]
        return np.split(ids, ends[np.searchsorted(start, first[1:-1]) - 1])

    def _split_all(self, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every word, one word after the other, and how many each has; the longest come first."""
        long = np.count_nonzero(size > LONG_WORD)
        own = [text[a : a + n].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass") for a, n in zip(start[:long], size[:long], strict=True)]
        found = [np.array(self.best_split(word), np.int32) for word in own]
        counts = np.array([len(ids) for ids in found], np.int64)
        if long == len(size):
            return np.concatenate(found), counts
        ids, rest = self.side_by_side.best_splits(text, start[long:], size[long:])
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            spelled = [self._uncovered(chr(-1 - i)) for i in ids[bare].tolist()]
            width = np.ones(len(ids), np.int64)
            width[bare] = [len(s) for s in spelled]
            rest = np.add.reduceat(width, np.cumsum(rest) - rest)
            ids = np.repeat(ids, width)
            ids[ids < 0] = np.concatenate(spelled)
        return np.concatenate([*found, ids]), np.concatenate((counts, rest))

    def decode(self, ids: np.ndarray) -> str:
        outside = self.outside
        return b"".join([outside[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Replace ``text`` by ``pieces`` (ids), ``n_pieces`` and ``exact`` (decoding gives the text back).

    A null text counts as empty and has no pieces.  Every other column stays as it is,
    unless it has the name of a new one; then it gives way.
    The vocabulary is the only thing that each task needs besides its own texts.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "pieces", "n_pieces", "exact")]
    names = [*[f.name for f in kept], "pieces", "n_pieces", "exact"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in batches:
            for first, block in words.blocks(words.texts(batch.column(batch.num_columns - 1))):
                own = [b.decode("utf-8", "surrogatepass") for b in block]
                ids = encoder.encode_all(own)
                sizes = np.array([len(x) for x in ids])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.concatenate(ids))
                )
                exact = [encoder.decode(x) == t for x, t in zip(ids, own, strict=True)]
                rest = batch.slice(first, len(block)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rest, lists, pa.array(sizes, pa.int32()), pa.array(exact)], names)

    schema = ", ".join([*fields, "pieces array<int>", "n_pieces int", "exact boolean"])
    return docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(encode_batches, schema)
