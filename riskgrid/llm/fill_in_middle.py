"""Fill-in-middle: move the middle of a text to its end, so that a model learns to fill gaps.

A text is cut into units (characters, words or lines) and at two places into prefix,
middle and suffix.  The pieces are put in a new order behind markers that say which is
which.  Cutting works on whole Arrow batches: units become list arrays, flattened with
the index of their text; each unit's number in its text gives its role; the units of a
role are filtered, listed again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm import words

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
RESULTS = ("n", "form", "prefix_chars", "middle_chars", "output")


@dataclass(frozen=True)
class Recipe:
    """``changed`` of 100 texts are reordered, ``suffix_first`` of 100 of those with the suffix in front."""

    seed: str = "1"
    changed: int = 90
    suffix_first: int = 20
    unit: str = "character"
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes of UTF-8 text begin a unit; a word keeps the white space after it, a line its line feed."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    before = np.concatenate((data[:1], data[:-1]))
    if unit == "line":
        return before == 10
    if unit == "word":
        return np.isin(before, list(words.SPACES)) & ~np.isin(data, list(words.SPACES))
    raise ValueError("unit must be 'character', 'word' or 'line'")


def units(block: list[bytes], unit: str) -> pa.LargeListArray:
    """The units of every text of a block."""
    data = np.frombuffer(b"".join(block), dtype=np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(b) for b in block]))).astype(np.int64)
    begins = unit_starts(data, unit)
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data)).astype(np.int64)
    flat = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, bounds)), flat)


def cut(pieces: pa.LargeListArray, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of every text, cut before its units ``first`` and ``second``."""
    flat, parent = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
    start = pc.take(pieces.offsets, parent)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), start)
    late, last = (pc.greater_equal(ordinal, pc.take(x, parent)) for x in (first, second))
    sizes = pc.list_value_length(pieces)
    counts = first, pc.subtract(second, first), pc.subtract(sizes, second)
    roles = pc.invert(late), pc.and_not(late, last), last
    out = []
    for count, role in zip(counts, roles):
        offsets = pa.array(np.concatenate(([0], np.cumsum(count.to_numpy(zero_copy_only=False)))).astype(np.int64))
        # Joining takes lists with 32-bit offsets; a block of texts is far below their limit.
        listed = pa.LargeListArray.from_arrays(offsets, flat.filter(role)).cast(pa.list_(pa.string()))
        out.append(pc.binary_join(listed, ""))
    return out


def transform(docs: DataFrame, recipe: Recipe = Recipe(), key: str = "doc_id") -> DataFrame:
    """``docs`` with ``n`` (units), ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (in code points; null if plain) and ``output``, the reordered text.

    All choices follow from a hash of the seed and the key, so reruns agree and equal keys
    are cut alike.  A text that is empty or holds a marker stays plain.  A null text counts
    as empty, a null key as an empty one.  Columns of ``docs`` named like a result give way.
    """
    digest = F.sha2(F.concat(F.lit(recipe.seed + ":"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"_h{i}") for i in range(4)]
    kept = [f for f in docs.schema.fields if f.name not in RESULTS]
    names = [f"`{f.name}`" for f in kept]
    text_at = [f.name for f in kept].index("text")
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, kept))
    markers = [recipe.prefix, recipe.suffix, recipe.middle]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in words.blocks(words.texts(batch.column(text_at))):
                rows = batch.slice(at, len(block))
                h = [rows.column(rows.num_columns - 4 + i).to_numpy(zero_copy_only=False) for i in range(4)]
                pieces = units(block, recipe.unit)
                n = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
                marked = np.array([not b or any(m.encode() in b for m in markers) for b in block])
                plain = pa.array(marked | (h[2] % 100 >= recipe.changed))
                back = pa.array(h[3] % 100 < recipe.suffix_first)
                cuts = np.sort([h[0] % (n + 1), h[1] % (n + 1)], axis=0)
                prefix, middle, suffix = cut(pieces, *map(pa.array, cuts))
                p, s, m = markers
                forward = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, "")
                backward = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, "")
                whole = pc.binary_join_element_wise(prefix, middle, suffix, "")
                nothing = pa.scalar(None, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.columns[:-4],
                        pa.array(n.astype(np.int64)),
                        pc.if_else(plain, PLAIN, pc.if_else(back, SUFFIX_FIRST, PREFIX_FIRST)),
                        *(pc.if_else(plain, nothing, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)),
                        pc.if_else(plain, whole, pc.if_else(back, backward, forward)),
                    ],
                    [*(f.name for f in kept), *RESULTS],
                )

    results = "n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(*names, *draws).mapInArrow(arrange, f"{schema}, {results}")


def restored(output: Column, form: Column, recipe: Recipe = Recipe()) -> Column:
    """The text that ``transform`` turned into ``output``."""
    pieces = F.split(output, "|".join(rf"\Q{m}\E" for m in (recipe.prefix, recipe.suffix, recipe.middle)), -1)
    one, two, three = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(one, three, two)).otherwise(F.concat(two, three, one))
    )
