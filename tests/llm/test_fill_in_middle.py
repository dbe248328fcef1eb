"""Fill-in-middle round trips, on small rows made up for these tests."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskgrid.llm import fill_in_middle as fim

ROWS = [
    *((i, f"Line {i} é漢𓀀\n\nof  text,\tno. {i}\n" * (i % 4 + 1)) for i in range(200)),
    (200, None), (201, ""), (202, "has a <S> marker"), (None, "no key"), (203, " "), (204, "long 漢 " * 400_000), (5, "again"), (5, "again"),
]
CUTS = {"character": r"(?s).", "line": r"[^\n]*\n|[^\n]+$", "word": r"^\s+(?=\S)|^\s+$|\S+\s*"}


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_every_text_comes_back(spark, unit):
    recipe = fim.Recipe(unit=unit)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({"form": F.lit(1), "size": F.lit("x")})
    out = fim.transform(docs, recipe)
    assert out.columns == ["doc_id", "text", "size", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = out.withColumn("back", fim.restored(F.col("output"), F.col("form"), recipe)).collect()
    assert len(rows) == len(ROWS) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r["text"] or ""
        pieces = re.findall(CUTS[unit], text)
        assert r["back"] == text and r["n"] == len(pieces)
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is None
            continue
        a, b = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        front = f"<P>{prefix}<S>{suffix}" if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}"
        assert r["output"] == f"{front}<M>{middle}"
        ends = [0]
        for piece in pieces:
            ends.append(ends[-1] + len(piece))
        assert a in ends and b in ends
    assert all(r["form"] == "plain" for r in rows if not r["text"] or "<S>" in r["text"])


@given(st.lists(st.text(max_size=12), min_size=1, max_size=6), st.data())
def test_cut_equals_slicing(texts, data):
    import pyarrow as pa

    block = [t.encode("utf-8", "surrogatepass") for t in texts if not any("\ud800" <= c <= "\udfff" for c in t)]
    whole = [b.decode() for b in block]
    cuts = [sorted(data.draw(st.tuples(st.integers(0, len(t)), st.integers(0, len(t))))) for t in whole]
    first, second = (pa.array([c[i] for c in cuts], pa.int64()) for i in (0, 1))
    got = [x.to_pylist() for x in fim.cut(fim.units(block, "character"), first, second)]
    assert got == [[t[:a] for t, (a, _) in zip(whole, cuts)], [t[a:b] for t, (a, b) in zip(whole, cuts)],
                   [t[b:] for t, (_, b) in zip(whole, cuts)]]


def test_no_documents_and_unknown_units(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert fim.transform(nothing).collect() == []
    with pytest.raises(ValueError, match="unit must be"):
        fim.units([b"x"], "page")
