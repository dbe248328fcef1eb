"""The n-gram join against comparing every pair, on small rows made up for these tests."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskgrid.llm import prefix_tree_join as ptj
from riskgrid.llm.storage import written

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def as_set(text, length):
    found = (text or "").translate(LOWER).replace("\xa0", "_").split()
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def expected(rows, alike):
    sets = [as_set(t, alike.words) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= alike.percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    names = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    return sorted(((k, len(s), names[g] if s else k) for (k, _), s, g in zip(rows, sets, group)), key=str)


def edited(base, places, mark):
    out = list(base)
    for p in places:
        out[p] = f"{mark}{p}"
    return " ".join(out)


def texts():
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    out = [None, "", " \n", "one", "ONE", "one two three", "one two Three", "one two three four five"]
    first = [word() for _ in range(82)]
    # An original and a dozen edits of it: each is like the original, none like another edit.
    out += [" ".join(first), *(edited(first, (6 * i + 4, 6 * i + 6), f"e{i}x") for i in range(12))]
    template = [word() for _ in range(60)]
    # Pages on one template: those with few words of their own are linked, the others are not.
    out += [" ".join([word() for _ in range(pick.choice((1, 3, 6, 12)))] + template) for _ in range(60)]
    long = [word() for _ in range(4000)]
    out += [" ".join(long), edited(long, range(5, 4000, 400), "z"), " ".join(long[:3000])]
    return out + [" ".join(word() for _ in range(40)) for _ in range(20)]


@pytest.mark.parametrize("alike", [ptj.Alike(), ptj.Alike(words=2, percent=60)])
def test_components_equal_comparing_every_pair(spark, alike):
    rows = [*enumerate(texts(), start=100), (None, "one two three"), (None, "nowhere else at all"), (107, "one")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumns({"n": F.lit(1), "key": F.lit("x")})
    got = ptj.join(docs, alike)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, alike)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("blocks_")]


def test_no_documents(spark):
    assert ptj.join(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_prefixes_hold_every_first_ngram_in_common():
    for alike in (ptj.Alike(), ptj.Alike(percent=50)):
        for small, large in itertools.combinations_with_replacement(range(1, 60), 2):
            both = next((b for b in range(small + 1) if 100 * b >= alike.percent * (small + large - b)), None)
            if both is not None:
                # The first of `both` common n-grams stands at most here in each set.
                assert small - both < alike.index(small) and large - both < alike.probe(large)


def test_packing_keeps_48_bits():
    cells = np.array([0, 1, (1 << 48) - 1, 123456789012345], np.uint64)
    assert ptj.unpack(ptj.pack(cells)).tolist() == cells.tolist() and len(ptj.pack(cells)) == 24


def test_saved_steps_leave_no_shuffle_files(spark):
    shuffles = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()
    before = shuffles()
    saved = written(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffles() <= before
    assert saved.count() == 7
