"""Importance resampling against a plain calculation, on small rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskgrid.llm import target_resampling as tr

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def sequences(text, recipe):
    found = WORD.findall((text or "").translate(LOWER))
    return [" ".join(found[i : i + n]) for n in range(1, recipe.longest + 1) for i in range(len(found) - n + 1)], len(found)


def expected(docs, target, recipe):
    hashed = [[zlib.crc32(s.encode()) % recipe.buckets for s in sequences(t, recipe)[0]] for _, t in docs]
    wanted = Counter(zlib.crc32(s.encode()) % recipe.buckets for t in target for s in sequences(t, recipe)[0])
    every = Counter(b for h in hashed for b in h)
    scale = (every.total() + recipe.buckets) / (wanted.total() + recipe.buckets)
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) / (every[b] + 1) * scale) + 1e-9) for b in every}
    out = []
    for (key, text), own in zip(docs, hashed):
        h = int(hashlib.sha256(f"{recipe.seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([key, len(own), weight, weight + noise, sequences(text, recipe)[1]])
    able = sorted((r for r in out if r[4] >= recipe.least_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {id(r): i + 1 for i, r in enumerate(able[: recipe.percent * len(able) // 100])}
    return sorted(((*r[:4], drawn.get(id(r))) for r in out), key=str)


def texts(count):
    pick = random.Random(8)
    words = ["Alpha", "beta-2", "gamma", "Éclair", "漢字", "x" * 50, "delta", "naïve"]
    return [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(count)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_calculation(spark, longest):
    recipe = tr.Recipe(longest=longest, buckets=97, least_words=5, percent=30)
    rows = [*enumerate(texts(150)), (None, "alpha beta gamma delta alpha"), (150, None), (151, ""), (152, "alpha " * 40000)]
    target = ["alpha gamma", None, "漢字 delta delta"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    docs = docs.withColumns({"rank": F.lit("clashes"), "size": F.lit(1)})
    got = tr.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), recipe)
    assert got.columns == ["doc_id", "size", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.drop("size").collect()), key=str) == expected(rows, target, recipe)


def test_repeated_rows_take_ranks_of_their_own(spark):
    docs = spark.range(3000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("one two three").alias("text"))
    out = tr.resample(docs, docs.limit(0).select("text"), tr.Recipe(least_words=1, percent=50))
    assert sorted(r["rank"] for r in out.where("rank is not null").collect()) == list(range(1, 1501))


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert tr.resample(nothing, nothing).collect() == []


def test_segments_of_equal_keys_stay_small(spark):
    rows = spark.range(4000).select(F.lit(1).cast("long").alias("a"), F.col("id").alias("b"))
    ranks = {r["b"]: r["rank"] for r in tr.ranked(rows.repartition(9), ["a", "b"], 4000).collect()}
    assert ranks == {i: i + 1 for i in range(4000)}
    splitters = np.array([[1, 1000], [1, 2000], [1, 3000]])
    sizes = tr.segments(rows, splitters, ["a", "b"]).groupBy("_segment").count().collect()
    assert sorted(r["count"] for r in sizes) == [1000] * 4


def test_checksums_of_long_and_short_words():
    parts = [b"", b"a", b"123456789", b"z" * 32, b"y" * 33, bytes(range(256)) * 5]
    ends = np.cumsum([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    assert tr.crc32(data, ends - [len(p) for p in parts], ends).tolist() == [zlib.crc32(p) for p in parts]
