"""Every corpus operator on small rows made up for these tests, odd ones included."""

import base64
import hashlib
import io
import itertools
import math
import random
import zipfile
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskgrid.llm import (
    components,
    hidden_markov,
    link_trust,
    near_duplicates,
    piece_encoder,
    repeated_spans,
    source_mix,
    spot_signatures,
    suffixes,
    target_likelihood,
    weak_labels,
    zip_archives,
)

SCHEMA = "doc_id long, text string, size string, hash int"  # the last two clash with common names


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    common = "the of and to in a is that".split()
    return " ".join(pick.choice(common) if pick.random() < 0.4 else "".join(pick.choices("abcdefgh", k=6)) for _ in range(count))


def odd_rows() -> list[tuple]:
    long = prose(1, 3000)
    return [
        (1, None, "x", 1), (2, "", None, None), (3, long, "x", 3), (3, long, "x", 3), (None, "one", None, 5),
        (4, prose(2, 200), "y", 6), (5, prose(2, 200) + " end", "y", 7), (6, " \n\t ", None, 8), (7, "é漢 𓀀▁ the", "z", 9),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def small_pieces() -> piece_encoder.Pieces:
    words = ["<unk>", "▁", "a", "b", "ab", "▁a", "ba", "bab", "▁the", "t", "h", "e"]
    scores = dict(enumerate([-3.0, -2.0, -2.5, -2.2, -2.9, -3.1, -4.0, -1.0, -5.0, -5.0, -5.0], start=1))
    return piece_encoder.Pieces(words + [f"<{i}>" for i in range(256)], scores, list(range(len(words), len(words) + 256)), 0)


def test_every_operator_takes_an_empty_table(spark, nothing):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        target_likelihood.judge(nothing, nothing.select("doc_id")),
        weak_labels.classify(nothing),
        source_mix.mix_by_weight(spark.createDataFrame([], "doc_id long, size long, source string")),
        near_duplicates.classes(nothing),
        spot_signatures.fingerprints(nothing),
        hidden_markov.score(nothing),
        repeated_spans.without_repeats(nothing),
        piece_encoder.encode(nothing, small_pieces()),
        zip_archives.archived(pages),
        link_trust.judge(pages.select("page_id", "url"), link_trust.page_links(pages), [("allow", "com/")]),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_columns_named_like_results_give_way(spark):
    """Input columns may have the names of results or of steps in between."""
    rows = [(1, "a b c", 3, "x", "http://a.com/b"), (2, None, 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, source string, url string")
    extra = (
        "top id class_id bucket band samples copies spans kept label_chance good_chance pieces n_pieces exact source_size target taken "
        "sources n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next spots edited next_text n_bytes n_removed "
        "n_spans kept_sha256 host path rule verdict trust distrust kind score n hash block key n_words ratio base_failed"
    ).split()
    docs = docs.withColumns({name: F.lit("own") for name in extra})
    results = {
        "class_id": near_duplicates.classes(docs),
        "text": near_duplicates.one_of_each(docs),
        "kept": weak_labels.classify(docs),
        "n_pieces": piece_encoder.encode(docs, small_pieces()),
        "taken": source_mix.mix_by_weight(docs),
        "near_next": spot_signatures.fingerprints(docs),
        "n_removed": repeated_spans.without_repeats(docs),
        "distrust": link_trust.judge(docs, spark.createDataFrame([], "source string, target string"), [("allow", "com/")]),
        "ratio": target_likelihood.judge(docs, docs.select("doc_id")),
        "score": hidden_markov.score(docs),
    }
    for name, result in results.items():
        assert len(set(result.columns)) == len(result.columns)
        found = result.collect()
        assert len(found) == 2 and all(r[name] != "own" for r in found), name
        if "spots" in result.columns:
            assert all(r.spots == r.top == "own" for r in found), name


@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffixes_are_in_order(text):
    order = suffixes.suffix_array(text, 4)
    assert order == sorted(range(len(text)), key=lambda i: text[i:])
    shared = suffixes.common_prefixes(text, order)
    for a, b in itertools.pairwise(order):
        assert shared[b] == next((n for n, (x, y) in enumerate(zip(text[a:], text[b:], strict=False)) if x != y), len(text) - max(a, b))


def expected_cut(texts: list[str | None], length: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    windows = [t[i : i + length] for t in raw for i in range(len(t) - length + 1)]
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if windows.count(t[i : i + length]) > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("crowded", [4000, 1])
def test_repeated_spans_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    passage = prose(9, 12)
    texts = [
        None, "", "short", prose(3, 40) + passage + prose(4, 20), passage + "é" * 30, "x" + passage[5:], "ab" * 60,
        prose(5, 30), prose(5, 30), passage[:50] + prose(6, 10) + passage[20:], "漢字" * 20,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_spans.without_repeats(df, length=36, core=25).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in found] == expected_cut(texts, 36)


def test_near_duplicates_share_a_class(docs):
    found = {(r.doc_id, r.hash): r.class_id for r in near_duplicates.classes(docs).collect()}
    assert found[(4, 6)] == found[(5, 7)] == 4
    assert found[(1, 1)] == found[(2, None)] == 1  # null and empty texts are equal
    assert len(set(found.values())) == 6
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 6


def one_word_edits(seed: int, count: int) -> list[str]:
    """An 82-word text and edits of it, made up for the test, each with another word changed."""
    original = [f"w{seed}x{i}" for i in range(82)]
    return [" ".join(original)] + [" ".join([*original[:at], f"edit{at}", *original[at + 1 :]]) for at in range(5, 5 + 6 * count, 6)]


def test_separate_edits_join_through_their_original(spark):
    """The edits are unlike each other, so only the original connects them."""
    rows = [(100 * seed + i, text, None, None) for seed in range(30) for i, text in enumerate(one_word_edits(seed, 12))]
    found = near_duplicates.classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == {r[0]: r[0] // 100 * 100 for r in rows}


def templated_pages(count: int, template: int = 330, own: int = 60) -> list[str]:
    """Pairs of near copies that share a long template, made up for the test."""
    shared = [f"menu{i}" for i in range(template)]
    pages = []
    for page in range(count):
        text = shared + [f"p{page}x{i}" for i in range(own)]
        edited = [f"edit{page}" if i % 80 == 40 else word for i, word in enumerate(text)]
        pages += [" ".join(text), " ".join(edited)]
    return pages


def test_near_copies_meet_among_pages_of_one_template(spark):
    rows = [(i, text, None, None) for i, text in enumerate(templated_pages(300))]
    found = near_duplicates.classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == {r[0]: r[0] // 2 * 2 for r in rows}


def weighted_similarity(texts: list[str]) -> dict[tuple[int, int], float]:
    """The weighted Jaccard similarity of every two texts, worked out plainly."""
    split = [t.split() for t in texts]
    documents = Counter(word for words in split for word in set(words))
    rare = {word: math.log1p(len(texts) / n) for word, n in documents.items()}
    sets = []
    for words in split:
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        sets.append({run: n * sum(rare[w] for w in run) / 5 for run, n in runs.items()})
    found = {}
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = sum(min(w, sets[b].get(run, 0)) for run, w in sets[a].items())
        found[a, b] = shared / (sum(sets[a].values()) + sum(sets[b].values()) - shared)
    return found


def test_texts_that_share_several_buckets_are_paired_once(spark):
    # Texts 0 to 3 form the largest class of buckets 1 to 4 and meet 4 to 6 there; bucket 5 is crowded.
    rows = [((i,), 1.0, 0.0, [0], (i if i > 3 else 0,), b, (0,), 9 if b == 5 else 3) for b in range(1, 6) for i in range(7)]
    schema = "id struct<k: long>, whole double, private double, sketch array<long>, top struct<k: long>, bucket long, largest struct<k: long>, rest long"
    members, others, fit = near_duplicates.rivals(spark.createDataFrame(rows, schema), 3)
    pairs = [tuple(sorted((r.id.k, r._id.k))) for r in members.join(others, "bucket").where(fit).collect()]
    assert sorted(pairs) == [(a, b) for a in range(7) for b in range(max(4, a + 1), 7)]


def test_near_duplicates_among_loosely_alike_texts_equal_brute_force(spark):
    """One page with none to eight words changed, made up for the test: most pairs lie around the threshold."""
    draw = random.Random(5)
    page = [f"word{i}" for i in range(300)]
    texts = []
    for n in range(260):
        changed = set(draw.sample(range(300), n % 9))
        texts.append(" ".join(f"edit{n}x{i}" if i in changed else word for i, word in enumerate(page)))
    texts = sorted(set(texts))
    alike = weighted_similarity(texts)
    found = near_duplicates.classes(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    classes = {r.doc_id: r.class_id for r in found}
    near = [pair for pair, value in alike.items() if value >= 0.8]
    assert len(near) > 1000
    assert sum(classes[a] == classes[b] for a, b in near) >= 0.99 * len(near)
    partners = {i for pair, value in alike.items() if value >= 0.799 for i in pair}
    alone = set(classes) - partners
    assert len(alone) > 20
    assert all(classes[i] == i and sum(c == i for c in classes.values()) == 1 for i in alone)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.top for r in components.components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def test_quality_measures_of_odd_texts(spark, docs):
    text = "a b c\na b c\n\n# x a b c"
    rows = spark.createDataFrame([*odd_rows(), (20, text, None, None)], SCHEMA)
    found = {r.doc_id: r for r in target_likelihood.judge(rows, docs.select("doc_id")).collect()}
    r = found[20]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (11, 11, 1, 1, 9)
    assert (found[1].n_words, found[1].base_failed, found[1].kept) == (0, True, False)
    assert found[3].kept


def test_weak_labels_find_junk(spark):
    rows = [(i, prose(i, 120), None, None) for i in range(200)]
    rows += [(1000 + i, " ".join(w + "$$#" for w in prose(i, 100).split()), None, None) for i in range(15)]
    rows += [(2000 + i, "again " * 90, None, None) for i in range(10)] + [(3000, None, None, None)]
    found = {r.doc_id: r.kept for r in weak_labels.classify(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] for i in range(200)) and found[3000]
    assert not any(v for k, v in found.items() if 1000 <= k < 3000)


def test_copies_are_drawn_once_with_their_weight(spark, monkeypatch):
    """However many copies a text has, the fit gets it once, and it counts by its share of the rows."""
    rows = [(i, prose(i, 60), None, None) for i in range(300)] + [(1000 + i, prose(999, 60), None, None) for i in range(300)]
    seen, fit = [], weak_labels.fit
    monkeypatch.setattr(weak_labels, "fit", lambda rows: seen.extend(rows) or fit(rows))
    weak_labels.classify(spark.createDataFrame(rows, SCHEMA), sample=60)
    assert len(seen) == len({r[0].tobytes() for r in seen}) < 60
    assert max(r[2] for r in seen) == pytest.approx(30)


def test_sources_meet_their_targets(spark):
    pick = random.Random(2)
    rows = [(i, pick.randint(0, 50), pick.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(900)]
    found = source_mix.mix_by_weight(spark.createDataFrame(rows, "doc_id long, size long, source string")).collect()
    total = sum(r[1] for r in rows)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 51
        assert target <= 3 * own[0].source_size
        assert all(r.taken <= 3 * r.size for r in own)


def test_flow_repeats_as_little_as_possible():
    flow = source_mix.cheapest_flow({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 20, "b": 10}, 3)
    assert flow == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert sum(source_mix.cheapest_flow({("a",): 10}, {"a": 99}, 3).values()) == 30


def test_fingerprints_of_edited_texts(docs, spark):
    found = spot_signatures.fingerprints(spark.createDataFrame([(i, prose(i, 300), None, None) for i in range(40)], SCHEMA)).collect()
    texts = {i: prose(i, 300) for i in range(40)}
    for r in found:
        own, after = texts[r.doc_id], texts[(r.doc_id - 1) % 40]
        half = len(own) // 2
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - half] + after[:half]).encode()).hexdigest()
        assert 0.15 < r.near_edited < 0.6 and r.near_next < 0.1
    odd = spot_signatures.fingerprints(docs).collect()
    assert len(odd) == 9
    assert len({r.fingerprint for r in odd if r.doc_id == 3}) == 1


def test_forward_recursion_equals_the_sum_over_paths(spark, docs):
    random_ = np.random.default_rng(1)
    begin, move, emit = (x / x.sum(-1, keepdims=True) for x in (random_.random(3), random_.random((3, 3)), random_.random((3, 5))))
    tokens = np.array([4, 0, 2, 3, 1, 1])
    found = hidden_markov.log_probability(tokens, np.array([0, 4, 6]), begin, move, emit)
    for own, value in zip((tokens[:4], tokens[4:]), found, strict=True):
        paths = itertools.product(range(3), repeat=len(own))
        total = sum(begin[p[0]] * math.prod(move[a, b] for a, b in itertools.pairwise(p)) * math.prod(emit[s, t] for s, t in zip(p, own, strict=True)) for p in paths)
        assert value == pytest.approx(math.log10(total))
    scores = {(r.doc_id, r.n_tokens) for r in hidden_markov.score(docs).collect()}
    assert {(1, 1), (2, 1), (3, 3001), (None, 2), (6, 1)} <= scores


def test_common_words_are_split_once_however_many_others_come(monkeypatch):
    monkeypatch.setattr(piece_encoder, "CACHED_WORDS", 10)
    encoder, split = piece_encoder.Encoder(small_pieces()), []
    best = encoder.best_split
    monkeypatch.setattr(encoder, "best_split", lambda word: split.append(word) or best(word))
    for i in range(200):
        text = f"a common a{i}"
        assert encoder.decode(encoder.encode(text)) == text
    assert encoder.by_word and split.count("▁common") == 1 and len(encoder.known) + len(encoder.older) <= 20


def test_pieces_are_the_best_split():
    pieces = small_pieces()
    encoder = piece_encoder.Encoder(pieces)
    by_text = {pieces.text[i]: s for i, s in pieces.score.items()}

    def best(text: str) -> float:
        return max([by_text[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in by_text], default=0.0 if not text else -math.inf)

    for text in map("".join, itertools.product("ab", repeat=6)):
        assert sum(pieces.score[i] for i in encoder.best_split("▁" + text)) == pytest.approx(best("▁" + text))


def test_words_of_many_texts_are_split_side_by_side(monkeypatch):
    encoder = piece_encoder.Encoder(small_pieces())
    pick = random.Random(4)
    texts = ["".join(pick.choices("ab the\n漢\0𓀀", k=pick.randrange(1, 60))) for _ in range(300)]
    odd = ["", " ", "  a  ", "a▁b", "▁", "ab" * 500, "the " + "漢b" * 200 + " ab", "\ud800a", *texts[:5]]
    for block in (texts, odd, texts + odd, ["ab" * 500], []):
        found = encoder.encode_all(block)
        assert [x.tolist() for x in found] == [encoder.encode(t).tolist() for t in block]
    monkeypatch.setattr(encoder, "best_split", lambda word: pytest.fail(f"{word} was split on its own"))
    assert len(encoder.encode_all([f"a common word{i}" for i in range(200)])) == 200


def test_encoding_is_undone_by_decoding(docs):
    found = piece_encoder.encode(docs, small_pieces())
    assert found.columns == ["doc_id", "size", "hash", "pieces", "n_pieces", "exact"]
    assert all(r.exact for r in found.collect())


def test_archives_return_every_page(spark):
    rows = [(1, "http://a.b/c d", "same"), (5, None, "same"), (3, "u\r\nX: y", "same"), (2, "x", None), (4, "y", ""), (4, "y", ""), (9, "z", "é\r\n\r\n漢")]
    found = zip_archives.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    sha = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("same", "", "é\r\n\r\n漢")}
    expected = [
        (1, 4, sha["same"], "revisit", 5), (5, 4, sha["same"], "response", None), (3, 4, sha["same"], "revisit", 5), (2, 0, sha[""], "revisit", 4),
        (4, 0, sha[""], "response", None), (4, 0, sha[""], "response", None), (9, 9, sha["é\r\n\r\n漢"], "response", None),
    ]
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, expected))


def test_zip64_members_are_found():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        with archive.open("large", "w", force_zip64=True) as member:
            member.write(b"content")
        archive.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    raw = data.getvalue()
    assert zip_archives.members(lambda n, at: raw[at : at + n], len(raw)) == {"large": (raw.index(b"content"), 7)}


def test_rules_and_distrust(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("block", "bad.net/")]
    urls = ["http://WWW.example.com/en/x?q", "https://example.com/de", "http://notexample.com/en/", "x://bad.net/1", "x://near.org/", "x://far.org/a#b", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[4], urls[3]), (urls[1], urls[5])], "source string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge(pages, links, rules).collect()}
    assert found == {
        0: ("www.example.com", "/en/x", "example.com/en/", "block"), 1: ("example.com", "/de", "com/", "allow"),
        2: ("notexample.com", "/en/", "com/", "allow"), 3: ("bad.net", "/1", "bad.net/", "block"),
        4: ("near.org", "/", None, "block"), 5: ("far.org", "/a", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
    }


def test_distrust_reaches_far_hosts(spark):
    urls = ["x://bad.net/", *[f"x://h{i}.org/" for i in range(1, 16)]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(list(zip(urls[1:], urls, strict=False)), "source string, target string")
    assert {r.verdict for r in link_trust.judge(pages, links, [("block", "bad.net/")]).collect()} == {"block"}
