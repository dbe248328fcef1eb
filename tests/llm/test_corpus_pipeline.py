"""Each stage of the corpus pipeline, on small documents made up for these tests."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from riskgrid.llm.piece_encoder import Encoder, load_pieces

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, n_bytes int"


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    common = "the of and to in a is that".split()
    words = [pick.choice(common) if pick.random() < 0.4 else "".join(pick.choices("abcdefghilmnorst", k=pick.randint(3, 8))) for _ in range(count)]
    return ". ".join(" ".join(words[i : i + 12]).capitalize() for i in range(0, count, 12)) + "."


def table(spark, texts, sources="ab"):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), f"s{i}", "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def own_columns(rows):
    return all((r["size"], r["kept"], r["n_bytes"]) == (f"s{r['doc_id']}", "own", r["doc_id"]) for r in rows)


def test_classifier_drops_junk_and_keeps_prose(spark):
    junk = ["$$$ *** BUY NOW %% ### " * 40, "click click click here here " * 60]
    docs = table(spark, [prose(i, 150) for i in range(60)] + junk * 10)
    kept = pipeline.keep_good(spark, docs, "").collect()
    assert kept[0].asDict().keys() == set(docs.columns) and own_columns(kept)
    assert {r["doc_id"] for r in kept} >= set(range(57)) and len(kept) < 70


def test_one_of_each_group_of_copies_stays(spark):
    base = prose(1, 200)
    docs = table(spark, [base, base, base + " One more end.", prose(2, 200), None, ""])
    kept = pipeline.drop_near_duplicates(spark, docs, "").collect()
    ids = {r["doc_id"] for r in kept}
    assert own_columns(kept) and len(kept) == 3 and 3 in ids and len(ids & {0, 1, 2}) == 1 and len(ids & {4, 5}) == 1


def shuffle_files(spark):
    kept = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {kept.apply(i).getName() for i in range(kept.length()) if kept.apply(i).getName().startswith("shuffle_")}


def test_finished_steps_leave_no_shuffle_files(spark):
    docs = table(spark, [prose(20, 120), prose(20, 120), prose(21, 120) + " End.", prose(21, 120)])
    before = shuffle_files(spark)
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    # Spark removes them in the background.
    end = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before and kept.count() == 2


def test_passages_of_several_documents_are_cut(spark):
    passage = prose(3, 120)
    docs = table(spark, [prose(4, 30) + passage, passage + prose(5, 30), prose(6, 30)])
    cut = {r["doc_id"]: r for r in pipeline.cut_repeated_spans(spark, docs, "").collect()}
    assert own_columns(cut.values()) and all(r["n_chars"] == len(r["text"]) for r in cut.values())
    assert cut[2]["text"] == prose(6, 30) and all(passage not in cut[i]["text"] and cut[i]["text"] for i in (0, 1))


def test_passages_of_just_over_50_words_are_cut(spark):
    passage = prose(7, 52)
    assert len(passage.split()) == 52 and len(passage) < 400
    docs = table(spark, [f"{prose(8, 90)} 1 {passage} 2 {prose(9, 90)}", f"{prose(10, 90)} 3 {passage} 4", prose(12, 90)])
    cut = {r["doc_id"]: r["text"] for r in pipeline.cut_repeated_spans(spark, docs, "").collect()}
    assert cut == {0: f"{prose(8, 90)} 12 {prose(9, 90)}", 1: f"{prose(10, 90)} 34", 2: prose(12, 90)}


def test_sources_are_repeated_towards_their_weights(spark):
    docs = table(spark, [prose(i, 60) for i in range(300)], "aab")  # b has a third of the words and weighs 2 of 3
    mixed = pipeline.mix(spark, docs, "")
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {"a": pytest.approx(100, abs=2), "b": pytest.approx(200, abs=2)} and own_columns(mixed.collect())
    assert mixed.columns == docs.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files in TOKENIZER_DIR")
def test_all_stages_together(spark, tmp_path):
    texts = [prose(i, 150) for i in range(80)] + [prose(0, 150)] * 5
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    out = pipeline.run(spark, str(tmp_path)).cache()
    assert out.where("not exact").isEmpty() and out.select(F.count_distinct("doc_id")).first()[0] > 40
    decode = Encoder(load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))).decode
    import numpy as np

    assert all(decode(np.array(r["pieces"])) in texts for r in out.limit(20).collect())
