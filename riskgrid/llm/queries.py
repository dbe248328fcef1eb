"""The corpus jobs over a folder of tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import (
    fill_in_middle,
    hidden_markov,
    near_duplicates,
    piece_encoder,
    prefix_tree_join,
    repeated_spans,
    source_mix,
    spot_signatures,
    storage,
    target_likelihood,
    target_resampling,
    weak_labels,
    zip_archives,
)

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures, score and verdict of every document; documents labelled good and not
    toxic are the trusted target."""
    labels = table(spark, data_dir, "labels")
    trusted = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0))
    return target_likelihood.judge(table(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources by weight takes from every document."""
    docs = table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return source_mix.mix_by_weight(storage.written(sized, "sizes")).select("doc_id", "size", "source_size", "target", "taken", "source")


def encode_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids; the vocabulary defaults to the one in TOKENIZER_DIR."""
    pieces = piece_encoder.load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_encoder.encode(table(spark, data_dir, "documents").select("doc_id", "text"), pieces)


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_spans.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.classes(table(spark, data_dir, "documents").select("doc_id", "text"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return spot_signatures.fingerprints(table(spark, data_dir, "documents").select("doc_id", "text"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is good text, by a classifier trained on heuristic votes."""
    return weak_labels.classify(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a hidden Markov model of the corpus."""
    return hidden_markov.score(table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to ZIP-packed web archives and read back from them."""
    return zip_archives.archived(table(spark, data_dir, "pages")).drop("url")


def resample_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn for it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return target_resampling.resample(docs, table(spark, data_dir, "benchmark"))


def rearrange_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-middle form and of the text rebuilt from it."""
    out = fill_in_middle.transform(table(spark, data_dir, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def link_alike_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document among those with 85 percent of four-word sequences in common."""
    return prefix_tree_join.join(table(spark, data_dir, "documents").select("doc_id", "text"))
