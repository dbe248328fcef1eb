"""From raw documents to training pieces: filter, deduplicate, trim, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; its result
is saved before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import near_duplicates, piece_encoder, repeated_spans, source_mix, weak_labels
from riskgrid.llm.queries import WORD
from riskgrid.llm.storage import written


# Rows that go to a Python worker at once.  Texts are long: Spark's own 10,000 would fill
# tens of megabytes on both sides.
BATCH_ROWS = 1000
# Bytes from which a repeated string is cut: 50 words of three letters with their spaces, so
# that passages of more than 50 words are found unless their words are shorter still.
PASSAGE = 200


def spare(spark: SparkSession) -> None:
    """Keep memory and disk low: small batches for Python, and no shuffle files of finished steps."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def folded(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` as its text, the ``used`` columns and one column that holds all others and these,
    so that no result of an operator takes the place of a document's own column."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_own")
    return docs.select(*used, own, "text")


def unfolded(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select("_own.*", "text").select(*[f"`{c}`" for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the weak-label classifier rejects."""
    spare(spark)
    return unfolded(weak_labels.classify(folded(docs)).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    spare(spark)
    return near_duplicates.one_of_each(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    spare(spark)
    rows = repeated_spans.without_repeats(folded(docs, "doc_id"), PASSAGE, -(-2 * PASSAGE // 3), with_text=True)
    cut = unfolded(rows, docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document that is taken n times has n rows."""
    spare(spark)
    sized = folded(docs, "doc_id", "source").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    times = (F.col("taken") / F.col("size")).cast("int")
    taken = source_mix.mix_by_weight(sized).where("taken > 0")
    return unfolded(taken.withColumn("_n", F.explode(F.sequence(F.lit(1), times))), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Spell the texts in vocabulary pieces."""
    spare(spark)
    return piece_encoder.encode(docs, piece_encoder.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
