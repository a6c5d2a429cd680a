"""From raw documents to an encoded training corpus, stage by stage.

Each stage reads the documents that the one before has kept, written as Parquet in between. All but
the last return the columns of ``documents``; the last returns the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktrace.llm import mixing, near_duplicates, quality_rules, secret_scan, sentencepiece_codec
from worktrace.llm.jobs import text_form
from worktrace.session import read_table, scratch_path


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id has a kept row in ``verdicts``; rows without a doc_id stay."""
    dropped = verdicts.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept AND doc_id IS NOT NULL")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _only(docs, quality_rules.quality_rules(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, told by runs of five words; of rows that repeat its doc_id, one stays."""
    return _only(docs, near_duplicates.near_duplicates(docs, words=5)).dropDuplicates(["doc_id", "text"])


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets that look live replaced."""
    return secret_scan.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by target weights: each as often as its source's budget asks for."""
    plan = mixing.mix_sources(docs, text_form()).groupBy("doc_id").agg(F.max("epochs").alias("epochs"))
    used = docs.join(plan.where("epochs > 0").withColumnRenamed("doc_id", "used_doc"), F.expr("doc_id <=> used_doc"))
    return used.withColumn("epochs", F.explode(F.expr("sequence(1, epochs)"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with its language and source."""
    return sentencepiece_codec.encode_texts(docs, sentencepiece_codec.load_model(), ("doc_id", "lang", "source"))


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_copies),
    ("secret scan", redact),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
