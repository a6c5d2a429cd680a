"""Ready-made corpus jobs ``(spark, tables_dir) -> DataFrame`` over the Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktrace.llm import (
    collocations,
    language_id,
    merkle_manifest,
    mixing,
    near_duplicates,
    pii,
    quality_rules,
    secret_scan,
    sentencepiece_codec,
    simhash_copies,
    toxicity,
    vector_search,
)
from worktrace.session import read_table


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document belongs to the fold that training must not see."""
    return F.expr(f"coalesce(crc32(CAST(doc_id AS STRING)) % {parts} = {part}, false)")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; profiles are learned without a quarter of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _held_out(4, 2)
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the model is trained without a fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _held_out(5, 0)
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    found = toxicity.score_toxicity(docs, labelled)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return quality_rules.quality_rules(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document kept of each."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def text_form() -> F.Column:
    """The domain of a text where nothing else names one: short form under 2,000 characters, else long form."""
    return F.when(F.length("text") < 2000, "short").otherwise("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, live ones told from copied examples."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used when every domain, language and source gets an equal share."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), text_form())


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and the text they decode to."""
    model = sentencepiece_codec.load_model()
    encoded = sentencepiece_codec.encode_texts(read_table(spark, tables_dir, "documents"), model)
    return sentencepiece_codec.decode_texts(encoded, model)


def document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    field = pii.ChainField(pii.labelled_sentences())
    return pii.find_pii(read_table(spark, tables_dir, "documents"), field)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.usable_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    return vector_search.top_vectors(vectors.where("vec_id % 50 = 0"), vectors)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof of being in the table, and whether it still holds after a loss of line breaks in half of them."""
    damaged = F.expr("CASE WHEN crc32(CAST(doc_id AS STRING)) % 2 = 0 THEN replace(text, '\n', '') ELSE text END")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, tables_dir, "documents")
    return merkle_manifest.prove_rows(docs, columns, "source", "doc_id", {"text": damaged}).drop("path")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents with fingerprints close to it."""
    return simhash_copies.simhash_copies(read_table(spark, tables_dir, "documents"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
