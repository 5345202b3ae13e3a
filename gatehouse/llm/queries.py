"""The text operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.collocations import find_collocations
from gatehouse.llm.cover_tree import similar_vectors
from gatehouse.llm.forced_boundaries import encode_texts
from gatehouse.llm.language_id import fit_languages, fold_of, identify_language
from gatehouse.llm.line_dedup import drop_repeated_lines
from gatehouse.llm.merkle import digest_of, folded, proof_digest, prove_rows
from gatehouse.llm.mixing import mix_sources, source_targets, word_sizes
from gatehouse.llm.ngram_join import similar_texts
from gatehouse.llm.packing import pack_texts
from gatehouse.llm.repetition import repetition_rules
from gatehouse.llm.token_counts import count_tokens
from gatehouse.llm.toxicity import fit_toxicity, score_toxicity
from gatehouse.llm.wrappers import extract_text


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages"), keep=["page_id", "url"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 4096 tokens."""
    return pack_texts(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with one line left of every group of equal or similar lines."""
    return drop_repeated_lines(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return encode_texts(table(spark, folder, "documents"), keep=["doc_id"], digests=True)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_rules(table(spark, folder, "documents"), keep=["doc_id"])


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return similar_vectors(table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document."""
    return count_tokens(table(spark, folder, "documents"), keep=["doc_id"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(table(spark, folder, "documents"), n=3, percent=90)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    sizes = word_sizes(table(spark, folder, "documents"))
    targets = source_targets(sizes)
    taken = mix_sources(sizes, targets).groupBy("doc_id").agg(F.sum("length").alias("taken"))
    shares = targets.select(F.col("source").alias("name"), "source_size", "target")
    return (sizes.join(taken, "doc_id", "left").join(shares, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The words that occur together most often, by language."""
    return find_collocations(table(spark, folder, "documents"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs that every document belongs to the dataset, checked on rows of which a seventh were tampered with."""
    docs = table(spark, folder, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = digest_of([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in names])
    docs = docs.withColumn("changed", F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, changed))
    return (prove_rows(docs, names, keep=["changed"])
            .select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"),
                    folded(F.coalesce("changed", "leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
