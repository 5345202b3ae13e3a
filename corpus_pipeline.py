"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. run() applies all stages to the
documents table of a folder and writes every result to the shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.components import settle
from gatehouse.llm.language_id import UNDETERMINED, fit_languages, identify_language
from gatehouse.llm.line_dedup import drop_repeated_lines
from gatehouse.llm.ngram_join import similar_texts
from gatehouse.llm.packing import pack_texts
from gatehouse.llm.repetition import repetition_rules


def keep_judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: Column) -> DataFrame:
    """The documents whose verdict is true, with all their columns, whatever names the judge gives its results."""
    own = docs.select(*[F.col(f"`{c}`").alias(f"own {c}") for c in docs.columns])
    return judge(own).where(verdict).select(*[F.col(f"`own {c}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters or between two languages."""
    model = fit_languages(docs)
    return keep_judged(docs, lambda own: identify_language(own, model, text="own text"),
                       (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous"))


def little_repetition(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return keep_judged(docs, lambda own: repetition_rules(own, text="own text"), F.col("kept"))


def one_of_each_line(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all equal or similar lines, and the documents that still have text."""
    rest = drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    first = similar_texts(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens."""
    return pack_texts(docs)


STAGES = [
    ("language", known_language),
    ("quality", little_repetition),
    ("lines", one_of_each_line),
    ("near copies", one_of_each_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
