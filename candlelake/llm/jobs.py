"""Runnable jobs ``job(spark, base_dir)`` over the ``documents`` table and its companions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm import (
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    secrets,
    token_store,
    toxicity,
)
from candlelake.session import new_run_dir
from candlelake.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=4)


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the document that stays of each."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document occur in benchmark items, and in which."""
    return decontamination.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without lines that repeat or nearly repeat another one."""
    return line_dedup.dedup_lines(_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str, held_out: int = 0) -> DataFrame:
    """The toxicity of every document, learned from labels without the fifth of documents that is held out."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").select("doc_id", "toxic").where(_fold(5) != held_out)
    # A merge join is what large tables get in any case, and the filter spares the shuffle a fifth of the texts.
    labelled = docs.where(_fold(5) != held_out).join(labels.hint("merge"), "doc_id")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled.select("text", "toxic")))
    return found.select("doc_id", (_fold(5) == held_out).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much closer every document is to those labelled as good than to the whole corpus."""
    docs = _table(spark, base_dir, "documents")
    good = _table(spark, base_dir, "labels").where("quality = 1")
    return lm_scoring.score_documents(docs, good)


def document_languages(spark: SparkSession, base_dir: str, held_out: int = 2) -> DataFrame:
    """The language of every document, learned without the quarter of documents that is held out."""
    docs = _table(spark, base_dir, "documents").withColumn("_held_out", _fold(4) == held_out)
    found = language.identify_languages(docs, language.fit_languages(docs.where("NOT _held_out")))
    return found.select("doc_id", (_fold(4) == held_out).alias("held_out"), "lang_pred", "score", "languages")


def _fold(count: int) -> Column:
    """A document's fold by its id: the CRC-32 of the id as text, modulo ``count``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def token_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to a compressed store and read their places and checksums back."""
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, base_dir, "documents"), path)
    return token_store.read_checksums(spark, path)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), capacity=2048)


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials or card numbers, as ``kind:start:end`` texts, with counts and a digest of the common kinds."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))
    common = secrets.KINDS[:3]
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in common]
    digest = F.sha2(text(F.filter("spans", lambda x: x["kind"].isin(*common))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), text(F.col("spans")).alias("spans"))
