"""Corpus jobs over a dataset folder: each applies one operator with production settings to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.crossparse import identify_languages
from gridlens.llm.divergence import source_divergence
from gridlens.llm.linededup import deduplicate_lines
from gridlens.llm.mixing import mixed_order
from gridlens.llm.ordinal import rate_documents
from gridlens.llm.outliers import quality_verdicts
from gridlens.llm.simhash import near_duplicates
from gridlens.llm.spacedseed import benchmark_leaks
from gridlens.llm.tokenfile import read_token_blocks, write_token_blocks
from gridlens.llm.toxicity import toxicity_scores
from gridlens.llm.unigram import token_counts
from gridlens.llm.wrapper import extract_main_text
from gridlens.session import ensure_utc, new_work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good."""
    labels = _table(spark, base_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return rate_documents(_table(spark, base_dir, "documents"), labels.select("doc_id", grade.alias("grade")), grades=3)


def unigram_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts(_table(spark, base_dir, "documents"), vocabulary or _tokenizer("piece_bpe_32k.model"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality_verdicts(_table(spark, base_dir, "documents"))


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, base_dir, "documents"), shingle=4, distance=4)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document. A quarter of them, by checksum of the id, is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a token file and report each one's place, length and checksum as read back."""
    path = new_work_dir(spark, "tokens")
    write_token_blocks(_table(spark, base_dir, "documents"), path, tokenizer or _tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_blocks(spark, path)


def distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without lines that the corpus has before."""
    return deduplicate_lines(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, base_dir, "pages"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order in which the documents are read when no source repeats more than twice."""
    return mixed_order(_table(spark, base_dir, "documents"), max_repeats=2.0)


def leaked_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return benchmark_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. A third of them, by checksum of the id, is held out from learning."""
    labels = _table(spark, base_dir, "labels")
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    scores = toxicity_scores(_table(spark, base_dir, "documents"), labels.where(checksum != 1))
    return scores.select("doc_id", F.coalesce(checksum == 1, F.lit(False)).alias("held_out"), "score", "predicted", "offending")


def divergent_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(_table(spark, base_dir, "documents"))
