"""From raw documents to a token file: quality rules, near duplicates, benchmark leaks, mixing, encoding.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet`` and
``benchmark.parquet`` and the environment variable TOKENIZER_DIR names the folder of
tokenizer files. Each stage takes all rows that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.mixing import mixed_documents
from gridlens.llm.outliers import quality_verdicts
from gridlens.llm.simhash import near_duplicates
from gridlens.llm.spacedseed import benchmark_leaks
from gridlens.llm.staging import Staging
from gridlens.llm.tokenfile import read_token_blocks, write_token_blocks
from gridlens.session import ensure_utc, new_work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents by id and text, so that rows which share an id but not their text are judged apart."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text", "lang", "source")


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is (``left_semi``) or is not (``left_anti``) among ``keys(key)``."""
    wanted = keys.select(F.col("key.doc_id").alias("i"), F.col("key.hash").alias("h"))
    same = docs["doc_id"].eqNullSafe(wanted["i"]) & (F.xxhash64(docs["text"]) == wanted["h"])
    return docs.join(wanted, same, how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _matching(docs, quality_verdicts(_keyed(docs), id_col="key").where("not kept"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of least id from each near-duplicate group; a row stored twice counts once."""
    groups = near_duplicates(_keyed(docs), id_col="key", shingle=4, distance=4)
    first = _matching(docs, groups.where("key = component_id").select("key").distinct(), "left_semi")
    copy = F.expr("row_number() over (partition by doc_id, xxhash64(text) order by doc_id)")
    return first.select(F.struct(*docs.columns).alias("row"), copy.alias("copy")).where("copy = 1").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _matching(docs, benchmark_leaks(_keyed(docs), benchmark, id_col="key").select("key").distinct(), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, those of small sources up to twice."""
    return mixed_documents(docs, max_repeats=2.0)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token file, as read back from it."""
    path = new_work_dir(spark, "tokens")
    write_token_blocks(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_blocks(spark, path)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token file", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's output is written and read back before the next."""
    ensure_utc(spark)
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, staging.write(stage(spark, docs, sf_dir))
        staging.drop(before)
    return docs
