"""Corpus jobs over stored tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.llm.byte_pairs import encode_and_decode
from failsight.llm.centroids import cluster_vectors
from failsight.llm.decontamination import find_leaks
from failsight.llm.line_dedup import drop_repeated_lines
from failsight.llm.near_duplicates import near_duplicates
from failsight.llm.packing import pack_documents
from failsight.llm.personal_data import ADDED, KINDS, find_personal_data, fit_random_field
from failsight.llm.quality import fit_quality, score_quality
from failsight.llm.token_files import read_token_files, write_token_files
from failsight.llm.toxicity import score_toxicity
from failsight.llm.vector_search import nearest_vectors
from failsight.session import run_folder
from failsight.sources.tables import table_path

#: Ends a document in token files and packed sequences.
END_ID = 2


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies and the checksum of its ids."""
    folder = run_folder(spark, "token_files")
    write_token_files(_read(spark, tables_dir, "documents"), folder, tokenizer_path(), END_ID)
    return read_token_files(spark, folder, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1,024 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"), tokenizer_path(), END_ID, with_ids=False)


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for quality; a fifth of the labels is held out to measure accuracy."""
    docs, labels = (_read(spark, tables_dir, t) for t in ("documents", "labels"))
    network = fit_quality(docs, labels, _fold(5) != 0)
    return score_quality(docs, network).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity; a third of the labels is held out to measure accuracy."""
    docs, labels = (_read(spark, tables_dir, t) for t in ("documents", "labels"))
    return score_toxicity(docs, labels, _fold(3) != 1).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    return nearest_vectors(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all documents: counts of well-formed items, their checksum, and all spans."""
    docs = _read(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_random_field(docs))
    well_formed = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda *kinds: F.size(F.filter("found", lambda s: s["kind"].isin(*kinds))).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.sha2(joined(well_formed), 256).alias("base_sha256"),
                        joined("found").alias("spans"), count(*ADDED).alias("n_added"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by chains of near duplicates: 85 % of distinct four-word shingles in common."""
    return near_duplicates(_read(spark, tables_dir, "documents"), size=4, percent=85)


def repeated_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop repeated lines from all documents and tell how many went and what is left."""
    kept = drop_repeated_lines(_read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "dropped_lines", F.length("text").alias("kept_chars"), F.md5("text").alias("text_md5"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, whole or with up to a fifth of their words changed."""
    return find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all embeddings into 40 clusters."""
    return cluster_vectors(_read(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode them again and return checksums of both."""
    return encode_and_decode(_read(spark, tables_dir, "documents"), tokenizer_path(), with_ids=False)
