"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the columns of ``documents``; the last one returns packed
pieces. ``run`` stores every stage's result, so a lost executor or a failed
stage never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.llm.decontamination import find_leaks
from failsight.llm.line_dedup import drop_repeated_lines
from failsight.llm.near_duplicates import near_duplicates
from failsight.llm.packing import pack_documents
from failsight.llm.queries import END_ID, tokenizer_path
from failsight.llm.toxicity import score_toxicity
from failsight.operators.joins import bounded_broadcast
from failsight.session import run_folder
from failsight.sources.tables import table_path

#: Documents that are at least this likely to be toxic go.
TOXIC = 0.7
#: Ids that are broadcast to filter documents; more are joined by a shuffle.
BROADCAST = 1_000_000
#: Benchmark items of fewer words are phrases that any text may hold.
LEAKED_WORDS = 5


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text for ``doc_id``: ids may be missing or shared by different texts."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose ``by_row`` id is in ``rows``; these ids are stored as ``name`` first."""
    path = f"{run_folder(docs.sparkSession, name)}/ids"
    rows.select(F.col("doc_id").alias("_row")).distinct().write.parquet(path)
    gone = bounded_broadcast(docs.sparkSession.read.parquet(path), BROADCAST)
    return docs.join(gone, F.xxhash64(docs["doc_id"], docs["text"]) == gone["_row"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages, as learned from the table ``labels``."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"))
    labels = spark.read.parquet(table_path(sf_dir, "labels")).join(rows, "doc_id")
    scored = score_toxicity(by_row(docs), labels.drop("doc_id").withColumnRenamed("_row", "doc_id"), F.lit(True))
    return without(docs, scored.where(F.col("score") >= TOXIC), "toxic")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that stand in an earlier document or place, and documents of which nothing is left."""
    kept = drop_repeated_lines(docs).where((F.col("dropped_lines") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id come last. Of rows that repeat an id and its text, one stays.
    """
    folder = run_folder(spark, "groups")
    near_duplicates(by_row(docs)).write.parquet(f"{folder}/rows")
    groups = spark.read.parquet(f"{folder}/rows")
    shared = groups.where("doc_id <> component_id").select("component_id").distinct()
    members = groups.join(bounded_broadcast(shared, BROADCAST), "component_id", "left_semi").select("doc_id", "component_id").distinct()
    ids = docs.select(F.xxhash64("doc_id", "text").alias("_row"), F.col("doc_id").alias("id"))
    members.join(ids, F.col("doc_id") == F.col("_row")).drop("_row").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    order = F.struct(F.col("id").isNull(), "id", "doc_id")
    first = members.groupBy("component_id").agg(F.min(order)["doc_id"].alias("first"))
    later = members.join(bounded_broadcast(first, BROADCAST), "component_id").where("doc_id <> first")
    kept = without(docs, later, "near_duplicates")
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    rows = bounded_broadcast(repeated.select(F.col("doc_id").alias("_row")))
    once = kept.join(rows, F.xxhash64(kept["doc_id"], kept["text"]) == rows["_row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated, "repeated").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of at least ``LEAKED_WORDS`` words of the table ``benchmark``."""
    leaks = find_leaks(by_row(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return without(docs, leaks.where(F.col("item_words") >= LEAKED_WORDS), "leaks")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_path(), END_ID)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated lines", drop_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
