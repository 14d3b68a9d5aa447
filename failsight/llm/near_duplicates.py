"""Near duplicates: documents whose word n-grams overlap, grouped by chains of links.

1. One pass over the texts gives each document the hash of its set of
   shingles and a few band keys made of minimum hashes. Documents with equal
   sets form a class and go on as one.
2. Classes that share a band key form candidate groups. With ``BANDS`` and
   ``ROWS`` two sets with a Jaccard index of 0.85 fail to share a key in fewer
   than one of a million cases, of 0.8 in fewer than one of ten thousand.
3. Each group's texts meet in one task, where signature trees find the pairs
   that are similar enough. Groups too large for a task are cut into blocks
   and every pair of blocks meets once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failsight.llm.arrow import arrow_schema, small_batches
from failsight.llm.shingles import find_shingles
from failsight.llm.signature_tree import link_similar
from failsight.llm.words import mix, text_slices
from failsight.operators.components import connected_components
from failsight.operators.joins import bounded_broadcast
from failsight.session import run_folder

BANDS, ROWS = 30, 6
#: Shingles of the sets that one task compares at once.
BLOCK = 4_000_000
#: Candidates (a few numbers each) that are broadcast to pick their texts; more are joined by a shuffle of all texts.
BROADCAST = 500_000


def set_hashes(hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, independent of order."""
    sums = np.append(np.zeros(1, "u8"), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D))))
    return mix(sums[documents[1:]] - sums[documents[:-1]] + np.diff(documents).astype("u8")).view("i8")


def band_keys(hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each set that isn't empty; equal sets have equal keys."""
    factors = np.random.default_rng(11).integers(1, 2**63, (BANDS, ROWS), dtype="u8") * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(documents) - 1, BANDS), "u8")
    for part in range(0, len(keys), 64):  # keeps the hashes in the processor's cache
        own = documents[part:part + 65]
        values, starts = hashes[own[0]:own[-1]], own[:-1] - own[0]
        for band in range(BANDS):
            key = np.full(len(starts), band, "u8")
            for factor in factors[band]:
                key = mix(key + np.minimum.reduceat(values * factor, starts))
            keys[part:part + 64, band] = key
    return keys.view("i8")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` and ``keys``; the last two are null if there are no words or no id."""
    columns = "doc_id long, n_shingles long, set_hash long, keys array<long>"
    schema = arrow_schema(columns)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_slices(batch["text"]):
                found, ids = find_shingles(data, bounds, size), batch["doc_id"].slice(first, last - first)
                counts = np.diff(found.documents)
                full = np.flatnonzero(counts)
                keys = band_keys(found.hashes, np.append(found.documents[full], len(found.hashes)))
                blank = np.asarray(ids.is_null()) | (counts == 0)
                kept = keys[~blank[full]]
                offsets = pa.array(np.append(0, np.cumsum(~blank) * BANDS).astype("i4"),
                                   mask=np.append(blank, False))
                yield pa.record_batch([ids, pa.array(counts), pa.array(set_hashes(found.hashes, found.documents), mask=blank),
                                       pa.ListArray.from_arrays(offsets, pa.array(kept.ravel()))], schema=schema)

    return small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(find, columns)


def _links_in_groups(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the classes of each (``group``, ``first``, ``second``); ``texts`` is dealt and sorted by these."""
    schema = arrow_schema("a long, b long")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(sets: dict[int, tuple[np.ndarray, int]], across: bool) -> pa.RecordBatch:
            names = np.array(list(sets))
            sides = np.array([s for _, s in sets.values()]) if across else None
            found = np.array(link_similar([s for s, _ in sets.values()], percent, sides), "i8").reshape(-1, 2)
            return pa.record_batch([pa.array(names[found[:, 0]]), pa.array(names[found[:, 1]])], schema=schema)

        group, sets = None, {}
        for batch in batches:
            labels = [batch[c].to_pylist() for c in ("group", "first", "second", "block", "set_hash")]
            for first, last, data, bounds in text_slices(batch["text"]):
                found = find_shingles(data, bounds, size)
                own = set_hashes(found.hashes, found.documents)
                for i in range(first, last):
                    *place, block, name = (label[i] for label in labels)
                    if place != group:
                        if len(sets) > 1:
                            yield linked(sets, group[1] != group[2])
                        group, sets = place, {}
                    if own[i - first] == name:  # else another text under the same id
                        a, b = found.documents[i - first:i - first + 2]
                        sets[name] = found.hashes[a:b].copy(), int(block != place[1])
        if len(sets) > 1:
            yield linked(sets, group[1] != group[2])

    return texts.select("group", "first", "second", "block", "set_hash", "text").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``; other columns are ignored) by chains of similar documents.

    Two documents are linked if the Jaccard index of their distinct shingles of
    ``size`` words is at least ``percent`` / 100. Words are runs without ASCII
    white space, A-Z as lower case; a shorter text is one shingle. Returns for
    every row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links reach. Null texts, texts without words and rows without an id
    are linked with nothing. Rows that share an id keep their own shingles.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(shingle_sets(docs, size), "sets")
    classes = stored(sets.where("set_hash is not null").groupBy("set_hash")
                     .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.max("keys").alias("keys")), "classes")
    keyed = classes.select("set_hash", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_hash").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = keyed.join(shared, "key").select(F.col("set_hash").alias("a"), "b").distinct()
    groups = connected_components(candidates).select(F.col("node").alias("set_hash"), F.col("component").alias("group"))

    members = stored(classes.select("set_hash", "doc_id", "n").join(groups, "set_hash"), "members")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.hash("set_hash"), F.col("blocks"))
    dealt = (members.join(blocks, "group").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "set_hash", "group", "block", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second")))
    few = bounded_broadcast(stored(dealt, "dealt"), BROADCAST)
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(few, "doc_id")
             .repartition("group", "first", "second").sortWithinPartitions("group", "first", "second"))
    links = stored(_links_in_groups(texts, size, percent), "links")

    linked = connected_components(links).select(F.col("node").alias("set_hash"), "component")
    named = classes.select("set_hash", "doc_id").join(linked, "set_hash", "left") \
        .withColumn("component", F.coalesce("component", "set_hash"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(smallest, "component").select("set_hash", "component_id")
    return sets.select("doc_id", "n_shingles", "set_hash").join(names, "set_hash", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
