"""Best-fit packing of documents into training sequences.

Which lengths share a sequence depends only on how many pieces there are of
each length. So best-fit runs on the histogram of lengths, at most ``size``
numbers however large the corpus, and yields runs of equal slots. The n-th
piece of a length then takes the n-th slot of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failsight.llm.arrow import arrow_schema, batched, rows, small_batches
from failsight.llm.encoding import pack, shared_encoder
from failsight.session import run_folder


class Run(NamedTuple):
    """Slots for pieces ``rank`` to ``rank + count`` of one length, one in each of ``count`` sequences."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], size: int) -> list[Run]:
    """Place all pieces by best-fit decreasing: each goes where it leaves the least space.

    Sequences filled alike are handled together as a range of numbers.
    """
    runs: list[Run] = []
    free: dict[int, list[tuple[int, int]]] = {}  # free space: ranges of sequences (first, count)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            space = min((s for s in free if s >= length), default=size)
            if space not in free:
                needed = -(-left // (size // length))
                free[size] = [(sequences, needed)]
                sequences += needed
            first, count = free[space].pop()
            each = min(space // length, left)
            filled = min(count, left // each)
            for n in range(each):
                runs.append(Run(length, rank, filled, first, size - space + n * length))
                rank += filled
            left -= each * filled
            if count > filled:
                free[space].append((first + filled, count - filled))
            if not free[space]:
                del free[space]
            if space > each * length:
                free.setdefault(space - each * length, []).append((first, filled))
    return runs


def _pieces(docs: DataFrame, tokenizer_path: str, end_id: int, size: int, with_ids: bool) -> DataFrame:
    """Each document's pieces, numbered by length within their task."""
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long" \
              + ", ids binary" * with_ids
    schema = arrow_schema(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            encoder, end, seen = shared_encoder(tokenizer_path), pack(end_id), Counter()
            task = TaskContext.get().partitionId()
            for doc_id, text in rows(batches):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    part = ids[4 * a:4 * b]
                    yield doc_id, piece, a, b - a, zlib.crc32(part), task, seen[b - a], *[part] * with_ids
                    seen[b - a] += 1
        return batched(pieces(), schema, 500 if with_ids else 5000)

    return small_batches(docs.select("doc_id", "text")).mapInArrow(cut, columns)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024,
                   with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; other columns are ignored) into sequences of at most ``size`` tokens.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's tokens before it), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` (its place there, without gaps) and, if ``with_ids``, ``ids``
    (little-endian unsigned 32-bit). ``end_id`` ends every document; only
    documents longer than ``size`` are cut, the first piece taking the
    remainder. Null and empty texts are a piece of one token. Rows that repeat
    a ``doc_id`` are packed as documents of their own.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'packing')}/pieces"
    # Written once: ranks depend on the order of rows in a task, which a recomputed task may change.
    _pieces(docs, tokenizer_path, end_id, size, with_ids).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_best_fit(histogram, size))
    slots = np.array(runs, "i8").reshape(-1, 5).T
    starts = slots[0] << 44 | slots[1]

    # How many pieces of each length earlier tasks made: a small file for each task, so that ids needn't be joined.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    earlier_path = f"{run_folder(spark, 'packing')}/earlier"
    before.repartition("task").write.partitionBy("task").parquet(earlier_path)

    def made_before(task: int) -> np.ndarray:
        store, root = fs.FileSystem.from_uri(earlier_path)
        found = parquet.read_table(f"{root}/task={task}", columns=["length", "before"], filesystem=store, partitioning=None)
        numbers = np.zeros(size + 1, "i8")
        numbers[found["length"].to_numpy()] = found["before"].to_numpy()
        return numbers

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            task, length, rank = (batch[c].to_numpy() for c in ("task", "length", "rank"))
            tasks = np.unique(task).tolist()
            known = {t: known[t] if t in known else made_before(t) for t in tasks}
            rank = rank + np.stack([known[t] for t in tasks])[np.searchsorted(tasks, task), length]
            at = np.searchsorted(starts, length << 44 | rank, side="right") - 1
            sequence = slots[3][at] + rank - slots[1][at]
            kept = [c for c in batch.schema.names if c not in ("task", "rank")]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(sequence), pa.array(slots[4][at])],
                                  names=[*kept, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = dict(pieces.dtypes)
    return pieces.select(*columns, "task", "rank").mapInArrow(
        place, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", sequence_id long, offset long")
