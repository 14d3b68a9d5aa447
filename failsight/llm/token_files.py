"""Token files: a corpus as flat arrays of token ids that training jobs memory-map.

The corpus is sorted by document id and cut into shards. A shard is three flat
little-endian files: ``.tokens`` (unsigned 16- or 32-bit ids, whichever holds
the vocabulary), ``.offsets`` (64-bit, one more than documents) and
``.documents`` (64-bit document ids). ``manifest/`` lists the shards with the
position of their first document and token in the whole corpus, which are
prefix sums of the shards' sizes.

Tasks write under names of their own and the manifest names the files of the
tasks that succeeded, so repeated or lost tasks never mix into the result.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from failsight.llm.arrow import arrow_schema, batched, rows, small_batches
from failsight.llm.encoding import TextEncoder, pack

SHARD = "shard int, name string, width int, documents long, tokens long"
ENCODED = "part int, doc_id long, checksum long, ids binary"
#: Bytes of text whose ids make a shard, more or less.
SHARD_TEXT = 32 << 20
MANIFEST = SHARD + ", first_document long, first_token long"
#: Stands for a null document id in the flat file.
NO_ID = -(2**63)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Write ``docs`` (``doc_id``, ``text``; other columns are ignored) as token files under ``folder``.

    Every row is written, in ascending ``doc_id`` order (nulls first, rows of
    one id by a checksum), with ``end_id`` after its ids. A null or empty text
    is just ``end_id``. An empty table gives a manifest without shards.
    ``folder`` must be storage that every executor reaches.

    Texts are encoded where they are read, and only their ids are sorted. The
    ids' quantiles cut the corpus into shards; an id that fills several is dealt
    out by checksum.
    """
    spark = docs.sparkSession
    schema, encoded_schema = arrow_schema(SHARD), arrow_schema(ENCODED)
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_TEXT + 1
    cuts = docs.agg(F.percentile_approx(known, [n / shards for n in range(1, shards)], 10 * max(shards, 1000))).first()[0] if shards > 1 else []
    width = 2 if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer_path), pack(end_id)
        texts = ((doc_id, encoder.encode(text) + end) for doc_id, text in rows(batches))

        def part(doc_id: int | None, checksum: int) -> int:
            own = NO_ID if doc_id is None else doc_id
            first = bisect_left(cuts or [], own)
            return first + checksum % (bisect_right(cuts or [], own) - first + 1)

        yield from batched(((part(doc_id, crc := zlib.crc32(ids)), doc_id, crc, np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                            for doc_id, ids in texts), encoded_schema, 500)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def written() -> Iterator[tuple]:
            for part, documents in groupby(rows(batches), key=itemgetter(0)):
                name, offsets, ids = uuid.uuid4().hex, [0], []
                with store.open_output_stream(f"{root}/{name}.tokens") as out:
                    for _, doc_id, encoded in documents:
                        out.write(encoded)
                        offsets.append(offsets[-1] + len(encoded) // width)
                        ids.append(NO_ID if doc_id is None else doc_id)
                for kind, values in (("offsets", offsets), ("documents", ids)):
                    with store.open_output_stream(f"{root}/{name}.{kind}") as out:
                        out.write(np.array(values, "<i8").tobytes())
                yield part, name, width, len(ids), offsets[-1]

        yield from batched(written(), schema)

    encoded = small_batches(docs.select("doc_id", "text")).mapInArrow(encode, ENCODED)
    ordered = encoded.repartition("part").sortWithinPartitions("part", "doc_id", "checksum")
    # One row for each shard.
    written = ordered.select("part", "doc_id", "ids").mapInArrow(write, SHARD).collect()
    shards = sorted(written)
    before = [[0, *accumulate(s[size] for s in shards)] for size in ("documents", "tokens")]
    spark.createDataFrame([(*s, d, t) for s, d, t in zip(shards, *before)], MANIFEST) \
        .coalesce(1).write.parquet(f"{folder}/manifest")


class TokenShard:
    """One shard, memory-mapped where its storage is a mounted folder."""

    def __init__(self, folder: str, name: str, width: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.name, self.width = name, width
        self.offsets, self.documents = (np.frombuffer(self._open(k).read_buffer(), "<i8") for k in ("offsets", "documents"))
        self.tokens = self._open("tokens")

    def _open(self, kind: str) -> pa.NativeFile:
        path = f"{self.root}/{self.name}.{kind}"
        return pa.memory_map(path) if isinstance(self.store, fs.LocalFileSystem) else self.store.open_input_file(path)

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, i: int) -> np.ndarray:
        """The token ids of the shard's ``i``-th document."""
        start, end = self.offsets[i:i + 2].tolist()
        self.tokens.seek(start * self.width)
        return np.frombuffer(self.tokens.read_buffer((end - start) * self.width), f"<u{self.width}")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files under ``folder``.

    ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as unsigned 32-bit integers) and, unless
    ``with_ids`` is false, ``ids`` (those bytes).
    """
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("shard").collect()
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    schema = arrow_schema(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for (at,) in rows(batches):
                shard = TokenShard(folder, shards[at].name, shards[at].width)
                for i, doc_id in enumerate(shard.documents.tolist()):
                    ids = shard[i].astype("<u4").tobytes()
                    yield (None if doc_id == NO_ID else doc_id, shards[at].first_token + int(shard.offsets[i]),
                           len(ids) // 4, zlib.crc32(ids), *[ids] * with_ids)
        return batched(documents(), schema, 500 if with_ids else 5000)

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, columns)
