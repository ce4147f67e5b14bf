"""Token ids of documents in files, compressed one document at a time.

A folder of token files holds three Parquet tables:

- ``shards``: token ids as little-endian unsigned 32-bit integers, each document
  a Zstandard frame of its own. A shard has the frames of consecutive documents
  one after another and an index of their ids, lengths and places, so one short
  document is read without unpacking its neighbours.
- ``dictionary``: the Zstandard dictionary that all frames share, and its SHA-256
  hash, which each shard repeats.
- ``parts``: how many ids stand before those of each part of the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.pieces import KnownPieces
from ticketflow.llm.tables import hash_share
from ticketflow.llm.tokens import byte_bpe
from ticketflow.llm.words import slices

#: Compressed bytes after which a shard ends; one long document may take more.
SHARD_BYTES = 4 << 20
#: Documents that the dictionary is trained on, the most bytes of ids taken of each, and the dictionary's size.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, DICTIONARY_BYTES = 1_000, 8 << 10, 64 << 10
LEVEL = 3

_SHARDS = (
    "part int, shard int, before long, n_ids long, first_doc long, last_doc long, "
    "dictionary string, doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary"
)


@lru_cache(maxsize=4)
def _known(tokenizer: str) -> KnownPieces:
    def describe(pieces: list[bytes]) -> tuple[np.ndarray, tuple[np.ndarray]]:
        sizes, ids = byte_bpe(tokenizer).encode(pieces)
        return sizes, (ids,)

    return KnownPieces(describe)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch with the ids of its texts, ``end_id`` behind each text."""
    for batch in slices(batches, "text"):
        sizes, (ids,) = _known(tokenizer).rows(batch.column("text"))
        ends = np.cumsum(sizes)
        ids = np.insert(ids, ends, end_id).astype("<u4")
        stops = (ends + np.arange(1, len(ends) + 1)).tolist()
        yield batch, [ids[a:b].tobytes() for a, b in zip([0, *stops], stops)]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, text_column: str = "text", id_column: str = "doc_id"
) -> None:
    """Encode whole texts and write their ids to the new ``folder``, in ascending order of document ids.

    ``tokenizer`` is the file of a byte-level BPE of the ``tokenizers`` library; the
    string of a special token inside a text becomes that token, as the library does by default. ``end_id``
    follows each document's ids. Documents are dealt out by range of id and
    encoded where they are written. Null ids come first; rows that repeat an id are
    all written, ordered by a hash of their text. A null text counts as empty and
    has ``end_id`` only. Other columns are ignored. An empty table gives files
    without documents.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    dictionary = _train(rows, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary string, data binary").write.parquet(f"{folder}/dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _compressor(dictionary)
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        ids, counts, frames, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            offsets = [0, *accumulate(map(len, frames))]
            row = (part, shard, before, sum(counts), ids[0], ids[-1], digest, ids, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _ARROW)], _NAMES)

        for batch, encoded in _encoded(batches, tokenizer, end_id):
            for doc_id, data in zip(batch.column("id").to_pylist(), encoded):
                frame = pack.compress(data)
                ids.append(doc_id)
                counts.append(len(data) // 4)
                frames.append(frame)
                size += len(frame)
                if size >= SHARD_BYTES:
                    yield close()
                    shard, before = shard + 1, before + sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.withColumn("hash", F.xxhash64("text")).repartitionByRange(parts, "id", "hash").sortWithinPartitions("id", "hash")
    # The frames are compressed already.
    ordered.select("id", "text").mapInArrow(run, _SHARDS).write.option("compression", "uncompressed").parquet(f"{folder}/shards")

    sizes = spark.read.schema(_SHARDS).parquet(f"{folder}/shards").groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect()  # a row for each task
    starts = accumulate((n for _, n in sizes), initial=0)
    spark.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part int, start long").coalesce(1).write.parquet(f"{folder}/parts")


_NAMES = [field.split()[0] for field in _SHARDS.split(", ")]
_ARROW = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of the documents in ``folder``.

    ``ids`` are the bytes of little-endian unsigned 32-bit integers. With ``doc_ids``, only shards that may hold
    those documents are read, and only their frames are unpacked.
    """
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    digest, dictionary = spark.read.parquet(f"{folder}/dictionary").select("dictionary", "data").first()
    dictionary = bytes(dictionary)
    if doc_ids is not None:
        near = F.lit(False)
        for i in doc_ids:
            near = near | ((F.col("first_doc") <= i) & (F.col("last_doc") >= i))
        shards = shards.where(near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = _decompressor(dictionary)
        for batch in batches:
            for row in range(batch.num_rows):
                start, used, ids, counts, offsets, frames = (column[row] for column in batch.columns)
                if used.as_py() != digest:
                    raise ValueError(f"a shard in {folder} was written with another dictionary")
                ids, counts, offsets, data = ids.as_py(), counts.as_py(), offsets.as_py(), memoryview(frames.as_buffer())
                starts = accumulate(counts, initial=start.as_py())
                chosen = [(i, s, n, a, b) for i, s, n, a, b in zip(ids, starts, counts, offsets, offsets[1:]) if doc_ids is None or i in doc_ids]
                for at in range(0, len(chosen), 500):
                    i, s, n, a, b = zip(*chosen[at : at + 500])
                    unpacked = [unpack.decompress(data[x:y]) for x, y in zip(a, b)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(i, pa.int64()), pa.array(s, pa.int64()), pa.array(n, pa.int64()), pa.array(unpacked, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    # One row for each task that wrote the shards.
    placed = shards.join(F.broadcast(spark.read.schema("part int, start long").parquet(f"{folder}/parts")), "part")
    columns = [(F.col("start") + F.col("before")).alias("start"), "dictionary", "doc_ids", "n_tokens", "offsets", "frames"]
    return placed.select(*columns).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _train(rows: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary for documents' ids, trained on a bounded sample of them; empty if there are too few to learn from."""
    total = rows.count()
    sample = rows.where(hash_share("id", "text") < min(1.0, SAMPLE_DOCUMENTS / max(total, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, encoded in _encoded(batches, tokenizer, end_id):
            yield pa.RecordBatch.from_arrays([pa.array([data[:SAMPLE_BYTES] for data in encoded], pa.binary())], ["ids"])

    samples = sorted(bytes(row.ids) for row in sample.mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
