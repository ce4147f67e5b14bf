"""How the tokens of two tokenizers line up in the same texts.

Each distinct text is tokenized and aligned once; its pair counts are weighted
by the number of documents that have it, and the measures are joined to those
documents at the end. Both tokenizers see a text with a space before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.pieces import KnownPieces, spans
from ticketflow.llm.tables import RunTables, join_hot_keys
from ticketflow.llm.tokens import byte_bpe, piece_bpe
from ticketflow.llm.words import slices

#: Most frequent token pairs that each task holds in memory (17 bytes each); the other pairs are joined by shuffle.
FREQUENT_PAIRS = 500_000
#: Distinct pieces of text whose alignment a task remembers.
KNOWN_PIECES = 500_000
#: A pair of token ids as one number: the first id times this, plus the second.
PAIR = 1 << 24

_ALIGNED = (
    "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
)


def align_tokens(
    docs: DataFrame, byte_bpe_file: str, piece_bpe_file: str, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and of a sentencepiece BPE (B) in every document.

    Where a token of A and one of B end at the same byte, the two are linked, and
    the text is cut into groups of tokens. A pair of token ids counts as often as
    any document links it. Returns for each row of ``docs`` its id, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that no other
    token of A beats in count for their token of B), ``count_sum`` (the counts of all
    its links) and ``groups_sha256``, a digest of the groups' token ids.

    Texts that are null or empty, or that a tokenizer changes, so that its tokens
    don't spell them, have no tokens: zeros and an empty digest. Rows that repeat
    an id are judged by their own text. Other columns are ignored. An empty table
    gives an empty result.
    """
    tables = RunTables(docs.sparkSession, "token_alignment")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    key = F.unhex(F.sha2("text", 256))
    distinct = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _aligned(batch, _alignments(byte_bpe_file, piece_bpe_file))

    aligned = tables.save(distinct.select(key.alias("key"), "copies", "text").mapInArrow(run, _ALIGNED), "aligned")
    links = aligned.select("copies", F.inline(F.arrays_zip("pairs", "times")))
    counts = links.groupBy("pairs").agg(F.sum(F.col("copies") * F.col("times")).alias("count"))
    counts = tables.save(counts.withColumn("b", F.col("pairs") % PAIR), "counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # a row for each token of B at most
    counts = counts.join(F.broadcast(most), "b").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    measures = _measures(aligned, counts, tables)

    found = join_hot_keys(rows.select("id", key.alias("key")), measures, ["key"], "copies", "id")
    numbers = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return found.select(F.col("id").alias(id_column), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


@lru_cache(maxsize=4)
def _alignments(byte_bpe_file: str, piece_bpe_file: str) -> KnownPieces:
    """For each piece of text, its groups: token pair, numbers of tokens, and token ids as text.

    A piece that the tokens don't spell has one group with the pair -1.
    """
    a, b = byte_bpe(byte_bpe_file, plain_specials=True), piece_bpe(piece_bpe_file)
    a_sizes, b_sizes = (np.array([len(t) for t in side.token_bytes]) for side in (a, b))

    def describe(pieces: list[bytes]) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        found = [side.encode(pieces) for side in (a, b)]
        spelt = np.ones(len(pieces), bool)
        for side, (counts, ids) in zip((a, b), found):
            names, stops = [side.token_bytes[i] for i in ids.tolist()], np.cumsum(counts).tolist()
            spelt &= np.fromiter((b"".join(names[x:y]) == p for x, y, p in zip([0, *stops], stops, pieces)), bool, len(pieces))
        (_, a_ids), (_, b_ids) = ((counts, ids[np.repeat(spelt, counts)]) for counts, ids in found)
        a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        pairs = a_ids[a_last].astype(np.int64) * PAIR + b_ids[b_last]
        a_names, b_names = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        a_stops, b_stops = (a_last + 1).tolist(), (b_last + 1).tolist()
        bounds = zip([0, *a_stops], a_stops, [0, *b_stops], b_stops)
        names = np.empty(len(cuts), object)
        names[:] = [",".join(a_names[i:j]) + "|" + ",".join(b_names[k:m]) for i, j, k, m in bounds]

        lengths = np.array([len(p) for p in pieces], np.int64)
        groups = np.ones(len(pieces), np.int64)
        groups[spelt] = np.diff(np.searchsorted(cuts, np.cumsum(lengths[spelt]), "right"), prepend=0)
        good = np.repeat(spelt, groups)
        columns = []
        for values, other in ((pairs, -1), (np.diff(a_last, prepend=-1), 0), (np.diff(b_last, prepend=-1), 0), (names, "")):
            column = np.full(len(good), other, values.dtype)
            column[good] = values
            columns.append(column)
        return groups, tuple(columns)

    return KnownPieces(describe, KNOWN_PIECES)


def _aligned(batch: pa.RecordBatch, known: KnownPieces) -> pa.RecordBatch:
    """The measures and token pairs of distinct, non-empty texts."""
    texts = pa.array([" " + text for text in batch.column("text").to_pylist()], pa.string())
    groups, (pairs, n_a, n_b, names) = known.rows(texts)
    first = np.cumsum(groups) - groups
    good = np.minimum.reduceat(pairs, first) >= 0
    names, stops = names.tolist(), first + groups
    digests = [
        hashlib.sha256(";".join(names[i:j]).encode()).hexdigest() if ok else ""
        for i, j, ok in zip(first.tolist(), stops.tolist(), good.tolist())
    ]
    text = np.repeat(np.arange(len(groups)), groups)
    kept = good[text]
    text, pairs = text[kept], pairs[kept]
    order = np.lexsort((pairs, text))
    text, pairs = text[order], pairs[order]
    opens = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1])])[: len(text)])
    times = np.diff(np.append(opens, len(text)))
    ends = pa.array(np.searchsorted(text[opens], np.arange(len(groups) + 1)).astype(np.int32))
    n_groups = pa.array(groups * good)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("key"), batch.column("copies"),
            pa.array(np.add.reduceat(n_a, first) * good), pa.array(np.add.reduceat(n_b, first) * good), n_groups, n_groups, pa.array(digests),
            pa.ListArray.from_arrays(ends, pa.array(pairs[opens])), pa.ListArray.from_arrays(ends, pa.array(times)),
        ],
        [field.split()[0] for field in _ALIGNED.split(", ")],
    )


def _measures(aligned: DataFrame, counts: DataFrame, tables: RunTables) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the distinct texts.

    Frequent pairs, which most links have, are looked up in each task; only
    the links of rare pairs are shuffled.
    """
    top = counts.orderBy(F.desc("count"), "pairs").limit(FREQUENT_PAIRS).toArrow().sort_by("pairs")
    pairs, count, best = (top.column(name).to_numpy() for name in ("pairs", "count", "best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            sizes = np.diff(batch.column("pairs").offsets.to_numpy())
            at = np.minimum(np.searchsorted(pairs, held), max(len(pairs) - 1, 0))
            known = pairs[at] == held
            text = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
            np.add.at(sums[0], text[known], (times * best[at])[known])
            np.add.at(sums[1], text[known], (times * count[at])[known])
            ends = pa.array(np.searchsorted(text[~known], np.arange(len(sizes) + 1)).astype(np.int32))
            rest = [pa.ListArray.from_arrays(ends, pa.array(values[~known])) for values in (held, times)]
            columns = {name: batch.column(name) for name in batch.schema.names} | dict(zip(("pairs", "times"), rest))
            yield pa.RecordBatch.from_pydict(columns | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    looked_up = tables.save(aligned.mapInArrow(run, f"{_ALIGNED}, n_best long, count_sum long"), "measures") if len(pairs) else aligned.selectExpr("*", "0L n_best", "0L count_sum")
    rare = looked_up.select("key", F.inline(F.arrays_zip("pairs", "times"))).join(counts, "pairs")
    rare = rare.groupBy("key").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_count"))
    added = looked_up.drop("pairs", "times").join(rare, "key", "left")
    total = {name: F.col(name) + F.coalesce(more, F.lit(0)) for name, more in (("n_best", "more_best"), ("count_sum", "more_count"))}
    return tables.save(added.withColumns(total).drop("more_best", "more_count"), "totals")
