"""The trie of conversations that begin alike, with figures for each of its nodes.

Conversations are sorted by their path, the digests of their turns, and cut into
shards at sampled splitters. All conversations below a node stand side by side,
so a node lies within one shard unless a splitter's own path runs through it.
The trie of the splitters' paths, the skeleton, is sent to every task. A shard
finishes all other nodes by itself while it reads its sorted rows; of skeleton
nodes it gives partial figures, which are then added up over the shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.tables import RunTables, hash_share

#: Sampled conversations for each splitter.
SAMPLE = 20
#: Ids of conversations that end at one skeleton node and go into one row.
ENDS = 50_000
_DIGEST = 16

_NODES = (
    "node long, parent long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, bytes long, shard long, ends string"
)
_OUTPUT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, an array of each turn's digest and text size, from rows ``(conv_id, turn, role, text)``.

    Turns are ordered by number, null first, then by role and text. A null role or text counts as empty. Rows without a
    ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    rows = rows.select("conv_id", F.struct(place.alias("place"), digest.alias("digest"), F.octet_length("text").cast("long").alias("bytes")).alias("turn"))
    path = F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes")))
    return rows.groupBy("conv_id").agg(path.alias("path"))


def regrouped(paths: DataFrame, family: int, shared: Column) -> DataFrame:
    """Give conversations of a family the same beginning.

    Ids from a multiple of ``family`` up to the next are one family. The first ``shared`` turns of each conversation are replaced
    by those of the family's first; none, if it is absent.
    """
    first = paths.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("first_id"), F.col("path").alias("opening"))
    joined = paths.join(first, F.col("conv_id") - F.col("conv_id") % family == F.col("first_id"), "left").withColumn("shared", shared.cast("int"))
    begin = F.coalesce(F.slice("opening", F.lit(1), F.col("shared")), F.slice("path", 1, 0))
    return joined.select("conv_id", F.concat(begin, F.slice("path", F.col("shared") + 1, F.greatest(F.size("path"), F.lit(1)))).alias("path"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``paths``, from the empty one at depth 0.

    ``paths`` has a row for each conversation: ``conv_id`` and ``path`` as :func:`conversation_paths` makes it; a path
    may be empty. The members of a node are the conversations that begin with its
    turns. Returns ``conv_id`` (the smallest member), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in the subtree, itself included), ``saved_tokens`` (text bytes
    in the subtree that are stored once instead of once for each member) and
    ``ends_sha256`` (digest of the ids of the members that end here, in order). An
    empty table gives an empty result.

    A conversation takes about 50 bytes of a task's memory for each turn.
    """
    spark = paths.sparkSession
    tables = RunTables(spark, "prefix_trie")
    path = F.unhex(F.array_join("path.digest", ""))
    rows = tables.save(paths.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("path.bytes").alias("bytes")), "paths")
    splitters = _splitters(rows, int(spark.conf.get("spark.sql.shuffle.partitions")))
    skeleton = {(0, b""): 0}  # (parent node, digest of the turn) -> node; the root is node 0
    for found, _ in splitters:
        node = 0
        for i in range(0, len(found), _DIGEST):
            node = skeleton.setdefault((node, found[i : i + _DIGEST]), len(skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(splitters, key) for key in keys], pa.int32()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _walk(batches, skeleton):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    sharded = rows.mapInArrow(deal, "conv_id long, path binary, bytes array<long>, shard int")
    ordered = sharded.repartition(len(splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
    nodes = tables.save(ordered.mapInArrow(finish, _NODES), "nodes")

    shared = F.broadcast(spark.createDataFrame(_combine(nodes), "node long, " + ", ".join(f"{name} long" for name in _OUTPUT[:-1])))
    inner = nodes.where("node is null").join(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*_OUTPUT)
    return inner.unionByName(_with_ends(shared, nodes).select(*_OUTPUT))


_SCHEMA = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in _NODES.split(", ")])


def _splitters(rows: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Where shards begin: ``(path, conv_id)`` of up to ``shards - 1`` conversations, evenly spread over a bounded sample.

    With the id in it, a path that very many conversations share is cut as well.
    """
    total = rows.count()
    sample = rows.where(hash_share("conv_id") < min(1.0, SAMPLE * shards / max(total, 1)))
    found = sorted((bytes(row.path), row.conv_id) for row in sample.select("path", "conv_id").collect())
    return [found[len(found) * i // shards] for i in range(1, shards)] if len(found) >= shards else found[1:]


class _Node:
    """Figures of a node as far as the rows read so far tell."""

    def __init__(self, number: int | None, depth: int, size: int, conv_id: int):
        self.number, self.depth, self.size, self.conv_id = number, depth, size, conv_id
        self.members = self.children = self.leaves = self.saved = 0
        self.ends = hashlib.sha256() if number is None else []
        self.any_end = False
        #: Finished children, until this node's smallest member is known.
        self.waiting: list[dict] = []


def _walk(batches: Iterator[pa.RecordBatch], skeleton: dict[tuple[int, bytes], int]) -> Iterator[dict]:
    """Rows of ``_NODES``: finished nodes with a null ``node``, and partial figures of skeleton nodes."""
    path, stack, shard = b"", [], None

    def ends_row(node: _Node) -> dict:
        text = ",".join(map(str, node.ends))
        row = {"node": node.number, "shard": shard, "conv_id": node.ends[0], "ends": text}
        node.ends = []
        return row

    def leave(depth: int) -> Iterator[dict]:
        """Close all open nodes deeper than ``depth``."""
        while len(stack) > depth + 1:
            node = stack.pop()
            above = stack[-1] if stack else None
            for child in node.waiting:
                yield child | {"parent_conv_id": node.conv_id}
            if node.number is None:
                node.leaves += not node.children
                node.saved += (node.members - 1) * node.size
                above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
            elif node.ends:
                yield ends_row(node)
            row = {"conv_id": node.conv_id, "depth": node.depth, "n_convs": node.members, "n_children": node.children}
            row |= {"n_leaves": node.leaves, "saved_tokens": node.saved, "parent": above and above.number}
            if node.number is not None:
                yield row | {"node": node.number, "bytes": node.size}
                continue
            row["ends_sha256"] = node.ends.hexdigest()
            if above.number is None:
                above.waiting.append(row)
            else:
                yield row

    for batch in batches:
        for conv_id, new, sizes, number in zip(*(column.to_pylist() for column in batch.columns)):
            common = 0
            if number == shard:
                most = min(len(path), len(new))
                while common < most and path[common : common + _DIGEST] == new[common : common + _DIGEST]:
                    common += _DIGEST
                yield from leave(common // _DIGEST)
            else:
                yield from leave(-1)
                stack, shard = [_Node(0, 0, 0, conv_id)], number
            for i in range(common, len(new), _DIGEST):
                above = stack[-1].number
                inside = None if above is None else skeleton.get((above, new[i : i + _DIGEST]))
                stack.append(_Node(inside, len(stack), sizes[i // _DIGEST], conv_id))
            for node in stack:
                node.members += 1
                node.conv_id = min(node.conv_id, conv_id)
            end, path = stack[-1], new
            if end.number is None:
                end.ends.update(f",{conv_id}".encode() if end.any_end else str(conv_id).encode())
                end.any_end = True
            else:
                end.ends.append(conv_id)
                if len(end.ends) == ENDS:
                    yield ends_row(end)
    yield from leave(-1)


def _combine(nodes: DataFrame) -> list[tuple]:
    """Whole figures of the skeleton's nodes, which are as few as the splitters' turns."""
    parts = nodes.where("node is not null and depth is not null").groupBy("node", "parent", "depth", "bytes")
    sums = parts.agg(F.min("conv_id"), *[F.sum(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    found = {row[0]: list(row[1:]) for row in sums.collect()}
    result = []
    for node in sorted(found, key=lambda n: -found[n][1]):
        parent, depth, size, conv_id, members, children, leaves, saved = found[node]
        leaves += not children
        saved += (members - 1) * size
        above = found.get(parent)
        if above:
            above[5], above[6], above[7] = above[5] + 1, above[6] + leaves, above[7] + saved
        result.append((node, conv_id, depth, above and above[3], members, children, leaves, saved))
    return result


def _with_ends(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``ends_sha256`` to the skeleton's nodes: one digest over the ids from all shards, in their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, done = None, None, []
        for batch in batches:
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node != last:
                    if last is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256(ends.encode())
                else:
                    digest.update(f",{ends}".encode())
        if last is not None:
            done.append((last, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "found"])

    ends = nodes.where("ends is not null").select("node", "shard", "conv_id", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "shard", "conv_id").select("node", "ends")
    none = hashlib.sha256().hexdigest()
    return shared.join(ends.mapInArrow(run, "node long, found string"), "node", "left").withColumn("ends_sha256", F.coalesce("found", F.lit(none)))
