"""Near-duplicate documents by one-permutation MinHash.

One hash of each word shingle serves all signature slots: its top bits choose
the slot and the smallest hash in a slot is kept. An empty slot borrows from a
filled slot that a hash of the slot's number and of the attempt picks, so each
slot still agrees between two texts with the probability of their similarity.
Bands of slots make buckets. A bucket of many texts gives a star: one link
candidate from each text to the bucket's most central text, never all pairs.
Buckets that still hold several groups are searched by rare shingles: two similar
texts share one of the few that come first when each set is put in order of
frequency. Candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.components import connected_components
from ticketflow.llm.tables import RunTables, join_hot_keys
from ticketflow.llm.words import UNSPACED, Words, mix, shingle_sets, slices

SLOT_BITS = 7
SLOTS = 1 << SLOT_BITS
#: Signature slots in a band. Texts with a similarity of 0.8 share none of the 32 bands with a probability under 1e-7.
BAND_SLOTS = 4
#: Times that a bucket's texts are compared with one of them.
STARS = 2
#: Texts with the same rare shingle that one task compares with the others that have it.
HOLDERS = 500


def near_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    words: int = 5,
    similarity_percent: int = 80,
) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Two documents are linked if their shingle sets share at least
    ``similarity_percent`` of their union. Words are runs of non-blanks with A-Z
    in lower case; a text with fewer than ``words`` words has its whole word
    sequence as its one shingle.

    Returns ``doc_id`` (under the name of ``id_column``), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for that smallest id) for each row of ``docs``; other columns are ignored. A
    text that is null, empty or blank has no shingles and is linked with
    nothing. Rows that repeat an id are each judged by their own text. A row
    without an id is grouped like any other but only stays, with a null
    ``component_id``, if no row of its group has one. An empty table gives an
    empty result.
    """
    tables = RunTables(docs.sparkSession, "near_duplicates")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signatures = tables.save(_signatures(source, words).withColumn("row", F.monotonically_increasing_id()), "signatures")

    # Texts with the same shingle set are one class, represented by one of its rows.
    classes = signatures.where("n_shingles > 0").groupBy("set_a", "set_b")
    classes = tables.save(classes.agg(F.min("row").alias("node"), F.min("id").alias("least_id"), F.count("*").alias("copies")), "classes")
    members = tables.save(_shared_buckets(signatures.join(classes.select(F.col("node").alias("row")), "row", "left_semi")), "buckets")

    nodes = classes.join(members.select("node").distinct(), "node", "left_semi")
    wanted = signatures.join(nodes.select(F.col("node").alias("row")), "row", "left_semi").select(F.col("id").alias("wanted"))
    texts = source.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = _sets(texts, words).join(nodes, ["set_a", "set_b"]).select("node", "shingles").dropDuplicates(["node"])
    components = _components(members, tables.save(sets, "sets"), similarity_percent, tables)

    least = components.join(classes.select("node", "least_id"), "node")
    first = least.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = classes.join(components.join(first, "component"), "node", "left")
    named = named.select("set_a", "set_b", "copies", F.when(F.col("component").isNull(), F.col("least_id")).otherwise(F.col("component_id")).alias("component_id"))
    found = join_hot_keys(signatures.drop("bands"), tables.save(named, "components"), ["set_a", "set_b"], "copies", "row")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _signatures(source: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(Words.of(batch.column("text"), UNSPACED), width)
            bands = band_keys(signature(values, first))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(first)),
                    *_set_keys(values, first),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.reshape(-1).view(np.int64))
                    ),
                ],
                ["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return source.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _set_keys(values: np.ndarray, first: np.ndarray) -> list[pa.Array]:
    """Two numbers for each text, ``set_a`` and ``set_b``, that are equal for equal shingle sets only."""
    return [pa.array(_sums(mix(values ^ np.uint64(seed)), first).view(np.int64)) for seed in (0, 0x5851F42D4C957F2D)]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def signature(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` minima for each text; a text without shingles keeps the largest number everywhere."""
    rows = len(first) - 1
    slots = np.full(rows * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    filled = np.zeros(rows * SLOTS, bool)
    place = np.repeat(np.arange(rows), np.diff(first)) * SLOTS + (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    opens = np.flatnonzero(np.diff(place, prepend=-1))
    slots[place[opens]] = values[opens]  # values ascend within a text, so the first of a slot is its smallest
    filled[place[opens]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(first) > 0, SLOTS))
    attempt = 0
    while len(empty):
        attempt += 1
        pick = mix((empty % SLOTS + SLOTS * attempt).astype(np.uint64)) >> np.uint64(64 - SLOT_BITS)
        donor = empty - empty % SLOTS + pick.astype(np.int64)
        found = filled[donor]
        slots[empty[found]] = slots[donor[found]]
        empty = empty[~found]
    return slots.reshape(rows, SLOTS)


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; equal keys mean equal bands at the same place."""
    bands = slots.reshape(len(slots), SLOTS // BAND_SLOTS, BAND_SLOTS)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_SLOTS):
        key = mix(key * np.uint64(0xD1B54A32D192ED03) + bands[:, :, i])
    return key


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """``(bucket, node, n_shingles, size)`` for each bucket that holds more than one text."""
    rows = signatures.select(F.col("row").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "bucket").select("bucket", "node", "n_shingles", "size")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(Words.of(batch.column("text"), UNSPACED), width)
            shingles = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*_set_keys(values, first), shingles], ["set_a", "set_b", "shingles"])

    return texts.mapInArrow(run, "set_a long, set_b long, shingles array<long>")


def _components(members: DataFrame, sets: DataFrame, percent: int, tables: RunTables) -> DataFrame:
    """``(node, component)`` of all texts with a similar one, by links that connect all similar texts of a bucket.

    First every text is compared with the text of its bucket that shares the
    most buckets with others, then, unless both have a hub in common by now, with
    another one. This joins most of a large group at little cost. Where a bucket
    still holds several components, :func:`_rare_pairs` finds all links between them.
    """
    central = members.groupBy("node").agg((-F.sum("size")).alias("rank"))
    known = members.withColumn("near", F.col("node"))
    links = None
    for turn in range(STARS):
        order = known.join(central, "node") if turn == 0 else known.withColumn("rank", F.xxhash64("node", F.lit(turn)))
        hubs = order.groupBy("bucket").agg(F.min(F.struct("rank", "node", "n_shingles", "near")).alias("hub"))
        pairs = (
            known.join(hubs, "bucket")
            .where("near <> hub.near")
            .where(100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles"))
            .select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
            .distinct()
        )
        new = tables.save(_similar(pairs, sets, percent), "confirmed")
        links = new if links is None else links.union(new)
        hub = new.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("hub"))
        known = members.join(hub, "node", "left").withColumn("near", F.coalesce("hub", "node")).drop("hub")
    found = connected_components(links, tables).select(F.col("id").alias("node"), F.col("component_id").alias("component"))

    known = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    texts = tables.save(known.join(mixed, "bucket", "left_semi").select("node", "component").distinct(), "mixed")
    if texts.isEmpty():
        return found
    more = tables.save(_similar(tables.save(_rare_pairs(texts, sets, percent, tables), "pairs"), sets, percent), "confirmed")
    if more.isEmpty():
        return found
    # The new links join whole components, so only those are searched.
    joined = connected_components(more.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")), tables)
    alone = more.select(F.explode(F.array(F.struct(F.col("component_a").alias("node")), F.struct(F.col("component_b").alias("node")))).alias("n")).select("n.node")
    every = found.union(alone.distinct().join(found, "node", "left_anti").select("node", F.col("node").alias("component")))
    whole = every.join(joined.select(F.col("id").alias("component"), F.col("component_id").alias("whole")), "component", "left")
    return tables.save(whole.select("node", F.coalesce("whole", "component").alias("component")), "joined")


def _rare_pairs(texts: DataFrame, sets: DataFrame, percent: int, tables: RunTables) -> DataFrame:
    """Pairs ``(a, b)`` of different components, among them all similar ones, of ``texts(node, component)``.

    With every set in the same order, rarest shingle first, the first shingle
    that two similar texts share leaves enough of both sets behind it for the
    overlap they need. So only the first shingles of a set are joined.
    """
    held = texts.join(sets, "node").select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = tables.save(held, "shingles")
    spread = held.groupBy("shingle").agg(F.count("*").alias("holders"), (F.min("component") < F.max("component")).alias("links"))
    order = Window.partitionBy("node").orderBy("holders", "shingle")
    first = held.join(spread, "shingle").withColumn("place", F.row_number().over(order) - 1)
    first = first.where("links").where(100 * (F.col("n") - F.col("place")) >= percent * F.col("n"))
    first = tables.save(first.withColumn("parts", F.ceil(F.col("holders") / HOLDERS).cast("int")).drop("holders", "links"), "first-shingles")

    # The holders of a frequent shingle are dealt out to parts; each part meets all larger texts that hold it.
    small = first.where((100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n"))
    small = small.select("shingle", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), F.struct("node", "component", "n", "place").alias("a"))
    large = first.select("shingle", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.struct("node", "component", "n", "place").alias("b"))
    most = F.least(F.expr("a.n - a.place"), F.expr("b.n - b.place"))
    return (
        small.join(large, ["shingle", "part"])
        .where("a.component <> b.component and (a.n < b.n or a.n = b.n and a.node < b.node)")
        .where((100 + percent) * most >= percent * F.expr("a.n + b.n"))
        .selectExpr("a.node a", "b.node b", "a.component component_a", "b.component component_b")
        .distinct()
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose texts ``a`` and ``b`` are similar."""
    both = pairs.join(sets.select(F.col("node").alias("a"), "shingles"), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("others")), "b")
    common, total = F.size(F.array_intersect("shingles", "others")), F.size("shingles") + F.size("others")
    both = both.select(*pairs.columns, common.alias("common"), total.alias("total"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select(*pairs.columns)
