"""Mix sources to target weights by pivotal dependent rounding.

A source's target over its size is the expected number of copies of each of its
documents. Whole copies are taken outright. The fractions are rounded in pairs:
words move at random from one document's expectation to the other's until one of
the two is settled, so a source's total stays the same. Each block of documents
leaves one unsettled rest; the rests are rounded against each other in a tree of
ever fewer blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.tables import RunTables

#: Documents of one source that one task rounds against each other.
BLOCK_ROWS = 2_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, a table of one row for each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. A target stops at ``most_repeats`` times its source's
    size; the excess goes to the other sources by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    per_weight = 0.0
    while True:  # each turn caps one more source at least, or ends
        full = F.col("most") <= F.col("weight") * per_weight
        total, capped, open_weight = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not total or not open_weight or (total - capped) / open_weight <= per_weight * (1 + 1e-12):
            break
        per_weight = (total - capped) / open_weight
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * per_weight).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    most_repeats: float = 3.0,
    text_column: str = "text",
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document enters a mix with the given source weights.

    Sizes are words (runs of non-blanks); :func:`source_targets` sets the targets.
    Returns, for each row of ``docs``, its id, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (``size`` times ``copies``). The words taken from a
    source differ from its target by half a document at most. The same rows give
    the same mix in every run.

    A null source is a source of its own. Null and blank texts have size 0 and no
    copies. Rows that repeat an id are rounded each for itself. Other columns are
    ignored. An empty table gives an empty result.
    """
    tables = RunTables(docs.sparkSession, "mix_sources")
    size = F.coalesce(F.regexp_count(text_column, F.lit(_WORD)), F.lit(0)).cast("long")
    rows = tables.save(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = tables.save(sources, "sources")
    targets = source_targets(sources.drop("documents"), weights, most_repeats)
    wanted = tables.save(
        sources.drop("source_size").withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"),
        "targets",
    )

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9)
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    level = rows.join(wanted, F.col("of").eqNullSafe(F.col("source"))).select(
        "id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, whole).otherwise(0).alias("copies"),
        F.when(F.col("size") > 0, F.greatest(ratio - whole, F.lit(0.0)) * F.col("size")).otherwise(0.0).alias("open_words"),
        F.pmod(F.xxhash64("id"), blocks).alias("block"),
    )
    most_blocks = (sources.agg(F.max("documents")).first()[0] or 0) // BLOCK_ROWS + 1
    settled = None
    while True:
        last = most_blocks == 1
        rounded = tables.save(
            level.groupBy("source", "block").applyInPandas(lambda block: _round_block(block, seed, last), level.schema), "rounded"
        )
        done = rounded if last else rounded.where("open_words = 0")
        settled = done if settled is None else settled.union(done)
        if last:
            break
        level = rounded.where("open_words > 0").withColumn("block", F.floor(F.col("block") / BLOCK_ROWS))
        most_blocks = (most_blocks - 1) // BLOCK_ROWS + 1
    return settled.select(
        F.col("id").alias(id_column), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def _round_block(block: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Settle all documents of a block but one, or all if ``last``.

    Larger documents come first, so the one that is left tends to be small.
    """
    block = block.sort_values(["size", "id"], ascending=[False, True], kind="stable", ignore_index=True)
    sizes, open_words, copies = block["size"].tolist(), block["open_words"].tolist(), block["copies"].tolist()
    fractional = [i for i, words in enumerate(open_words) if words > 0]
    draws = np.random.default_rng([seed, int(block["block"].iloc[0]), len(block)]).random(len(fractional)).tolist()
    left = None
    for i, draw in zip(fractional, draws, strict=True):
        if left is None:
            left = i
            continue
        a, b = open_words[left], open_words[i]
        up, down = min(sizes[left] - a, b), min(a, sizes[i] - b)
        move = up if draw * (up + down) < down else -down
        after = {left: a + move, i: b - move}
        left = None
        for j, words in after.items():
            if words < 1e-6 * sizes[j]:
                words = 0.0
            elif words > (1 - 1e-6) * sizes[j]:
                words, copies[j] = 0.0, copies[j] + 1
            else:
                left = j
            open_words[j] = words
    if last and left is not None:
        copies[left] += int(2 * open_words[left] >= sizes[left])
        open_words[left] = 0.0
    return block.assign(open_words=open_words, copies=copies)
