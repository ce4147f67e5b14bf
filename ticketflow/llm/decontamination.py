"""Benchmark passages in documents, found by latent semantic retrieval.

Texts are cut into overlapping passages. A randomised SVD of TF-IDF passages
gives a small latent space in which a leaked benchmark item lies close to the
passages that hold it, even if words were changed. Close pairs are then checked
on their words: the longest common subsequence must cover most of the item
within a span of about its length, and where the benchmark has answers, a
paraphrase counts only if the answer is near. Items of a few words are too short
for that and are found where they stand word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.llm.tables import RunTables
from ticketflow.llm.words import ALPHANUMERIC, Words, run_hashes, slices

#: A short passage has 5 cells of 4 words and begins at every cell, a long one has 10 and begins at every second.
CELL_WORDS, SHORT_CELLS, LONG_CELLS = 4, 5, 10
#: Items of fewer words are compared with short passages, others with long ones.
LONG_ITEM_WORDS = 28
#: Longer items are searched by parts of this many words at most.
PART_WORDS = 40
#: Dimensions of the latent space, those more that it is sought in, and the words of a passage that it is fitted on.
DIMENSIONS, SPARE_DIMENSIONS, PASSAGE_WORDS = 64, 32, 40
#: Least cosine of a passage and an item for their words to be compared.
LEAST_COSINE = 0.7
#: Benchmark items that are searched for at once; more are searched block by block.
ITEM_BLOCK = 2_000
#: Words before and after a short item among which its answer must stand, and the fewest words of one without an answer.
ANSWER_REACH, SHORTEST_ITEM = 16, 4

LEAK_COLUMNS = "similarity double, common_share double, first_word long, n_words long, answer_found boolean"


class Leak(NamedTuple):
    row: int
    item_id: int
    similarity: float
    common_share: float
    first_word: int
    n_words: int
    answer_found: bool | None


class ItemIndex:
    """Up to ``ITEM_BLOCK`` benchmark items with their vocabulary and latent vectors."""

    def __init__(self, ids: list[int], texts: list[str], answers: list[str | None], least_share: float, verbatim_share: float):
        self.ids, self.least_share, self.verbatim_share = ids, least_share, verbatim_share
        words, spoken = Words.of(pa.array(texts, pa.string()), ALPHANUMERIC), Words.of(pa.array(answers, pa.string()), ALPHANUMERIC)
        self.vocabulary = np.unique(np.concatenate([words.hashes, spoken.hashes]))
        self._seen = np.zeros(1 << 16, bool)
        self._seen[self.vocabulary & np.uint64(0xFFFF)] = True
        self.items = [self.terms(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
        #: For each word of an item, the bits of the places where it stands.
        self.bits = [_places(terms.tolist()) for terms in self.items]
        self.answers = [self.terms(spoken.hashes[a:b]) for a, b in zip(spoken.first, spoken.first[1:])]
        self.weights = np.ones(len(self.vocabulary), np.float32)
        parts = [(i, part) for i, terms in enumerate(self.items) for part in np.array_split(terms, -(-len(terms) // PART_WORDS))]
        #: For short and for long passages: the items searched with them, and one latent vector for each part of an item.
        self.parts = [[(i, part) for i, part in parts if (len(part) >= LONG_ITEM_WORDS) == long] for long in (False, True)]
        self.queries = [np.empty((0, 0), np.float32)] * 2
        self.latent = np.empty((0, 0), np.float32)

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Places of words in the vocabulary, -1 for others."""
        out = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self._seen[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        found = self.vocabulary[place] == hashes[maybe]
        out[maybe[found]] = place[found]
        return out

    def set_latent(self, latent: np.ndarray) -> None:
        """Set the words' latent vectors and with them those of the items."""
        self.latent = latent
        self.queries = [_unit(_sums(latent, [part for _, part in parts])) for parts in self.parts]

    def passages(self, words: Words, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The sums of their words' vectors for all short and all long passages, each text's first passage, and every word's term."""
        cells = -(-words.counts // CELL_WORDS)
        first = np.concatenate([[0], np.cumsum(cells + (LONG_CELLS - 1))])  # room for passages that pass the text's end
        terms = self.terms(words.hashes)
        placed = np.full((first[-1] + LONG_CELLS, CELL_WORDS), -1, np.int64)
        placed.reshape(-1)[self.places(words, first)] = terms
        known = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])  # -1 is the last row: no known word
        sums = known[placed[:, 0]]
        for i in range(1, CELL_WORDS):
            sums += known[placed[:, i]]
        short = sums[: 1 - SHORT_CELLS].copy()
        for i in range(1, SHORT_CELLS):
            short += sums[i : i + len(short)]
        long = short[: first[-1]] + short[SHORT_CELLS : first[-1] + SHORT_CELLS]
        return short[: first[-1]], long, first, terms

    @staticmethod
    def places(words: Words, first: np.ndarray) -> np.ndarray:
        """The place of every word if the cells lie one after the other."""
        return np.arange(len(words.hashes)) + np.repeat(first[:-1] * CELL_WORDS - words.first[:-1], words.counts)

    def leaks(self, texts: pa.Array) -> Iterator[Leak]:
        """The best match of each item in each text that holds it."""
        words = Words.of(texts, ALPHANUMERIC)
        short, long, first, terms = self.passages(words, self.latent)
        near: dict[tuple[int, int], list[tuple[int, float]]] = {}
        places = self.places(words, first)[terms >= 0] // CELL_WORDS
        known = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=first[-1] + LONG_CELLS))])
        for sums, stride, size, queries, parts in zip((short, long), (1, 2), (SHORT_CELLS, LONG_CELLS), self.queries, self.parts):
            if not len(sums) or not len(parts):
                continue
            items = np.array([i for i, _ in parts])
            # A passage that holds enough of an item has at least that many words of the benchmark.
            least_known = int(self.least_share * min(size * CELL_WORDS, *(len(part) for _, part in parts)))
            cells = np.arange(0, len(sums), stride)
            cells = cells[known[cells + size] - known[cells] >= least_known]
            sums = sums[cells]
            lengths = np.sqrt(np.einsum("ij,ij->i", sums, sums)) * LEAST_COSINE
            step = max(1, 8_000_000 // len(parts))
            for start in range(0, len(sums), step):
                products, least = sums[start : start + step] @ queries.T, lengths[start : start + step, None]
                passage, query = np.nonzero((products >= least) & (least > 0))
                cosine = products[passage, query] / least[passage, 0] * LEAST_COSINE
                cell = cells[passage + start]
                text = np.searchsorted(first, cell, "right") - 1
                place = cell - first[text]
                for t, i, c, v in zip(text.tolist(), items[query].tolist(), place.tolist(), cosine.tolist()):
                    near.setdefault((t, i), []).append((c, v))
        for (t, i), found in near.items():
            own = terms[words.first[t] : words.first[t + 1]]
            if best := self._confirm(i, own, found):
                yield Leak(t, self.ids[i], *best)

    def _confirm(self, i: int, text: np.ndarray, found: list[tuple[int, float]]) -> tuple | None:
        n, places, best = len(self.items[i]), self.bits[i], None
        span, cosine, cells = n + n // 4 + 1, max(value for _, value in found), sorted(cell for cell, _ in found)
        # Neighbouring passages are one region: it is checked as a whole, and only then span by span.
        breaks = [0, *(k for k in range(1, len(cells)) if cells[k] - cells[k - 1] > LONG_CELLS), len(cells)]
        for opens, closes in zip(breaks, breaks[1:]):
            start = max(0, cells[opens] * CELL_WORDS - n)
            region = text[start : (cells[closes - 1] + LONG_CELLS) * CELL_WORDS + n].tolist()
            if _common(places, n, region) < self.least_share * n:
                continue
            for at in range(0, max(1, len(region) - span + 1 + n // 8), max(1, n // 8)):
                share = _common(places, n, region[at : at + span]) / n
                if share >= self.least_share and (best is None or share > best[1]):
                    best = (cosine, share, start + at, len(region[at : at + span]))
        if best is None:
            return None
        answer, near = self.answers[i], None
        if len(answer):
            around = text[max(0, best[2] - 2 * n) : best[2] + best[3] + 2 * n]
            near = _holds(around, answer)
            if not near and best[1] < self.verbatim_share:
                return None
        return (*best, near)


class ShortItems:
    """Benchmark items of a few words, found where all their words stand in a row.

    An item with an answer also needs the answer near by. Without one, items of fewer than
    ``SHORTEST_ITEM`` words are left out, as such phrases are everyday language.
    """

    def __init__(self, ids: list[int], texts: list[str], answers: list[str | None]):
        words, spoken = Words.of(pa.array(texts, pa.string()), ALPHANUMERIC), Words.of(pa.array(answers, pa.string()), ALPHANUMERIC)
        #: By number of words: the items' ids and answers under the hash of their words.
        self.items: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
        for i, n in enumerate(words.counts.tolist()):
            answer = spoken.hashes[spoken.first[i] : spoken.first[i + 1]]
            if n >= (1 if len(answer) else SHORTEST_ITEM):
                key = int(run_hashes(words.hashes[words.first[i] : words.first[i + 1]], n)[0])
                self.items.setdefault(n, {}).setdefault(key, []).append((ids[i], answer))

    def leaks(self, texts: pa.Array) -> Iterator[Leak]:
        """The first match of each item in each text that holds it."""
        words, found = Words.of(texts, ALPHANUMERIC), set()
        for n, items in self.items.items():
            runs = run_hashes(words.hashes, n)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            rows = np.searchsorted(words.first, at, "right") - 1
            inside = at + n <= words.first[rows + 1]
            for start, row in zip(at[inside].tolist(), rows[inside].tolist()):
                for item, answer in items[int(runs[start])]:
                    opens, closes = words.first[row], words.first[row + 1]
                    sides = words.hashes[max(opens, start - ANSWER_REACH) : start], words.hashes[start + n : min(closes, start + n + ANSWER_REACH)]
                    near = any(_holds(side, answer) for side in sides) if len(answer) else None
                    if near is not False and (row, item) not in found:
                        found.add((row, item))
                        yield Leak(row, item, 1.0, 1.0, int(start - opens), n, near)


def _holds(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether the words of ``run`` stand in a row in ``words``."""
    return len(words) >= len(run) and bool((np.lib.stride_tricks.sliding_window_view(words, len(run)) == run).all(axis=1).any())


def _sums(vectors: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """The sum of its words' vectors for each text, given by its terms."""
    return np.stack([vectors[terms].sum(axis=0) for terms in texts]) if texts else np.empty((0, vectors.shape[1]), np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]).astype(np.float32)


def _places(terms: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for place, term in enumerate(terms):
        places[term] = places.get(term, 0) | 1 << place
    return places


def _common(places: dict[int, int], n: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and the item whose words stand at the bits of ``places``."""
    row = full = (1 << n) - 1
    for word in words:
        if word in places:
            match = row & places[word]
            row = ((row + match) | (row - match)) & full
    return n - row.bit_count()


def _fit(docs: DataFrame, index: ItemIndex, documents: int) -> ItemIndex:
    """Set the index's word weights and its latent space from all documents and the items, in one pass over the documents."""
    size = len(index.vocabulary)
    # Few words need no smaller space than their own.
    width = DIMENSIONS + SPARE_DIMENSIONS if size > DIMENSIONS + SPARE_DIMENSIONS else 0
    start = np.random.default_rng(0).choice(np.array([-1, 1], np.int8), (width, size))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word of the items, the documents with it and its row of the passages' Gram matrix times ``start``."""
        count, product = np.zeros(size, np.int64), np.zeros((width, size))
        for batch in slices(batches, "text"):
            words = Words.of(batch.column("text"), ALPHANUMERIC)
            terms = index.terms(words.hashes)
            text = np.repeat(np.arange(len(words.counts)), words.counts)
            seen = np.zeros(len(words.counts) * size if len(words.counts) * size < 1 << 26 else 0, bool)
            pairs = (text * size + terms)[terms >= 0]
            if len(seen):
                seen[pairs] = True
                count += seen.reshape(-1, size).sum(axis=0)
            else:
                count += np.bincount(np.unique(pairs) % size, minlength=size)
            # Passages that follow each other, so that each word counts once.
            first = np.concatenate([[0], np.cumsum(-(-words.counts // PASSAGE_WORDS))])
            passage = (first[text] + (np.arange(len(text)) - words.first[text]) // PASSAGE_WORDS)[terms >= 0]
            terms = terms[terms >= 0]
            for signs, total in zip(start, product):
                total += np.bincount(terms, np.bincount(passage, signs[terms], first[-1])[passage], size)
        found = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(column[found]) for column in (np.arange(size), count, *product)], names)

    names = ["term", "documents", *(f"p{i}" for i in range(width))]
    rows = docs.mapInArrow(read, ", ".join(f"{name} {'long' if i < 2 else 'double'}" for i, name in enumerate(names)))
    # One row for each word of the items at most. The sums are of whole numbers, so their order doesn't matter.
    sums = rows.groupBy("term").agg(*(F.sum(name).alias(name) for name in names[1:])).toArrow()
    found, held, product = sums["term"].to_numpy(), np.zeros(size), np.zeros((size, width))
    held[found] = sums["documents"].to_numpy()
    index.weights = np.log((documents + 1) / (held + 1) + 1).astype(np.float32)
    weights = index.weights[:, None].astype(float)
    if not width:
        index.set_latent(np.diag(index.weights))
        return index
    for i in range(width):
        product[found, i] = sums[f"p{i}"].to_numpy()
    items = np.zeros((size, width))
    for terms, total in zip(index.items, _sums(start.T, index.items)):
        np.add.at(items, terms, total)
    # Items and corpus count alike, so the space has room for both.
    image = weights * (product / max(np.linalg.norm(weights * product), 1e-9) + items / max(np.linalg.norm(weights * items), 1e-9))
    # The leading directions of the weighted matrix, from its product with start / weights (Nystroem's method).
    core = (start / weights.T) @ image
    values, turn = np.linalg.eigh((core + core.T) / 2)
    kept = values > values[-1] * 1e-9
    basis, roots, _ = np.linalg.svd(image @ (turn[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    basis, roots = basis[:, :DIMENSIONS], roots[:DIMENSIONS]
    index.set_latent((weights * basis / np.maximum(roots, roots[0] * 1e-3)).astype(np.float32))
    return index


def item_indexes(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    answer_column: str | None = None,
    least_words: int = 8,
    least_share: float = 0.7,
    verbatim_share: float = 0.9,
) -> Iterator[ItemIndex | ShortItems]:
    """Indexes of all benchmark items, about ``ITEM_BLOCK`` items at a time. Items under ``least_words`` words are :class:`ShortItems`."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    answer = F.lit(None) if answer_column is None else F.col(answer_column)
    items = benchmark.select(
        F.col(item_id_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"), answer.cast("string").alias("answer")
    ).where("item_id is not null and text is not null")
    blocks = items.count() // ITEM_BLOCK + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    documents = texts.count()
    for block in range(blocks):
        rows = sorted(map(tuple, items.where(F.col("block") == block).drop("block").collect()), key=repr)
        counts = Words.of(pa.array([r[1] for r in rows], pa.string()), ALPHANUMERIC).counts
        if short := [r for r, n in zip(rows, counts) if 0 < n < least_words]:
            yield ShortItems(*map(list, zip(*short)))
        if rows := [r for r, n in zip(rows, counts) if n >= least_words]:
            index = ItemIndex(*map(list, zip(*rows)), least_share, verbatim_share)
            yield _fit(texts, index, documents)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", id_column: str = "doc_id", **options
) -> DataFrame:
    """List the benchmark items that documents hold, one row for each document and item.

    Returns the document's id, ``item_id``, the passage's ``similarity`` to the item,
    the ``common_share`` of the item's words found in order, where the match begins
    (``first_word``, from 0) and its length (``n_words``), and ``answer_found``
    (null where the item has no answer). ``options`` are those of
    :func:`item_indexes`. Null and empty texts and items match nothing; rows that
    repeat an id are each searched; other columns are ignored. The driver holds one
    block of items at a time: what is found of them is written before the next is read.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("item_id", T.LongType()), *T.StructType.fromDDL(LEAK_COLUMNS)])
    found, tables = docs.sparkSession.createDataFrame([], schema), RunTables(docs.sparkSession, "leaks")
    for index in item_indexes(docs, benchmark, text_column, id_column, **options):
        found = found.union(tables.save(source.mapInArrow(_searcher(index), schema), "block"))
    return found.withColumnRenamed("id", id_column)


def _searcher(index: ItemIndex | ShortItems):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            leaks = list(index.leaks(batch.column("text")))
            if leaks:
                rows, *rest = zip(*leaks)
                kinds = [pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), *map(pa.array, rest, kinds)], ["id", *Leak._fields[1:]]
                )

    return run


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item. See :func:`find_leaks`."""
    for index in item_indexes(docs, benchmark, text_column, id_column, **options):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex | ShortItems = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_column):
                clean = np.ones(len(batch), bool)
                clean[[leak.row for leak in index.leaks(batch.column(text_column))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
