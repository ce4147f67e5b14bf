"""Word splitting, word hashes and shingle sets over Arrow text columns.

Texts are handled as the UTF-8 bytes of a whole slice of rows at once: a word is
a run of bytes that a :class:`WordRule` counts as word bytes, and its 64-bit hash
is a polynomial over those bytes. Equal words have equal hashes; different words
collide with a probability of about 2**-63.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRule:
    """Which bytes belong to words, with A-Z read as a-z."""

    def __init__(self, is_word: np.ndarray):
        code = np.arange(256)
        folded = np.where((code >= 65) & (code <= 90), code + 32, code)
        values = mix(folded.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
        self.is_word = is_word[folded]
        self.values = np.where(self.is_word, values, np.uint64(0))


_CODE = np.arange(256)
#: Runs of anything but blanks: ``[^\x20\x09-\x0D]+``.
UNSPACED = WordRule(~((_CODE == 32) | ((_CODE >= 9) & (_CODE <= 13))))
#: Runs of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC = WordRule(((_CODE >= 48) & (_CODE <= 57)) | ((_CODE >= 97) & (_CODE <= 122)) | (_CODE >= 128))

_powers: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Words:
    """The words of some texts: ``hashes`` in text order; those of text ``i``
    lie from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        self.hashes, self.first = hashes, first
        self.counts = np.diff(first)

    @classmethod
    def of(cls, texts: pa.Array, rule: WordRule) -> Words:
        """Split an array of texts; a null is an empty text."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return cls(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
        inside = rule.is_word[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        breaks = offsets[:-1][offsets[:-1] < len(data)]
        opens[breaks] = inside[breaks]
        starts = np.flatnonzero(opens)
        up, down = power_tables(len(data))
        hashes = np.add.reduceat(rule.values[data] * up[: len(data)], starts) if len(starts) else np.empty(0, np.uint64)
        return cls(mix(hashes * down[starts]), np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in ``column`` take ``SLICE_BYTES`` at most, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each place on, as far as there are that many."""
    value = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        value = mix(value * _MULTIPLIER + words[i : i + len(value)])
    return value


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``width`` words, ascending, and where each text's begin.

    A text with fewer words has its whole word sequence as its only run; one
    without words has none.
    """
    runs = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    stop = words.first[text + 1]
    value = np.zeros(len(at), np.uint64)
    for _ in range(width):
        inside = at < stop
        word = words.hashes[np.where(inside, at, 0)] if len(words.hashes) else value
        value = np.where(inside, mix(value * _MULTIPLIER + word), value)
        at = at + 1
    sets, sizes = [], np.zeros(len(runs), np.int64)
    for i in np.flatnonzero(runs):
        own = np.sort(value[first[i] : first[i + 1]])
        own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        sets.append(own)
        sizes[i] = len(own)
    return np.concatenate(sets) if sets else value[:0], np.concatenate([[0], np.cumsum(sizes)])
