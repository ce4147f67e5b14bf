"""Encode texts piece by piece, and each distinct piece only once.

A piece is a word with the blanks before it. Tokenizers that never put a
character and a space after it into one token encode a text to the tokens of its
pieces, one after another. Words repeat, so most pieces of a text are known
already and only the new ones reach the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from ticketflow.llm.words import mix, power_tables, text_bytes

#: Pieces kept before the memory starts anew.
KNOWN_PIECES = 1_500_000

_CODE = np.arange(256)
_ASCII_BLANK = (_CODE == 32) | ((_CODE >= 9) & (_CODE <= 13)) | ((_CODE >= 28) & (_CODE <= 31))
_BYTE_HASH = mix(_CODE.astype(np.uint64) + np.uint64(257)) | np.uint64(1)


def spans(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size says, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text's start and at each space behind a character that is no blank.

    Blanks beyond ASCII are told by their leading bytes, which a few other
    characters share; no piece begins behind those, which is always allowed.
    """
    space = np.flatnonzero(data == 32)
    space = space[space > 0]
    before, second, third = data[space - 1], data[space - 2], data[space - 3]
    beyond = (second == 0xC2) & ((before == 0x85) | (before == 0xA0))
    beyond |= ((third == 0xE2) & ((second == 0x80) | (second == 0x81))) | ((third == 0xE1) & (second == 0x9A)) | ((third == 0xE3) & (second == 0x80))
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets[:-1]] = True
    opens[space[~(_ASCII_BLANK[before] | beyond)]] = True
    return np.flatnonzero(opens[:-1])


class KnownPieces:
    """The rows that ``describe`` gives for pieces, asked once for each distinct piece.

    ``describe`` takes a list of pieces and returns how many rows each has and
    one or more arrays with the rows of all pieces.
    """

    def __init__(self, describe: Callable[[list[bytes]], tuple[np.ndarray, tuple[np.ndarray, ...]]], most: int = KNOWN_PIECES):
        self._describe, self._most = describe, most
        self._forget()

    def _forget(self) -> None:
        self._keys, self._places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._first, self._sizes, self._columns = np.empty(0, np.int64), np.empty(0, np.int64), None

    def rows(self, texts: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The number of rows of each text, and the rows of all texts, in text order."""
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(len(texts), np.int64), self._describe([])[1]
        up, down = power_tables(len(data))
        keys = mix(np.add.reduceat(_BYTE_HASH[data] * up[: len(data)], starts) * down[starts])
        distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) + len(distinct) > self._most:
            self._forget()
        at = np.searchsorted(self._keys, distinct)
        new = np.flatnonzero(self._keys[np.minimum(at, len(self._keys) - 1)] != distinct) if len(self._keys) else np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], at[new], sample[new], starts, data)
            at = np.searchsorted(self._keys, distinct)
        piece = self._places[at][which]
        sizes = self._sizes[piece]
        rows = spans(self._first[piece], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        return np.diff(ends), tuple(column[rows] for column in self._columns)

    def _learn(self, keys: np.ndarray, at: np.ndarray, sample: np.ndarray, starts: np.ndarray, data: np.ndarray) -> None:
        stops = np.append(starts[1:], len(data))
        whole = data.tobytes()
        sizes, columns = self._describe([whole[a:b] for a, b in zip(starts[sample].tolist(), stops[sample].tolist())])
        known = len(self._columns[0]) if self._columns else 0
        places = len(self._sizes) + np.arange(len(keys))
        self._keys, self._places = np.insert(self._keys, at, keys), np.insert(self._places, at, places)
        self._first = np.concatenate([self._first, known + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._columns = tuple(map(np.concatenate, zip(self._columns, columns))) if self._columns else columns


def join_ids(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each list, and all lists in one array."""
    lists = list(lists)
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return sizes, np.fromiter((i for ids in lists for i in ids), np.int32, int(sizes.sum()))
