"""Tokenizers by file name, and the bytes of their tokens."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from ticketflow.llm.pieces import join_ids, spans


def tokenizer_folder() -> str:
    """The folder with tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class ByteBpe:
    """A byte-level BPE of the ``tokenizers`` library that splits texts at blanks first.

    With ``plain_specials``, a special token's string inside a text is ordinary text.
    """

    #: Pieces joined into one text for the library, which has a cost per call.
    JOINED = 50

    def __init__(self, path: str, plain_specials: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core already
        from tokenizers import Tokenizer

        with open(path, "rb") as file:
            self._encoder = Tokenizer.from_buffer(file.read())
        self._encoder.encode_special_tokens = plain_specials
        names = self._encoder.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(names.values()) + 1)
        specials = {token.content for token in self._encoder.get_added_tokens_decoder().values()}
        table = _byte_of_letter()
        for name, i in names.items():
            self.token_bytes[i] = name.encode() if name in specials else bytes(table[letter] for letter in name)
        self._length = np.array([len(b) for b in self.token_bytes])

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and all token ids."""
        # A piece with a space before it and a character at its end has the same tokens in any text.
        texts = [p.decode("utf-8", "replace") for p in pieces]
        closed = np.array([t[0] == " " and not t[-1].isspace() for t in texts], bool)
        together, alone = np.flatnonzero(closed), np.flatnonzero(~closed)
        groups = [together[i : i + self.JOINED] for i in range(0, len(together), self.JOINED)]
        joined = ["".join([texts[i] for i in group.tolist()]) for group in groups]
        sizes, ids = join_ids(e.ids for e in self._encoder.encode_batch_fast(joined + [texts[i] for i in alone.tolist()], add_special_tokens=False))
        order = np.concatenate([together, alone])
        # Bytes that are no UTF-8 reach the library as U+FFFD.
        ends = np.cumsum([len(texts[i].encode()) if "\ufffd" in texts[i] else len(pieces[i]) for i in order.tolist()])
        token_ends = np.cumsum(self._length[ids])
        stops = np.searchsorted(token_ends, ends, "right")
        counts = np.diff(stops, prepend=0)
        result = np.empty(len(pieces), np.int64)
        result[order] = counts
        first = np.empty(len(pieces), np.int64)
        first[order] = stops - counts
        return result, ids[spans(first, result)]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the n-th other byte as the character 256 + n."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class PieceBpe:
    """A BPE model of the ``sentencepiece`` library with no token that has a space behind another character."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            self._encoder = SentencePieceProcessor(model_proto=file.read())
        names = [self._encoder.id_to_piece(i) for i in range(self._encoder.vocab_size())]
        if any("\u2581" in name.lstrip("\u2581") for name in names):
            raise ValueError(f"{path} has tokens that reach over a space, so its texts can't be encoded by pieces")
        is_byte = self._encoder.is_byte
        self.token_bytes = [bytes([int(n[3:-1], 16)]) if is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
        self._space = self._encoder.piece_to_id("\u2581")

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and all token ids. The model adds each piece's first space itself."""
        found = self._encoder.encode([p[1:].decode("utf-8", "replace") for p in pieces], num_threads=1)
        return join_ids(ids if len(p) > 1 else [self._space] for ids, p in zip(found, pieces))


@lru_cache(maxsize=4)
def piece_bpe(path: str) -> PieceBpe:
    return PieceBpe(path)


@lru_cache(maxsize=4)
def byte_bpe(path: str, plain_specials: bool = False) -> ByteBpe:
    return ByteBpe(path, plain_specials)
