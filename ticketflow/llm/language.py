"""Language of documents by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a text or of a language,
most frequent first. A document's language is the one whose profile has the
document's n-grams least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.llm.words import slices

#: N-grams (of one to three letters) in a profile.
PROFILE_SIZE = 400
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point, itself if it is a letter, else 1."""
    if not _letters:
        _letters.append(np.array([c if chr(c).isalpha() else 1 for c in range(0x110000)], np.int64))
    return _letters[0]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a lower-case text and their counts. A gap between words counts as a letter at an n-gram's end."""
    code = _letter_table()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    gap = code == 1
    code = code[~gap | ~np.concatenate([[False], gap[:-1]])]
    gap = code == 1
    pairs = (code[:-1] << 21) | code[1:]
    triples = (pairs[:-1] << 21) | code[2:]
    grams = np.sort(np.concatenate([code[~gap], pairs, triples[~gap[1:-1]]]))
    opens = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[opens], np.diff(opens, append=len(grams))


def top_ngrams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    if len(grams) > size:
        least = np.partition(counts, -size)[-size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")[:size]]


class LanguageProfiles:
    """Ranks of n-grams in the profiles of some languages."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.array(sorted({g for p in profiles.values() for g in p}), np.int64)
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), size, np.int64)
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), column] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """A text's language, and how well its n-grams are in place: 1 if all are, 0 if the profile has none."""
        grams, counts = ngrams(text or "")
        if not len(grams) or grams[0] == (1 << 21 | 1) and len(grams) == 1 or not self.languages:
            return UNKNOWN, 0.0
        top = top_ngrams(grams, counts, self.size)
        place = np.searchsorted(self.grams, top)
        place[(place == len(self.grams)) | (self.grams[np.minimum(place, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[place]
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (self.size * len(top))


def learn_profiles(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    size: int = PROFILE_SIZE,
) -> LanguageProfiles:
    """Learn a profile for each non-null language from all of its documents.

    Rows without a text or a language are left out. The result holds ``size``
    n-grams for each language.
    """
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    rows = rows.where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, languages = pc.utf8_lower(batch.column("text")).to_pylist(), batch.column("lang").to_pylist()
            for language in set(languages):
                grams, counts = ngrams(" ".join(t for t, own in zip(texts, languages) if own == language))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "count"]
                )

    totals = rows.mapInArrow(count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    profiles: dict[str, list[int]] = {}
    for language, gram, _ in sorted(totals.select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= size).collect(), key=lambda r: (r[0], r[2])):
        profiles.setdefault(language, []).append(gram)
    return LanguageProfiles(profiles, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, replacing columns of these names.

    A text that is null or has no letter gets ``und`` and 0, as does every text if no
    language was learnt. Equal distances go to the first language by name.
    """
    kept = docs.drop("lang_pred", "score")
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = [profiles.predict(text) for text in pc.utf8_lower(batch.column(text_column)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=schema.names,
            )

    return kept.mapInArrow(run, schema)
