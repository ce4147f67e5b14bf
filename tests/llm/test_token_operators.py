"""Token files and token alignment on made-up texts, against the tokenizers' own results."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("tokenizers")
pytest.importorskip("sentencepiece")
pytest.importorskip("zstandard")

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ticketflow.llm import jobs, pieces, token_alignment, token_files
from ticketflow.llm.token_alignment import align_tokens
from ticketflow.llm.token_files import read_tokens, write_tokens
from ticketflow.session import new_run_folder

BYTES, PIECES = (f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, key string, copies int, ids string, hash string"
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "tab\there  and\nthere \n", "don't  stop 'll", "été naïve 東京 タワー 🙂🙂 x", "▁under ▁",
    "no\xa0break \xa0 space　wide   em", "a\x1c b \x1fc", "<|endoftext|> in<|endoftext|>side </s><s>", "1234 5,6.7 !!! ...", "é combined",
    "word " * 3_000, "same text", "same text", "same text", "\x00 null byte", "𝔘nicode \U0010ffff end", "x" * 5_000,
]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "k", 1, "i", "h") for i, t in enumerate(texts)], SCHEMA)


def expected_ids(texts):
    return [e.ids + [2] for e in Tokenizer.from_file(BYTES).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_give_back_every_id(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 100)
    texts = TEXTS + [f"text number {i} of many" for i in range(200)]
    folder = new_run_folder(spark, "test_tokens")
    write_tokens(documents(spark, texts).repartition(5), folder, BYTES, 2)
    found = sorted(read_tokens(spark, folder).collect())
    start = 0
    for i, (row, ids) in enumerate(zip(found, expected_ids(texts), strict=True)):
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert [tuple(r) for r in sorted(read_tokens(spark, folder, [3, 17, 999]).collect())] == [tuple(found[3]), tuple(found[17])]
    assert spark.read.parquet(f"{folder}/dictionary").first().dictionary == hashlib.sha256(spark.read.parquet(f"{folder}/dictionary").first().data).hexdigest()


def test_token_files_of_repeated_and_missing_ids_and_of_no_documents(spark):
    rows = [(None, "b"), (None, "a"), (1, "x y"), (1, "x y"), (0, "z")]
    folder = new_run_folder(spark, "test_tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), folder, BYTES, 2)
    found = read_tokens(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 0, 1, 1]
    assert [r.start for r in found] == [0, 2, 4, 6, 9]
    folder = new_run_folder(spark, "test_tokens")
    write_tokens(documents(spark, []), folder, BYTES, 2)
    assert read_tokens(spark, folder).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tokens_of_a_table(spark, data_dir, folder):
    docs = sorted(spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect())
    start, expected = 0, []
    for doc, ids in zip(docs, expected_ids([d.text for d in docs])):
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.stored_tokens(spark, f"{data_dir}/{folder}").collect())) == expected


def brute_alignment(docs):
    """Measures of each (id, text), from the whole texts' tokens and their byte ends."""
    a_model, b_model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    letters = {}
    other = 0
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            letters[chr(b)] = b
        else:
            letters[chr(256 + other)] = b
            other += 1

    def ends(parts):
        total, found = 0, []
        for part in parts:
            total += len(part)
            found.append(total)
        return found

    texts, counts = {}, Counter()
    for text in {t for _, t in docs if t}:
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b = b_model.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            continue
        a_at, b_at = ends(a_bytes), ends(b_bytes)
        links = [(x, y) for x, e in zip(a, a_at) for y, f in zip(b, b_at) if e == f] if len(a) < 200 else [
            (a[a_at.index(e)], b[b_at.index(e)]) for e in sorted(set(a_at) & set(b_at))]
        groups, i, j = [], 0, 0
        for cut in sorted(set(a_at) & set(b_at)):
            x, y = a_at.index(cut) + 1, b_at.index(cut) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            i, j = x, y
        texts[text] = (len(a), len(b), groups, links)
    for _, text in docs:
        if text in texts:
            counts.update(texts[text][3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = []
    for doc_id, text in docs:
        if text not in texts:
            rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = texts[text]
        rows.append((doc_id, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return sorted(rows)


ALIGNED = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.mark.parametrize("frequent", [500_000, 20])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    texts = TEXTS + ["same text"] * 50
    got = align_tokens(documents(spark, texts), BYTES, PIECES).select(*ALIGNED)
    assert sorted(map(tuple, got.collect())) == brute_alignment(list(enumerate(texts)))
    assert align_tokens(documents(spark, []), BYTES, PIECES).count() == 0
    assert sorted(map(tuple, align_tokens(documents(spark, [None, ""]), BYTES, PIECES).collect())) == brute_alignment([(0, None), (1, "")])


def test_alignment_of_the_documents_table(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = jobs.aligned_tokens(spark, odd).select(*ALIGNED)
    assert sorted(map(tuple, got.collect())) == brute_alignment(docs)


def test_known_pieces_start_anew_when_full():
    import pyarrow as pa

    def describe(found):
        return np.ones(len(found), np.int64), (np.array([len(p) for p in found], np.int64),)

    few = pieces.KnownPieces(describe, 3)
    for texts in (["a bb ccc", ""], ["dddd a", None, "bb"], [], ["a bb ccc"]):
        sizes, (lengths,) = few.rows(pa.array(texts, pa.string()))
        words = [[len(w) + (i > 0) for i, w in enumerate((t or "").split())] for t in texts]
        assert sizes.tolist() == [len(w) for w in words] and lengths.tolist() == [n for w in words for n in w]
