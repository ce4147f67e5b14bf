"""Prefix tries against all prefixes of made-up conversations."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

pytest.importorskip("pyarrow")

from pyspark.sql import functions as F

from ticketflow.llm import jobs
from ticketflow.llm.prefix_trie import conversation_paths, prefix_trie, regrouped

SCHEMA = "conv_id long, turn int, role string, text string, path string, shard int"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def all_prefixes(conversations):
    """Every node of the trie, from the lists of (role, text) of each conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def by_turn(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found[conv_id].append((role or "", text or ""))
    return dict(found)


def result(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


def made_up(seed, count):
    # Invented turns: few distinct ones, so that many conversations begin alike; some are copies, some have odd rows.
    draw, rows = random.Random(seed), []
    for conv_id in range(count):
        for turn in range(draw.choice([1, 1, 2, 3, 6])):
            rows.append((conv_id, turn, draw.choice(["user", "bot", None]), draw.choice(["yes", "é", "", None]), "x", 1))
    rows += [(1000 + i, t, "user", text, "x", 1) for i in range(60) for t, text in enumerate(["same", "words"])]
    rows += [(7, None, "user", "first"), (7, 0, "user", "tie"), (7, 0, "user", "tie"), (3, 99, "bot", "long " * 20_000)]
    return [(*r, "x", 1)[:6] for r in rows]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie_equals_all_prefixes(spark, shards):
    rows = made_up(shards, 80)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        assert result(prefix_trie(conversation_paths(spark.createDataFrame(rows, SCHEMA)))) == all_prefixes(by_turn(rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    nothing = conversation_paths(spark.createDataFrame([(None, 1, "user", "no conversation", "x", 1)], SCHEMA))
    assert prefix_trie(nothing).count() == 0
    silent = spark.createDataFrame([(4, []), (2, [])], "conv_id long, path array<struct<digest:string,bytes:long>>")
    assert result(prefix_trie(silent)) == all_prefixes({4: [], 2: []})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_openings_of_the_conversations_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    turns = by_turn([tuple(r) for r in spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()])
    rebuilt = {}
    for conv_id, own in turns.items():
        shared = zlib.crc32(str(conv_id).encode()) % 9
        rebuilt[conv_id] = turns.get(conv_id - conv_id % 5, [])[:shared] + own[shared:]
    assert result(jobs.conversation_trie(spark, root)) == all_prefixes(rebuilt)


def test_a_family_without_its_first_conversation_loses_the_shared_turns(spark):
    rows = [(6, t, "user", str(t), "x", 1) for t in range(3)] + [(10, 0, "user", "a", "x", 1), (11, 0, "bot", "b", "x", 1), (11, 1, "bot", "c", "x", 1)]
    paths = regrouped(conversation_paths(spark.createDataFrame(rows, SCHEMA)), 5, F.lit(2))
    assert {r.conv_id: [t.bytes for t in r.path] for r in paths.collect()} == {6: [1], 10: [1], 11: [1]}
