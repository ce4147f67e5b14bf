"""Chat transcripts with legal turns, repaired at least cost and rendered.

A legal conversation is an optional system turn, then user and assistant turns
in alternation, beginning with the user. Dynamic programming over this automaton
chooses for every turn whether it stays, is merged with the turn before, gets
another role, or is preceded by an empty turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.tables import RunTables

ROLES = ("system", "user", "assistant")
#: Automaton states: the role of the last turn, or the start.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
#: Added for a turn that becomes a system turn, so that talk doesn't turn into instructions.
TO_SYSTEM = 1.0
#: Turn numbers in a part. Longer conversations are repaired part by part, with the same result.
PART_TURNS = 1_000
_CONTROL = re.compile(r"<(?=\|im_(?:start|end)\|>)")
_INF = float("inf")


def _moves(state: int, role: int | None) -> list[tuple[float, int, str]]:
    """What a turn of ``role`` (null if it is none of the three) can do after ``state``: cost, new state, name."""
    out = []
    for new in range(SYSTEM, ASSISTANT + 1):
        cost = 0.0 if new == role else RELABEL + TO_SYSTEM * (new == SYSTEM)
        if new == state:
            out.append((cost + MERGE, new, "merge"))
        elif new in _NEXT[state]:
            out.append((cost, new, "turn"))
        else:
            out += [(cost + INSERT, new, f"insert {between}") for between in _NEXT[state] if new in _NEXT[between]]
    return out


def repair(roles: list[int | None], state: int) -> list[tuple[float, list[tuple[int, str]]]]:
    """For each final state, the least cost of repairing the turns from ``state`` on, and each turn's new role and move."""
    costs, back = [0.0 if s == state else _INF for s in range(4)], []
    for role in roles:
        after, came = [_INF] * 4, [None] * 4
        for old in range(4):
            if costs[old] < _INF:
                for cost, new, name in _moves(old, role):
                    if costs[old] + cost < after[new]:
                        after[new], came[new] = costs[old] + cost, (old, name)
        costs = after
        back.append(came)
    out = []
    for final in range(4):
        path, at = [], final
        if costs[final] < _INF:
            for came in reversed(back):
                old, name = came[at]
                path.append((at, name))
                at = old
        out.append((costs[final], path[::-1]))
    return out


def render(texts: list[str | None], path: list[tuple[int, str]], merged: bool) -> str:
    """The repaired turns as ``<|im_start|>role``, text and ``<|im_end|>``; merged texts are joined by a line break.

    Where a text itself holds such a marker, a space behind its first sign makes it plain text, so that nobody's words open
    or close a turn. The last turn stays open if the next part begins by merging with it (``merged``).
    """
    out = []
    for i, (text, (role, name)) in enumerate(zip(texts, path)):
        if name.startswith("insert"):
            out.append(f"<|im_start|>{ROLES[int(name[7:]) - 1]}\n<|im_end|>\n")
        out.append("\n" if name == "merge" else f"<|im_start|>{ROLES[role - 1]}\n")
        out.append(_CONTROL.sub("< ", text or ""))
        if not (path[i + 1][1] == "merge" if i + 1 < len(path) else merged):
            out.append("<|im_end|>\n")
    return "".join(out)


def format_chats(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Repair and render conversations given as rows of an id, ``turn``, ``role`` and ``text``.

    Returns one row for each conversation and part of ``PART_TURNS`` turn numbers: its id,
    ``part`` (from the lowest), ``n_turns``, ``cost`` (of the part's repairs) and ``text``.
    A conversation's parts follow each other without a gap.

    Turns are ordered by number, null first, then by role and text, so the result does not depend on
    the order of rows. Rows that repeat a turn entirely are merged into one. Roles are read
    without regard to case and blanks around them; a null or unknown role is relabelled.
    Null texts are empty. Other columns are ignored.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))).cast("int")
    rows = turns.select(F.col(id_column).alias("id"), "turn", F.when(role > 0, role).alias("role"), "text").distinct()
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62)))
    parts = rows.groupBy("id", part.alias("part")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    parts = RunTables(turns.sparkSession, "format_chats").save(parts, "parts")

    @F.udf("struct<costs:array<array<double>>,merges:array<array<boolean>>>")
    def part_costs(own):
        """Least cost from each state to each other, and whether that way begins with a merge."""
        ways = [repair([t.role for t in own], state) for state in range(4)]
        return [[c for c, _ in way] for way in ways], [[bool(path) and path[0][1] == "merge" for _, path in way] for way in ways]

    @F.udf("array<struct<entry:int,final:int,merged:boolean>>")
    def path_states(costs, merges):
        """The states between parts on the cheapest way through all of them, and whether the next part begins with a merge."""
        best, back = [0.0, _INF, _INF, _INF], []
        for matrix in costs:
            ways = [min((best[a] + matrix[a][b], a) for a in range(4)) for b in range(4)]
            best = [w[0] for w in ways]
            back.append([w[1] for w in ways])
        at, out, merged = best.index(min(best)), [], False
        for came, begins in zip(reversed(back), reversed(merges)):
            out.append((came[at], at, merged))
            merged, at = begins[came[at]][at], came[at]
        return out[::-1]

    several = F.count("*").over(Window.partitionBy("id")) > 1
    long = parts.select("id", "part", several.alias("several"), "turns").where("several").select("id", "part", part_costs("turns").alias("way")).select("id", "part", "way.costs", "way.merges")
    ways = long.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "costs", "merges"))).alias("all"))
    ways = ways.select("id", F.explode(F.arrays_zip(F.col("all.part").alias("part"), path_states("all.costs", "all.merges").alias("way"))).alias("w"))
    ways = ways.select("id", "w.part", "w.way.entry", "w.way.final", "w.way.merged")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, entry, final, merged in zip(*(batch.column(c).to_pylist() for c in ("turns", "entry", "final", "merged"))):
                found = repair([t["role"] for t in own], entry or START)
                cost, path = found[final] if final is not None else min(found, key=lambda f: f[0])
                rows.append((len(own), cost, render([t["text"] for t in own], path, merged=bool(merged))))
            counts, costs, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(counts, pa.int64()), pa.array(costs, pa.float64()), pa.array(texts, pa.string())],
                ["id", "part", "n_turns", "cost", "text"],
            )

    schema = parts.select("id", "part", F.lit(0).cast("long").alias("n_turns"), F.lit(0.0).alias("cost"), F.lit("").alias("text")).schema
    return parts.join(ways, ["id", "part"], "left").mapInArrow(run, schema).withColumnRenamed("id", id_column)
