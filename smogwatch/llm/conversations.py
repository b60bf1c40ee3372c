"""Repair the structure of conversations with the fewest edits.

A well-formed conversation has an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Blank and repeated turns must go; others are kept, given
another role or deleted, and empty turns may be inserted. Of the cheapest repairs, the one whose
audit (a letter for each edit: ``D``, ``I``, ``K``, ``R``) comes first in ASCII order is taken.

The edits are found by divide and conquer: costs of the four states run forward from the start
and backward from the end, meet in the middle, and the best crossing splits the conversation into
two independent halves. Costs of a run of turns can be combined in the same way as those of single
turns. So a conversation of any length is cut into pieces that Spark spreads over its tasks; only
the pieces' costs meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smogwatch.llm.frames import WHITESPACE, broadcast_if_small, stored

PIECE_TURNS = 4096
PIECE_CHARS = 1 << 20
DELETE, INSERT, RETYPE, UNFINISHED = 4, 3, 3, 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, END = 0, 3
# The role that is wanted next, and the state after it.
WANTED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))

Steps = tuple[tuple[int, int, int, object], ...]  # from, to, cost, order among steps from one state


def turn_steps(code: str) -> Steps:
    """The cheapest edits that take each state over one turn, inserted turns before it included.

    ``b`` and ``d`` are turns that must go; others are the initial of their role, in upper case if
    the turn is unfinished. ``$`` is the end of the conversation.
    """
    best = {}
    for state in range(4):
        now, cost, audit = state, 0, ""
        for _ in range(3):
            edits = [(now, DELETE, "D")]
            if code == "$":
                edits = [(END, 0, "")] if now in (START, END) else []
            elif code not in "bd":
                extra, role = UNFINISHED * code.isupper(), code.lower()
                wanted, after = WANTED[now]
                edits.append((after, RETYPE + extra, "R"))
                if role == wanted[0]:
                    edits.append((after, extra, "K"))
                elif role == "s" and now == START:
                    edits.append((1, extra, "K"))
            for to, price, letter in edits:
                option = (cost + price, audit + letter)
                best[state, to] = min(best.get((state, to), option), option)
            now, cost, audit = WANTED[now][1], cost + INSERT, audit + "I"
    return tuple((a, b, cost, audit) for (a, b), (cost, audit) in best.items())


STEPS = {code: turn_steps(code) for code in "bdsuaoSUAO$"}


@lru_cache(1 << 16)
def forward(costs: tuple, steps: Steps) -> tuple:
    """Cost and ASCII order of the best audit to each state, one step on; None if out of reach."""
    best = {}
    for a, b, cost, order in steps:
        if costs[a] is not None:
            option = (costs[a][0] + cost, costs[a][1], order)
            best[b] = min(best.get(b, option), option)
    ranks = {b: i for i, b in enumerate(sorted(best, key=lambda b: best[b][1:]))}
    return tuple((best[b][0], ranks[b]) if b in best else None for b in range(4))


@lru_cache(1 << 16)
def backward(costs: tuple, steps: Steps) -> tuple:
    """Cost from each state to the end, one step earlier."""
    best = [None] * 4
    for a, b, cost, _ in steps:
        if costs[b] is not None and (best[a] is None or cost + costs[b] < best[a]):
            best[a] = cost + costs[b]
    return tuple(best)


def run(step, costs: tuple, turns: Sequence[Steps]) -> tuple[tuple, int]:
    """``step`` over all turns. Costs stay small, as what all states share is summed apart."""
    total, ranked = 0, step is forward
    for steps in turns:
        costs = step(costs, steps)
        low = min(c[0] if ranked else c for c in costs if c is not None)
        total += low
        costs = tuple(None if c is None else (c[0] - low, c[1]) if ranked else c - low for c in costs)
    return costs, total


def crossings(turns: Sequence[Steps], enter: int, leave: int) -> list[int]:
    """The states before, between and after the turns on the cheapest, ASCII-least way."""
    if len(turns) == 1:
        return [enter, leave]
    middle = len(turns) // 2
    before, _ = run(forward, tuple((0, 0) if s == enter else None for s in range(4)), turns[:middle])
    after, _ = run(backward, tuple(0 if s == leave else None for s in range(4)), turns[:middle - 1:-1])
    meet = min(
        (before[s][0] + after[s], before[s][1], s) for s in range(4) if before[s] is not None and after[s] is not None
    )[2]
    return crossings(turns[:middle], enter, meet) + crossings(turns[middle:], meet, leave)[1:]


@lru_cache(1 << 14)
def edits(codes: str, enter: int = START, leave: int = END) -> tuple[str, ...]:
    """The edits at each turn: letters of turns inserted before it, and its own."""
    states = crossings([STEPS[c] for c in codes], enter, leave)
    found = ({(a, b): audit for a, b, _, audit in STEPS[c]} for c in codes)
    return tuple(way[a, b] for way, a, b in zip(found, states, states[1:]))


def run_steps(codes: str) -> Steps:
    """The steps of a whole run of turns, as if it were one turn."""
    out = []
    for enter in range(4):
        costs, total = run(forward, tuple((0, 0) if s == enter else None for s in range(4)), [STEPS[c] for c in codes])
        out += [(enter, b, total + c[0], c[1]) for b, c in enumerate(costs) if c is not None]
    return tuple(out)


def turn_code(role: str, text: str, seen: set) -> str:
    """The code of a turn by its first fault; ``seen`` holds the turns before it."""
    body = text.rstrip(WHITESPACE)
    if not body:
        return "b"
    if (role, text) in seen:
        return "d"
    seen.add((role, text))
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial if body[-1] in ".!?" else initial.upper()


PIECE = """conv_id long, piece long, codes string, roles array<string>, texts array<string>, illegal long,
    first_role string, last_role string, first_turn long, last_turn long, turns long"""
REPAIRED = """conv_id long, piece long, alone boolean, blank long, duplicate long, truncated long, cost long,
    audit string, repaired array<struct<role: string, text: string>>, illegal long,
    first_role string, last_role string, first_turn long, last_turn long, turns long"""
BORDERS = ("first_role", "last_role", "first_turn", "last_turn", "turns")
REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def misplaced(before: str, after: str) -> bool:
    """Whether roles with these initials may not follow each other."""
    return before + after not in ("su", "ua", "au")


def describe(number: int, conv: int | None, rows: list[tuple]) -> dict:
    """A piece of a conversation: (turn, role, text) rows in order."""
    seen, turns = set(), [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    return {
        **{"conv_id": conv, "piece": number, "codes": "".join(turn_code(role, text, seen) for _, role, text in rows)},
        **{"roles": [role for _, role, _ in rows], "texts": [text for _, _, text in rows]},
        **{"illegal": sum(map(misplaced, initials, initials[1:])), "first_role": initials[0], "last_role": initials[-1]},
        **{"first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, "turns": len(set(turns))},
    }


def pieces_of(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Conversations in order, in rows of up to ``piece_turns`` turns; nearly all have one such row."""
    schema = arrow_schema(PIECE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, conv, rows, size = TaskContext.get().partitionId() << 33, None, [], 0
        for batch in batches:
            done = []
            for this, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (this != conv or len(rows) >= piece_turns or size >= PIECE_CHARS):
                    done.append(describe(number, conv, rows))
                    number, rows, size = number + 1, [], 0
                conv = this
                rows.append(tuple(row))
                size += len(row[2])
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        yield pa.RecordBatch.from_pylist([describe(number, conv, rows)] if rows else [], schema=schema)

    rows = turns.select(
        *[F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")],
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    # Ranges of turns, not whole conversations, go to a task: a very long one is spread.
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    return stored(ranges.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, PIECE))


def ways_through(pieces: DataFrame) -> DataFrame:
    """For conversations in several pieces: the states at which the best repair enters and leaves each.

    ``repeats`` are places of turns that an earlier piece of the conversation has too.
    """
    together = Window.partitionBy("conv_id")
    several = pieces.select("conv_id", "piece").withColumn("pieces", F.count("*").over(together)).where("pieces > 1")
    parts = pieces.join(broadcast_if_small(several.select("piece")), "piece")
    turns = parts.select("conv_id", "piece", "codes", F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "turn"))
    # A piece has each turn once at most here, so no group is larger than the number of pieces.
    earliest = F.min("piece").over(Window.partitionBy("conv_id", "turn.roles", F.sha2("turn.texts", 256)))
    repeats = (
        turns.where(~F.substring("codes", F.col("place") + 1, F.lit(1)).isin("b", "d"))
        .select("piece", "place", earliest.alias("earliest"))
        .where("piece > earliest")
        .groupBy("piece")
        .agg(F.collect_list("place").alias("repeats"))
    )

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = map(with_repeats, batch["codes"], batch["repeats"])
            yield batch.drop(columns="codes").assign(steps=[[x for step in run_steps(c) for x in step] for c in codes])

    def crossed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        steps = [tuple(tuple(map(int, s[i : i + 4])) for i in range(0, len(s), 4)) for s in rows["steps"]]
        states = crossings([*steps, STEPS["$"]], START, END)
        last = [False] * (len(rows) - 1) + [True]
        return rows[["piece", "repeats"]].assign(enter=states[:-2], leave=states[1:-1], last=last)

    costs = parts.select("conv_id", "piece", "codes").join(repeats, "piece", "left")
    return (
        costs.mapInPandas(summed, "piece long, conv_id long, repeats array<int>, steps array<int>")
        .groupBy("conv_id")
        .applyInPandas(crossed, "piece long, repeats array<int>, enter int, leave int, last boolean")
    )


def with_repeats(codes: str, places: Sequence[int] | None) -> str:
    marked = list(codes)
    for place in () if places is None else places:
        marked[place] = "d"
    return "".join(marked)


def repaired_piece(piece: dict) -> dict:
    alone = piece["enter"] is None
    codes = with_repeats(piece["codes"], piece["repeats"])
    if alone or piece["last"]:
        found = edits(codes + "$", START if alone else piece["enter"], END)
    else:
        found = edits(codes, piece["enter"], piece["leave"])
    state, cost, turns = START if alone else piece["enter"], 0, []
    for code, role, text, letters in zip([*codes, ""], [*piece["roles"], ""], [*piece["texts"], ""], found):
        for letter in letters:
            wanted, after = WANTED[state]
            if letter == "D":
                cost += DELETE
                continue
            cost += INSERT if letter == "I" else RETYPE * (letter == "R") + UNFINISHED * code.isupper()
            system = letter == "K" and code in "sS"
            turns.append({"role": role if letter == "K" else wanted, "text": "" if letter == "I" else text})
            state = 1 if system else after
    counts = {"blank": codes.count("b"), "duplicate": codes.count("d"), "truncated": sum(map(str.isupper, codes))}
    kept = {name: piece[name] for name in ("conv_id", "piece", "illegal", *BORDERS)}
    return {**kept, **counts, "alone": alone, "cost": cost, "audit": "".join(found), "repaired": turns}


def repair(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repaired conversations from rows of ``conv_id, turn, role, text``, in pieces.

    Turns count in the order of ``turn`` (NULL first), those of one turn by role and text. NULL
    roles and texts count as a space, so such texts are blank. Rows without a ``conv_id`` are one
    conversation. Repeated rows are duplicates and go. An empty table gives an empty result;
    other columns are not read. Returns rows for ``repaired_turns`` and ``repair_report``.
    """
    pieces, schema = pieces_of(turns, piece_turns), arrow_schema(REPAIRED)
    ways = broadcast_if_small(ways_through(pieces))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(map(repaired_piece, batch.to_pylist())), schema=schema)

    return pieces.join(ways, "piece", "left").mapInArrow(mend, REPAIRED)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id, piece, place, role, text``: the repaired turns, in the order of piece and place."""
    return repaired.select("conv_id", "piece", F.posexplode("repaired").alias("place", "turn")).select(
        "conv_id", "piece", "place", "turn.role", "turn.text"
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a checksum.

    ``gaps`` are turn numbers missing between the first and the last; ``illegal`` counts neighbours
    whose roles may not follow each other. ``repaired_sha256`` is that of the repaired turns as
    ``role:text`` lines.
    """
    lines = F.concat_ws("\n", F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])))
    narrow = repaired.select(
        *[c for c in repaired.columns if c not in ("alone", "repaired")],
        F.when(F.col("alone"), F.sha2(lines, 256)).alias("sha256"),
        F.when(~F.col("alone") & (F.size("repaired") > 0), lines).alias("lines"),
    )
    schema = arrow_schema(REPORT)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            done = []
            for piece in batch.to_pylist():
                if total is None or total.conv_id != piece["conv_id"]:
                    done += [] if total is None else [total.row()]
                    total = Report(piece["conv_id"])
                total.add(piece)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        yield pa.RecordBatch.from_pylist([] if total is None else [total.row()], schema=schema)

    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(joined, REPORT)


class Report:
    """Sums over the pieces of one conversation, added in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turns, self.first_turn, self.last_turn, self.last_role = 0, None, None, None
        self.audit, self.sha256, self.hash, self.begun = [], None, hashlib.sha256(), False

    def add(self, piece: dict) -> None:
        for name in self.counts:
            self.counts[name] += piece[name]
        self.counts["illegal"] += self.last_role is not None and misplaced(self.last_role, piece["first_role"])
        self.last_role = piece["last_role"]
        if piece["turns"]:
            self.turns += piece["turns"] - (piece["first_turn"] == self.last_turn)
            self.first_turn = piece["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = piece["last_turn"]
        self.audit.append(piece["audit"])
        self.sha256 = piece["sha256"]
        if piece["lines"] is not None:
            self.hash.update(("\n" * self.begun + piece["lines"]).encode())
            self.begun = True

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        checksum = self.sha256 or self.hash.hexdigest()
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": checksum}
