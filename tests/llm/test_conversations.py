"""Conversation repair against an exhaustive search; all turns here are made up."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from smogwatch.llm.conversations import edits, repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, piece string, codes int"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Cost, audit and turns of the best repair of (role, text, fault) rows, by uniform-cost search."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, made = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, made
        wanted = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, wanted[0], (*made, f"{wanted}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, made))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3, audit + "R", i + 1, wanted[0], (*made, f"{wanted}:{text}")))
                if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost, audit + "K", i + 1, role[0], (*made, f"{role}:{text}")))


def plain_report(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, made = cheapest(turns)
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest())


def made_up_turns(seed, conversations):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Tell me more", "Is it?", "", "  \n", None, "Fine.  ", "é" * 40 + ".", "An end "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return [
        (conv, draw.choice([None, *range(9)]) if draw.random() < 0.3 else i, draw.choice(roles), draw.choice(texts) if draw.random() < 0.6 else f"Turn {i}.", "x", 1)
        for conv in [None, *range(conversations)]
        for i in range(draw.randrange(1, 14))
    ]


def test_reports_equal_an_exhaustive_search(spark):
    rows = made_up_turns(3, 80)
    groups = {}
    for conv, *row in rows:
        groups.setdefault(conv, []).append(tuple(row[:3]))
    expected = {conv: plain_report(group) for conv, group in groups.items()}
    turns = spark.createDataFrame(rows, SCHEMA)
    for piece_turns in (4096, 3):  # whole conversations, and conversations in several pieces
        report = repair_report(repair(turns, piece_turns)).collect()
        assert {r.conv_id: tuple(r)[1:] for r in report} == expected and len(report) == len(expected)


def test_repaired_turns_alternate_and_need_no_further_repair(spark):
    turns = spark.createDataFrame(made_up_turns(4, 30), SCHEMA)
    repaired = repaired_turns(repair(turns, 5)).orderBy("conv_id", "piece", "place").collect()
    roles = {}
    for r in repaired:
        roles.setdefault(r.conv_id, []).append(r.role[0])
    for found in roles.values():
        pairs = "".join(found).removeprefix("s")
        assert pairs and pairs == "ua" * (len(pairs) // 2)


def test_a_very_long_conversation_and_an_empty_table(spark):
    long = spark.range(30_000).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.when(F.col("id") % 1000 == 999, "Same.").otherwise(F.concat(F.lit("Turn "), "id", F.lit("."))).alias("text"),
    )
    row = repair_report(repair(long)).first()
    assert (row.duplicate, row.gaps, row.illegal, row.cost) == (29, 0, 0, 29 * 7)
    assert row.audit.count("D") == 29 and row.audit.count("K") + row.audit.count("R") + 29 == 30_000
    assert repair_report(repair(long.limit(0))).count() == 0


def test_edits_of_an_empty_conversation():
    assert "".join(edits("$")) == ""
