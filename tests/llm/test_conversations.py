"""Conversation repair against a search through all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from claimgraph.llm.conversations import repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def cheapest(roles: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the best edits: a search over (turn, what stood last)."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(roles) and last in ("", "a"):
            return cost, letters
        reply = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, reply))
        if at < len(roles):
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last))
            if faults[at] in (None, "truncated"):
                cost += faults[at] is not None
                initial = roles[at][:1]
                if initial == reply or (initial, last) == ("s", ""):
                    heapq.heappush(heap, (cost, letters + "K", at + 1, initial))
                heapq.heappush(heap, (cost + 2, letters + "R", at + 1, reply))


def expected(rows: list[tuple]) -> tuple:
    """Faults, cost, audit and digest of one conversation, from its rows in order."""
    seen, faults = set(), []
    for turn, role, text in rows:
        core = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else None if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, letters = cheapest([r[1] for r in rows], faults)
    lines, left = [], iter(rows)
    for letter in letters:
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter != "D":
            reply = "assistant" if lines and lines[-1].startswith("u") else "user"
            lines.append(f"{role if letter == 'K' else reply}:{text}")
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)


def _conversations() -> dict[int, list[tuple]]:
    pick = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "cut off", " \n", "", "Why? ", "ä"]
    out = {}
    for conv in range(60):
        size = 400 if conv == 0 else pick.randrange(1, 9)
        rows = [(pick.choice((None, k, k, k + 3)), pick.choice(roles), f"{pick.choice(texts)}{pick.choice(('', f' {k}.'))}") for k in range(size)]
        out[conv] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    out[60] = [(1, "user", "Same.")] * 90
    return out


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_repairs_match_a_full_search(spark, batch_rows):
    """Also when conversations are cut into parts of a few turns."""
    conversations = _conversations()
    rows = [(conv, *row, "x") for conv, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
        found = {r["conv_id"]: tuple(r)[1:] for r in summarize_repairs(repaired).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {conv: expected(turns) for conv, turns in conversations.items()}


def test_null_values_and_empty_tables(spark):
    rows = [(None, 1, "user", "Hi.", None), (1, None, None, None, None), (1, 2, "user", None, None), (2, 1, None, "Hello.", None)]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {1, 2}
    assert (found[1]["edits"], found[1]["blank"], found[2]["edits"]) == ("DD", 2, "D")
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
