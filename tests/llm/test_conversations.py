"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from blotter.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, at string"


def _repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired rows) of one conversation, edit by edit."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns, seen, faults = [t for t, _, _ in rows if t is not None], set(), []
    for _, role, text in rows:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))

    @functools.cache
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        due = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]

        def edit(cost, initial, turn, rest):
            options.append((cost + rest[0], initial + rest[1], turn + rest[2]))

        if inserted < 2:
            edit(2, "I", ((due, ""),), best(i, due[0], inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            extra = faults[i] == "truncated"
            edit(3, "D", (), best(i + 1, last, 0))
            if faults[i] in ("", "truncated"):
                if role[:1] == due[0] or (role[:1], last) == ("s", ""):
                    edit(extra, "K", ((role, text),), best(i + 1, role[:1], 0))
                edit(2 + extra, "R", ((due, text),), best(i + 1, due[0], 0))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best(0, "", 0))


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(11)
    rows = []
    for conv in range(400):
        for turn in range(rng.randrange(1, 12)):
            row = (None if conv == 0 else conv, rng.choice([turn, turn, turn, None, turn + 3]), rng.choice(["user", "assistant", "system", "tool", "u", None, ""]),
                   rng.choice(["Yes.", "No!\n", "Why? ", "so", "cut off", "", " \t", None, "é"]), "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    reports, repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6))
    own, texts = defaultdict(list), defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((turn, role, text))
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        assert r.position == len(texts[r.conv_id])
        texts[r.conv_id].append((r.role, r.text))
    found = {r[0]: (*r[1:], tuple(texts[r[0]])) for r in reports.collect()}
    assert found == {conv: _repair(own[conv]) for conv in own}
    prints = {r.conv_id: r.sha256 for r in conversations.fingerprints(repaired).collect()}
    assert prints == {conv: hashlib.sha256("\n".join(":".join(t) for t in told).encode()).hexdigest() for conv, told in texts.items() if told}


def test_long_conversations(spark):
    turns = 3_000
    rows = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}.", None) for t in range(turns) if t != 1_001] + [(2, None, "system", None, None)]
    reports, repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: (r.gaps, r.illegal, r.cost, r.audit) for r in reports.collect()}
    assert found == {1: (1, 1, 2, "K" * 1_001 + "I" + "K" * (turns - 1_002)), 2: (0, 0, 3, "D")}
    assert repaired.count() == turns


def test_empty_tables(spark):
    reports, repaired = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == repaired.count() == conversations.fingerprints(repaired).count() == 0
    cost, *edits = conversations.cheapest_repairs(*(np.zeros(0, np.int64),) * 3)
    assert len(cost) == 0 and all(len(e) == 0 for e in edits)
