"""Conversation repair against a trial of every way to reach a sound order of roles."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from zonecast.llm import role_repair

NAMES = {"u": "user", "a": "assistant"}
KEYS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def ways(turns, target):
    """Every (cost, audit, repaired turns) that turns ``turns`` (role, text, fault) into roles with the initials ``target``."""
    if not turns and not target:
        yield 0, "", ()
    if turns:
        role, text, fault = turns[0]
        for cost, audit, rest in ways(turns[1:], target):
            yield cost + 3, "D" + audit, rest
        if target and fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            for cost, audit, rest in ways(turns[1:], target[1:]):
                if role[:1] == target[0]:
                    yield cost + extra, "K" + audit, ((role, text), *rest)
                if target[0] != "s":
                    yield cost + extra + 2, "R" + audit, ((NAMES[target[0]], text), *rest)
    if target and target[0] != "s":
        for cost, audit, rest in ways(turns, target[1:]):
            yield cost + 2, "I" + audit, ((NAMES[target[0]], ""), *rest)


def plain(rows):
    rows = sorted(((n, r or " ", t or " ") if t != "" else (n, r or " ", t) for n, r, t in rows), key=lambda x: (x[0] is not None, x))
    turns, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        turns.append((role, text, fault))
        seen.add((role, text))
    targets = [""] + [s + "ua" * k for s in ("", "s") for k in range(1, len(rows) // 2 + 3)]
    cost, audit, repaired = min(w for t in targets for w in ways(turns, t))
    numbers = {n for n, _, _ in rows if n is not None}
    faults = [f for _, _, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    lines = "\n".join(f"{r}:{t}" for r, t in repaired)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(lines.encode()).hexdigest()


def found(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    repairs, repaired = role_repair.repair_conversations(turns)
    hashes = dict(map(tuple, role_repair.digests(repaired).collect()))
    empty = sha256(b"").hexdigest()
    return {r.conv_id: (*(r[k] for k in KEYS), hashes.get(r.conv_id, empty)) for r in repairs.collect()}


def test_matches_a_trial_of_all_repairs(spark):
    # Made-up turns: few texts and roles, so that faults are frequent.
    rng = random.Random(11)
    conversations = {
        c: [
            (rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No!", "Why? ", "Well", "So", "\n", None, "A.\x85"]) if rng.random() < 0.5 else f"Text {i}.")
            for i in range(rng.randrange(1, 6))
        ]
        for c in range(150)
    }
    result = found(spark, [(c, *turn) for c, turns in conversations.items() for turn in turns])
    assert result == {c: plain(turns) for c, turns in conversations.items()}


def test_a_very_long_conversation_and_missing_ids(spark):
    rows = [(1, k, "user", f"Question {k}?") for k in range(30_000)] + [(None, 0, "user", "Lost.")]
    ((conv_id, (gaps, _, _, _, illegal, cost, audit, _)),) = found(spark, rows).items()
    assert (conv_id, gaps, illegal, cost) == (1, 0, 29_999, 30_000)
    assert re.fullmatch("[IKR]+", audit) and audit.count("K") + audit.count("R") == 30_000


def test_an_empty_table(spark):
    assert found(spark, []) == {}
