"""Repairing the order of roles in conversations, by generalised LR parsing.

A sound conversation may start with a system turn, then user and assistant
take turns, the user first and the assistant last; it may also be empty:

    conversation -> (nothing) | opening pairs
    opening      -> (nothing) | system
    pairs        -> pair | pairs pair
    pair         -> user assistant

An LR parser of this grammar never has more than four different stack tops:
at the START, after the system turn (OPENED), after whole PAIRS and inside a
pair (ASKED).  The repair parser keeps all of them at once, in a
graph-structured stack whose nodes link to the one below.  For every turn it
tries to keep, rerole or delete it, inserting turns in front where that helps,
and of all the ways to an equal top it keeps the cheapest, and of equally
cheap ones that with the smallest audit, the string of its actions' initials.

How the stack changes depends only on the costs relative to the cheapest top
and on the order of the audits, of which there are few; each such change is
worked out once and then looked up.

A conversation's turns pass through one task in order, as a stream: memory
holds a few bytes per turn for the audit, never the turns.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.tables import saved

DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1
START, OPENED, PAIRS, ASKED = range(4)
#: Stack top after a turn of the role with this initial, reductions included.
SHIFT = {
    (START, "s"): OPENED,
    (START, "u"): ASKED,
    (OPENED, "u"): ASKED,
    (PAIRS, "u"): ASKED,
    (ASKED, "a"): PAIRS,
}
ACCEPTING = (START, PAIRS)
ROLES = {"u": "user", "a": "assistant"}

_BLANK = r"\A[\x20\x09-\x0D]*\z"
_FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
_ORDER = ["turn", "role", "text"]


def insertions(top: int) -> list[tuple[int, str]]:
    """The tops that up to two inserted turns lead to, with the actions taken."""
    out = [(top, "")]
    for done in ("", "I"):
        for at, actions in list(out):
            if actions == done:
                out += [(SHIFT[at, role], actions + "I") for role in ROLES if (at, role) in SHIFT]
    return out


@lru_cache(maxsize=None)
def moves(initial: str, removed: bool, unfinished: bool) -> tuple[tuple[int, int, str, int], ...]:
    """(top before, top after, actions, cost) of every way to deal with one turn."""
    out = [(top, top, "D", DELETE) for top in range(4)]
    for top in range(4) if not removed else ():
        for at, inserted in insertions(top):
            cost = INSERT * len(inserted) + UNFINISHED * unfinished
            if (at, initial) in SHIFT:
                out.append((top, SHIFT[at, initial], inserted + "K", cost))
            out += [(top, SHIFT[at, role], inserted + "R", cost + REROLE) for role in ROLES if (at, role) in SHIFT]
    return tuple(out)


@lru_cache(maxsize=1 << 16)
def advance(stack: tuple, turn: tuple) -> tuple[tuple, int, tuple]:
    """The next stack, the cost that all its tops share, and each top's link (top below, actions).

    A stack holds (cost, rank of the audit) of every top, or None.  Audits of
    one stack all end with a turn dealt with, so none is the beginning of
    another, and the order of two audits never changes when both go on.
    """
    best: list = [None] * 4
    for before, after, actions, cost in moves(*turn):
        if stack[before] is not None:
            way = (stack[before][0] + cost, stack[before][1], actions, before)
            if best[after] is None or way < best[after]:
                best[after] = way
    least = min(way[0] for way in best if way)
    ranks = {audit: i for i, audit in enumerate(sorted(way[1:3] for way in best if way))}
    return (
        tuple(way and (way[0] - least, ranks[way[1:3]]) for way in best),
        least,
        tuple(way and (way[3], way[2]) for way in best),
    )


def repair(turns) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of an iterable of turns (initial, must go, unfinished)."""
    stack, total, links = ((0, 0), None, None, None), 0, []
    for turn in turns:
        stack, cost, link = advance(stack, turn)
        total += cost
        links.append(link)
    ends = [
        (stack[top][0] + INSERT * len(inserted), stack[top][1], inserted, top)
        for top in range(4) if stack[top]
        for at, inserted in insertions(top) if at in ACCEPTING
    ]
    cost, _, inserted, top = min(ends)
    audit = [inserted]
    for link in reversed(links):
        top, actions = link[top]
        audit.append(actions)
    return total + cost, "".join(reversed(audit))


def apply_audit(turns, audit: str):
    """(role, text) of the repaired turns, from the turns (role, text) and the audit of their repair."""
    turns, opened, expected = iter(turns), False, "u"
    for action in audit:
        role, text = (ROLES[expected], "") if action == "I" else next(turns)
        if action == "D":
            continue
        if action == "R":
            role = ROLES[expected]
        yield role, text
        if opened or role[:1] != "s":
            expected = "a" if expected == "u" else "u"
        opened = True


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``fault``: blank, duplicate, truncated or null.

    A turn is a duplicate if an earlier one of its conversation has its role
    and text.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(F.col("text").rlike(_BLANK), "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.col("text").rlike(_FINISHED), "truncated")
    )
    return turns.select("conv_id", *_ORDER, fault.alias("fault"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """The rows of each conversation in one partition, one after another, by turn (nulls first), role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, *_ORDER)


def _conversations(batches, columns: list[str]):
    """(conv_id, rows) of sorted Arrow batches; a conversation may go on over any number of batches."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def _reports(faulty: DataFrame) -> DataFrame:
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches):
        out = []
        for conv_id, rows in _conversations(batches, ["conv_id", "turn", "role", "fault"]):
            counts = dict.fromkeys(names, 0)
            first = last = None
            distinct = 0

            def watched():
                nonlocal first, last, distinct
                before = None
                for turn, role, fault in rows:
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                    if fault:
                        counts[fault] += 1
                    initial = role[:1]
                    if before is not None and before + initial not in ("su", "ua", "au"):
                        counts["illegal"] += 1
                    before = initial
                    yield initial, fault in ("blank", "duplicate"), fault == "truncated"

            counts["cost"], audit = repair(watched())
            counts["gaps"] = 0 if first is None else last - first + 1 - distinct
            out.append([conv_id, *counts.values(), audit])
            if len(out) == 1000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    def _batch(rows):
        kinds = [pa.int64()] * (1 + len(names)) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", *names, "audit"])

    schema = "conv_id long, " + "".join(f"{n} long, " for n in names) + "audit string"
    # Texts stay behind once their order is settled.
    return _in_order(faulty).select("conv_id", "turn", "role", "fault").mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repairs of all conversations in ``turns`` (conv_id, turn, role, text), and the repaired turns.

    Repairs: conv_id, gaps (turn numbers missing between the first and the
    last), the number of blank, duplicate, truncated turns and of illegal role
    changes, cost and audit.  Blank and duplicate turns are always deleted, and
    a truncated turn that stays costs extra.

    Repaired turns: conv_id, role, text; those of a conversation stand in one
    partition, in order.

    Turns are taken by number, null first, then by role and text.  A null role
    or text counts as one blank; rows without a conv_id are left out; repeated
    rows are duplicates; other columns are ignored.
    """
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    repairs = saved(_reports(with_faults(known)), "repairs")
    none = F.lit(None)
    audits = repairs.select("conv_id", none.cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))

    def run(batches):
        roles, texts, owners = [], [], []
        for conv_id, rows in _conversations(batches, ["conv_id", "role", "text"]):
            _, audit = next(rows)
            for role, text in apply_audit(rows, audit):
                owners.append(conv_id)
                roles.append(role)
                texts.append(text)
                if len(owners) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(roles), pa.array(texts)], ["conv_id", "role", "text"])
                    roles, texts, owners = [], [], []
        if owners:
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(roles), pa.array(texts)], ["conv_id", "role", "text"])

    # Each conversation's audit comes before its turns.
    both = audits.unionByName(known.withColumn("kind", F.lit(1)))
    repaired = _in_order(both, "kind").select("conv_id", "role", "text").mapInArrow(run, "conv_id long, role string, text string")
    return repairs, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the SHA-256 of each conversation's ``role:text`` lines.

    ``repaired`` comes from ``repair_conversations``, in its order.  A hash is a chain, so its lines pass in a stream.
    """

    def run(batches):
        from hashlib import sha256

        for conv_id, rows in _conversations(batches, ["conv_id", "role", "text"]):
            digest, between = sha256(), ""
            for role, text in rows:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")
