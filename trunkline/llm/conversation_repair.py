"""Repair of conversation structure by aligning turns to an alternating pattern of roles.

A well-formed conversation is empty, or an optional system turn and then pairs of user and assistant
turns.  The turns are aligned to the pattern of every feasible length by the Wagner-Fischer method; as
all lengths end alike, one table read from the end serves them all.  A simple repair gives a first cost,
and only cells that a cheaper repair could pass through are computed (Ukkonen's bands).  The audits of
all cheapest alignments are traced back and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_NEVER = 1 << 29
_ROLES = {"u": "user", "a": "assistant"}

_REPAIRED = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, turns array<struct<role: string, text: string>>"
)
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_ARROW = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("turns", pa.list_(_TURN)),
])


def find_faults(turns: list[tuple[str, str]]) -> str:
    """First fault of each ``(role, text)``: ``b`` blank, ``d`` duplicate, ``t`` truncated, or ``-``."""
    seen, faults = set(), []
    for turn in turns:
        last = turn[1].rstrip(" \t\n\v\f\r")[-1:]
        faults.append("b" if not last else "d" if turn in seen else "-" if last in ".!?" else "t")
        seen.add(turn)
    return "".join(faults)


def _simple_repair(initials: str) -> int:
    """Cost of mending each turn where it stands, beyond what truncation costs anyway."""
    cost = placed = system = 0
    for initial in initials:
        if initial == "s" and not placed and not system:
            system = 1
        elif initial == "ua"[placed % 2]:
            placed += 1
        else:  # a user or assistant turn lacks the one before it
            cost += INSERT if initial in "ua" else REROLE
            placed += 2 if initial in "ua" else 1
    return cost + INSERT * (placed % 2) + 2 * INSERT * (system and not placed)


def _align(initials: str, cut: list[bool]) -> tuple[int, str]:
    """Cheapest cost and audit for turns that may all stay; ``cut`` tells the truncated ones.

    Costs are counted beyond one for each truncated turn, which it adds unless it is deleted."""
    n, most = len(initials), _simple_repair(initials)
    delete = [DELETE - TRUNCATED * c for c in cut]
    change = {want: [0 if r == want else REROLE for r in initials] for want in "ua"}
    # table[i, d] is for the last i turns and the last j = i + d - reach roles of ...uaua.
    reach = most // min(INSERT, DELETE - TRUNCATED)
    width = 2 * reach + 1
    places, inserts = np.arange(-reach, reach + 1), INSERT * np.arange(width, dtype=np.int32)
    table = np.full((n + 1, width + 1), _NEVER, np.int32)  # the last column stays out of reach
    for i in range(n + 1):
        j = i + places
        if i:
            matched = np.where(j % 2 == 1, change["a"][n - i], change["u"][n - i])
            row = np.minimum(table[i - 1, 1:] + delete[n - i], np.where(j > 0, table[i - 1, :-1] + matched, _NEVER))
            row[j < 0] = _NEVER
        else:
            row = np.where(j == 0, 0, _NEVER)
        table[i, :-1] = np.minimum(np.minimum.accumulate(row - inserts) + inserts, _NEVER)

    def left(i: int, j: int) -> int:
        return int(table[i, j - i + reach]) if abs(j - i) <= reach and j >= 0 else _NEVER

    # A pattern of even length, alone or after a system turn that is kept.
    lengths = lambda i, least: range(max(least, (i - reach) // 2 * 2), i + reach + 1, 2)
    starts = [(left(n, j), -1, n, j) for j in lengths(n, 0)]
    gone = 0
    for k, initial in enumerate(initials):
        if initial == "s":
            starts += [(gone + left(n - k - 1, j), k, n - k - 1, j) for j in lengths(n - k - 1, 2)]
        gone += delete[k]
        if gone > most:
            break
    least = min(starts)[0]

    def trace(i: int, j: int) -> str:
        """The first of the cheapest audits in ASCII order."""
        audit = []
        while i or j:
            cost = left(i, j)
            if i and left(i - 1, j) + delete[n - i] == cost:
                audit.append("D")
                i -= 1
            elif j and left(i, j - 1) + INSERT == cost:
                audit.append("I")
                j -= 1
            else:
                audit.append("R" if change["a" if j % 2 else "u"][n - i] else "K")
                i, j = i - 1, j - 1
        return "".join(audit)

    audits = {("D" * k + "K" if k >= 0 else "") + trace(i, j) for cost, k, i, j in starts if cost == least}
    return least + TRUNCATED * sum(cut), min(audits)


@lru_cache(maxsize=10_000)
def cheapest_audit(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits (K keep, R change role, D delete, I insert) of the cheapest repair, the first in
    ASCII order among equals.  Each turn has its role's initial and a fault from :func:`find_faults`."""
    stay = [i for i, fault in enumerate(faults) if fault not in "bd"]
    cost, edits = _align("".join([initials[i] for i in stay]), [faults[i] == "t" for i in stay])
    # Turns that must go do so before anything is inserted at their place.
    audit, at = [], 0
    for edit in edits:
        while at < len(faults) and faults[at] in "bd":
            audit.append("D")
            at += 1
        audit.append(edit)
        at += edit != "I"
    return cost + DELETE * (len(faults) - len(stay)), "".join(audit) + "D" * (len(faults) - at)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; inserted ones have no text."""
    repaired, at = [], 0
    system = len(audit.replace("D", "")) % 2
    for edit in audit:
        place = len(repaired) - system
        role = _ROLES["ua"[place % 2]]
        if edit == "I":
            repaired.append((role, ""))
            continue
        if edit != "D":
            repaired.append(turns[at] if edit == "K" else (role, turns[at][1]))
        at += 1
    return repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, gaps, turns in zip(*(column.to_pylist() for column in batch.columns)):
            turns = [(t["role"], t["text"]) for t in turns]
            initials, faults = "".join([role[:1] or " " for role, _ in turns]), find_faults(turns)
            cost, audit = cheapest_audit(initials, faults)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            repaired = [{"role": role, "text": text} for role, text in apply_audit(turns, audit)]
            rows.append((conv_id, gaps, *map(faults.count, "bdt"), illegal, cost, audit, repaired))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _ARROW)], schema=_ARROW)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair each conversation of ``turns(conv_id, turn, role, text)`` at the least cost.

    Keeping a turn costs nothing, another role (user or assistant) 2, deletion 3 and an inserted turn
    without text 2; a truncated turn that stays adds 1.  Blank turns and repeats of an earlier turn must
    go.  Returns one row per conversation: missing turn numbers (``gaps``), turns by first fault
    (``blank``, ``duplicate``, ``truncated``), neighbours whose roles cannot follow each other
    (``illegal``), the ``cost``, the ``audit`` of edits in order and the repaired ``turns``.

    Turns are taken by number, those without one first, and equal numbers by role and text.  A null
    role or text counts as a space.  Rows with a null ``conv_id`` form one conversation.  Other columns
    are ignored; no rows give no conversations.  A conversation is handled whole in one task.
    """
    said = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    number = F.col("turn")
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.countDistinct(number), F.lit(0)).cast("bigint").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("turn", *said))).alias("turns"),
    )
    return whole.mapInArrow(_repair, _REPAIRED)
