"""Conversation repair: the cheapest edits after which roles alternate as they should.

A conversation may begin with a system turn; user and assistant then take turns, and the
assistant has the last word. Each turn is kept, given the other role or deleted, and
turns without text may be inserted anywhere. These choices form a lattice: a place is
(turns passed, role before it), an edit leads to another place at a cost. Two Dijkstra
searches run towards each other, from the start and from the end; where they meet, all
crossings of the least cost are finished and the smallest audit among them is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# What an undeleted turn costs whose text breaks off.
TRUNCATED_COST = 1

START = "-"
# Which roles (by initial) may follow a role, and after which a conversation may end.
NEXT = {START: "su", "s": "u", "u": "a", "a": "u"}
ENDS = (START, "a")
LEGAL_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"

# The state of a turn, as far as its repair depends on it.
SOUND, BROKEN_OFF, USELESS = ".", "~", "x"

# A path is (edit, rest of the path, its number of edits), or None for an empty one.
Path = tuple


def _edits(turn: str) -> list[tuple[str, str, int]]:
    """Edits that pass a turn, as (edit, role it leaves or '' for none, cost)."""
    role, state = turn
    out = [(DELETE, "", COST[DELETE])]
    if state != USELESS:
        more = TRUNCATED_COST * (state == BROKEN_OFF)
        out += [(KEEP, role, COST[KEEP] + more), *((REROLE, r, COST[REROLE] + more) for r in ROLES)]
    return out


def _steps(turns: list[str]) -> tuple[dict, dict]:
    """For each kind of turn, and for None (no turn is passed): steps by the role before, and by the role after."""
    ahead, back = {}, {}
    for turn in {*turns, None}:
        edits = _edits(turn) if turn else [(INSERT, r, COST[INSERT]) for r in ROLES]
        steps = [(a, b or a, edit, cost) for a in NEXT for edit, b, cost in edits if not b or b in NEXT[a]]
        ahead[turn] = {r: [(b, edit, cost) for a, b, edit, cost in steps if a == r] for r in NEXT}
        back[turn] = {r: [(a, edit, cost) for a, b, edit, cost in steps if b == r] for r in NEXT}
    return ahead, back


def _text(path: Path | None) -> Iterator[str]:
    while path:
        yield path[0]
        path = path[1]


def _less(a: Path | None, b: Path | None, forward: bool) -> bool:
    """Whether path a reads smaller than b. Paths from the start are linked from their end, so the
    first difference is the last one found before they join; paths to the end are linked in order."""
    if not forward:
        while a is not b:
            if a is None or b is None or a[0] != b[0]:
                return a is None or (b is not None and a[0] < b[0])
            a, b = a[1], b[1]
        return False
    shorter = (a[2] if a else 0) < (b[2] if b else 0)
    while (a[2] if a else 0) > (b[2] if b else 0):
        a = a[1]
    while (b[2] if b else 0) > (a[2] if a else 0):
        b = b[1]
    less = shorter
    while a is not b:
        if a[0] != b[0]:
            less = a[0] < b[0]
        a, b = a[1], b[1]
    return less


class _Search:
    """One of the two searches: settled places with their cost and best path."""

    def __init__(self, turns: list[str], steps: dict, forward: bool):
        self.turns, self.steps, self.forward = turns, steps, forward
        self.settled: dict[tuple[int, str], tuple[int, Path | None]] = {}
        at, roles = (0, START) if forward else (len(turns), ENDS)
        self.found = {(at, r): (0, None) for r in roles}
        # At equal cost, places that fewer turns lead to come first: keeping is free, but always passes a turn.
        self.heap = [(0, 0, at, r) for r in roles]

    def next_cost(self) -> float:
        while self.heap and (self.heap[0][2], self.heap[0][3]) in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> Iterator[tuple[tuple[int, str], int]]:
        """Settle the nearest place; give each place it leads to, with the cost of getting there."""
        cost, passed, i, role = heappop(self.heap)
        if (i, role) in self.settled:
            return
        path = self.found[i, role][1]
        self.settled[i, role] = (cost, path)
        yield (i, role), cost
        on = i < len(self.turns) if self.forward else i > 0
        passing = [(self.turns[i if self.forward else i - 1], 1)] if on else []
        for turn, by in [*passing, (None, 0)]:
            for other, edit, more in self.steps[turn][role]:
                place = (i + by if self.forward else i - by, other)
                known = self.found.get(place)
                new = (edit, path, (path[2] if path else 0) + 1)
                if place in self.settled or (known and known[0] < cost + more):
                    pass
                elif known is None or known[0] > cost + more or _less(new, known[1], self.forward):
                    self.found[place] = (cost + more, new)
                    heappush(self.heap, (cost + more, passed + by, *place))
                yield place, cost + more


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: the edits' initials in order, the smallest text if several cost the same.

    Each turn is two characters: the initial of its role, and SOUND, BROKEN_OFF or USELESS (must go).
    """
    ahead, back = _steps(turns)
    there, here = _Search(turns, ahead, True), _Search(turns, back, False)
    least, layer = float("inf"), 0
    # A place that neither search has settled after this costs more than the least.
    while there.next_cost() + here.next_cost() <= least:
        one, other = (there, here) if there.next_cost() <= here.next_cost() else (here, there)
        for place, cost in one.settle():
            if place in other.settled and cost + other.settled[place][0] < least:
                least, layer = cost + other.settled[place][0], place[0]
    # Every repair passes this layer. Finish the places there that a cheapest one may pass.
    audits = []
    for role in NEXT:
        place = (layer, role)
        for one, other in ((there, here), (here, there)):
            while place not in one.settled and place in other.settled and one.next_cost() + other.settled[place][0] <= least:
                for _ in one.settle():
                    pass
        if place in there.settled and place in here.settled:
            (a, before), (b, after) = there.settled[place], here.settled[place]
            if a + b == least:
                audits.append("".join(_text(before))[::-1] + "".join(_text(after)))
    return int(least), min(audits)


_known_edits = lru_cache(maxsize=100_000)(lambda turns: cheapest_edits([turns[i : i + 2] for i in range(0, len(turns), 2)]))


def _repair(turns: list[int | None], roles: list[str], texts: list[str]) -> dict:
    """Faults and repair of one conversation, given in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, states = set(), []
    for said in zip(roles, texts, strict=True):
        end = said[1].rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if said in seen else "truncated" if end not in ".!?" else None
        seen.add(said)
        if fault:
            faults[fault] += 1
        states.append(SOUND if fault is None else BROKEN_OFF if fault == "truncated" else USELESS)
    initials = [r[:1] or "?" for r in roles]
    cost, audit = _known_edits("".join(i + s for i, s in zip(initials, states, strict=True)))
    new_roles, new_texts, at, before = [], [], 0, START
    for edit in audit:
        if edit != DELETE:
            kept = edit == KEEP
            before = initials[at] if kept else NEXT[before][-1]
            new_roles.append(roles[at] if kept else ROLES[before])
            new_texts.append("" if edit == INSERT else texts[at])
        at += edit != INSERT
    numbers = {t for t in turns if t is not None}
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit, "roles": new_roles, "texts": new_texts,
    }


def repair_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the repaired turns.

    Turns stand in order of ``turn``, null first, then of role and text. A null role or
    text counts as empty. A turn's first fault counts: blank (nothing but white space),
    duplicate (role and text stood earlier), truncated (doesn't end in . ! or ?). Returns
    conversation, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles don't fit), cost, audit (see ``cheapest_edits``), roles and
    texts. Conversations are dealt out over the tasks; a task holds one at a time.
    """
    known = rows.select(
        F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"),
        F.coalesce(role, F.lit("")).alias("r"), F.coalesce(text, F.lit("")).alias("x"),
    )
    kind = rows.schema[conversation].dataType.simpleString()
    schema = f"c {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles array<string>, texts array<string>"

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for batch in batches:
            done = []
            turns = [None if t != t else int(t) for t in batch["t"]]
            for row in zip(batch["c"], turns, batch["r"], batch["x"], strict=True):
                if held and held[0][0] != row[0] and not (pd.isna(held[0][0]) and pd.isna(row[0])):
                    done.append({"c": held[0][0]} | _repair(*map(list, list(zip(*held, strict=True))[1:])))
                    held = []
                held.append(row)
            if done:
                yield pd.DataFrame(done)
        if held:
            yield pd.DataFrame([{"c": held[0][0]} | _repair(*map(list, list(zip(*held, strict=True))[1:]))])

    ordered = known.repartition("c").sortWithinPartitions("c", F.asc_nulls_first("t"), "r", "x")
    return ordered.mapInPandas(repair, schema).withColumnRenamed("c", conversation)
