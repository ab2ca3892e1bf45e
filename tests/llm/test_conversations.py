"""Conversation repair against an exhaustive search. All turns are made up for the test."""

import random
from heapq import heappop, heappush

from skillpanel.llm import conversations as c


def exhaustive(turns):
    """Least (cost, audit) by one search over all places."""
    heap, settled = [(0, "", 0, c.START)], {}
    while heap:
        cost, audit, i, role = heappop(heap)
        if (i, role) in settled:
            continue
        settled[i, role] = (cost, audit)
        steps = [("I", r, 2, 0) for r in "ua"]
        if i < len(turns):
            own, state = turns[i]
            steps.append(("D", role, 3, 1))
            if state != c.USELESS:
                more = state == c.BROKEN_OFF
                steps += [("K", own, more, 1), ("R", "u", 2 + more, 1), ("R", "a", 2 + more, 1)]
        for edit, new, more, by in steps:
            if edit == "D" or new in c.NEXT[role]:
                heappush(heap, (cost + more, audit + edit, i + by, new))
    return min(settled[len(turns), r] for r in c.ENDS if (len(turns), r) in settled)


def test_cheapest_edits_are_those_of_an_exhaustive_search():
    rng = random.Random(2)
    for n in list(range(10)) * 200:
        turns = [rng.choice("uuaas ?") + rng.choice("...~x") for _ in range(n)]
        assert c.cheapest_edits(turns) == exhaustive(turns), turns


def test_long_conversations_are_searched_quickly():
    turns = [random.Random(1).choice("ua") + "." for _ in range(20_000)]
    cost, audit = c.cheapest_edits(turns)
    assert len(audit) >= len(turns) and cost % 2 == 0


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, None, "user", "One."), (2, 3, "user", "Two"), (2, 5, "assistant", " \t"), (2, 6, "user", "One."),
        (3, 1, None, None), (None, 1, "assistant", "Hm."), (None, 2, "tool", "Ok."),
    ]
    schema = "conv_id long, turn long, role string, text string"
    extra = spark.createDataFrame(rows, schema).selectExpr("*", "'x' AS audit", "1 AS c")
    found = {r.conv_id: r for r in c.repair_conversations(extra).collect()}
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [found[1][k] for k in counts] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert found[1].roles == ["system", "user", "assistant"] and found[1].texts == ["Be brief.", "Why?", "So."]
    # Keep the first, give the second to the assistant, delete the blank and the repeated turn.
    assert [found[2][k] for k in counts] == [1, 1, 1, 1, 1, 9, "KRDD"]
    assert found[2].roles == ["user", "assistant"] and found[2].texts == ["One.", "Two"]
    assert [found[3][k] for k in counts] == [0, 1, 0, 0, 0, 3, "D"] and found[3].roles == []
    assert [found[None][k] for k in counts] == [0, 0, 0, 0, 1, 4, "RR"]
    assert c.repair_conversations(spark.createDataFrame([], schema)).count() == 0
