"""Repairs of conversations, compared with a search of all lists of edits."""

import heapq
import random

import pytest
from ledgerfold.llm.conversation_repair import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    Alignment,
    apply_edits,
    faults,
    repair_conversations,
)


def brute_force(initials: str, found: list[int]) -> tuple[int, str]:
    """The cheapest edits, the alphabetically first of equals, by Dijkstra's search over edits."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, spoke = heapq.heappop(heap)
        if (i, spoke) in done:
            continue
        done.add((i, spoke))
        if i == len(initials) and spoke in ("", "a"):
            return cost, audit
        due = "a" if spoke == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due))
        if i < len(initials):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, spoke))
            if found[i] not in (BLANK, DUPLICATE):
                extra = 3 * (found[i] == TRUNCATED)
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, due))
                if initials[i] == due or (initials[i] == "s" and not spoke):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, initials[i]))
    raise AssertionError("No repair")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 8, 12, 40])
def test_cheapest_edits_equal_brute_force(size):
    chance = random.Random(size)
    for _ in range(300 if size < 20 else 40):
        initials = "".join(chance.choices("uast", (8, 8, 2, 1), k=size))
        if chance.random() < 0.5:
            initials = ("s" + "ua" * size)[:size]
            initials = "".join(chance.choice("uas") if chance.random() < 0.2 else c for c in initials)
        found = chance.choices((SOUND, BLANK, DUPLICATE, TRUNCATED), (12, 1, 1, 2), k=size)
        assert Alignment(initials, found).best() == brute_force(initials, found), (initials, found)


def test_faults_and_edits():
    roles = ["user", "user", "assistant", "user", "user"]
    texts = ["Hi.", "Hi.", "Yes, ", "\t ", "Bye! \n"]
    assert faults(roles, texts) == [SOUND, DUPLICATE, TRUNCATED, BLANK, SOUND]
    assert apply_edits("KDKDKI", roles, texts) == (["user", "assistant", "user", "assistant"], ["Hi.", "Yes, ", "Bye! \n", ""])


def test_repaired_conversations(spark):
    # The turns are made up for this test.
    rows = [
        (1, 3, "assistant", "Fine."), (1, 0, "system", "Help."), (1, 1, "user", "How?"),
        (2, None, None, None), (2, 5, "user", "What"), (2, 9, "assistant", "That."),
        (None, 1, "user", "Who?"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS audit")
    found = {row.conv_id: row for row in repair_conversations(turns).collect()}
    assert found[1][1:8] == (1, 0, 0, 0, 0, 0, "KKK")
    assert (found[1].roles, found[1].texts) == (["system", "user", "assistant"], ["Help.", "How?", "Fine."])
    assert found[2][1:8] == (3, 1, 0, 1, 1, 7, "DKK")
    assert found[None][1:8] == (0, 0, 1, 0, 1, 4, "KDK")
    assert repair_conversations(turns.limit(0)).count() == 0
