"""Repairing conversations whose turns were lost, doubled, cut short or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. For each length that such a string of roles can have, the turns are aligned to
it with least cost (Wagner-Fischer). The strings of all lengths end alike, so one table of costs
from any turn to the end serves all of them. A simple repair is made first: what it costs bounds
how many turns the best one can insert or delete, and only that band of the table is filled
(Ukkonen). The cheapest alignments are traced back, and of their lists of edits the first in
alphabetical order is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.common import text_function

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_END = ".!?"
NEVER = float("inf")
SPEAKERS = {"u": "user", "a": "assistant"}
#: Pairs of neighbouring speakers, by initial, that a sound conversation has.
LEGAL = {"su", "ua", "au"}

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def faults(roles: Sequence[str], texts: Sequence[str]) -> list[int]:
    """The first fault of every turn: no text, the same as an earlier one, or no end of a sentence."""
    seen, found = set(), []
    for turn in zip(roles, texts, strict=True):
        words = turn[1].strip(WHITE_SPACE)
        if not words:
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(SOUND if words[-1] in SENTENCE_END else TRUNCATED)
        seen.add(turn)
    return found


def _simple_repair_cost(initials: Sequence[str], found: Sequence[int]) -> int:
    """What it costs to delete blank and repeated turns and to fill in whoever should have spoken."""
    cost, kept = 0, ""
    for initial, fault in zip(initials, found, strict=True):
        if fault in (BLANK, DUPLICATE):
            cost += DELETE
            continue
        cost += UNFINISHED * (fault == TRUNCATED)
        due = "a" if kept == "u" else "u"
        if initial == "s" and not kept:
            kept = "s"
        elif initial in SPEAKERS:
            cost += INSERT * (initial != due)
            kept = initial
        else:
            cost += REROLE
            kept = due
    cost += {"u": INSERT, "s": 2 * INSERT}.get(kept, 0)
    return min(cost, DELETE * len(initials))


class Alignment:
    """Least costs of turning the last turns into the last roles of a sound conversation."""

    def __init__(self, initials: Sequence[str], found: Sequence[int]):
        self.initials, self.found = initials, found
        self.n = n = len(initials)
        self.bound = _simple_repair_cost(initials, found)
        self.rows: list[tuple[int, list[float]]] = [(0, [])] * (n + 1)
        for i in range(n, -1, -1):
            low, high = max(0, n - i - self.bound // DELETE), n - i + self.bound // INSERT
            costs: list[float] = []
            for left in range(low, high + 1):
                best = 0 if i == n and not left else NEVER
                if i < n:
                    best = min(self.cost(i + 1, left) + DELETE, self.cost(i + 1, left - 1) + self.change(i, left))
                if costs:
                    best = min(best, costs[-1] + INSERT)
                costs.append(best)
            self.rows[i] = low, costs

    def cost(self, i: int, left: int) -> float:
        """Of aligning the turns from ``i`` on to the last ``left`` roles."""
        low, costs = self.rows[i]
        return costs[left - low] if 0 <= left - low < len(costs) else NEVER

    def change(self, i: int, left: int) -> float:
        """Of keeping turn ``i`` as the first of the last ``left`` roles, under a new role if need be."""
        if self.found[i] in (BLANK, DUPLICATE):
            return NEVER
        right = self.initials[i] == ("a" if left % 2 else "u")
        return REROLE * (not right) + UNFINISHED * (self.found[i] == TRUNCATED)

    def edits(self, i: int, left: int) -> str:
        """The first in alphabetical order of the cheapest edits from turn ``i`` on."""
        done = []
        while i < self.n or left:
            cost = self.cost(i, left)
            if i < self.n and self.cost(i + 1, left) + DELETE == cost:
                done.append("D")
                i += 1
            elif left and self.cost(i, left - 1) + INSERT == cost:
                done.append("I")
                left -= 1
            else:
                done.append("K" if self.initials[i] == ("a" if left % 2 else "u") else "R")
                i, left = i + 1, left - 1
        return "".join(done)

    def best(self) -> tuple[int, str]:
        """Least cost, and its edits: K(eep), R(erole), D(elete) and I(nsert)."""
        low, costs = self.rows[0]
        ways = [(cost, -1, left) for left, cost in enumerate(costs, low) if left % 2 == 0]
        for i, initial in enumerate(self.initials):
            if initial == "s" and self.found[i] in (SOUND, TRUNCATED):
                # This one opens the conversation, and all turns before it go.
                opening = DELETE * i + UNFINISHED * (self.found[i] == TRUNCATED)
                low, costs = self.rows[i + 1]
                ways += [(opening + cost, i, left) for left, cost in enumerate(costs, low) if left and left % 2 == 0]
        least = min(cost for cost, _, _ in ways)
        audits = [
            self.edits(0, left) if i < 0 else "D" * i + "K" + self.edits(i + 1, left)
            for cost, i, left in ways
            if cost == least
        ]
        return int(least), min(audits)


def apply_edits(audit: str, roles: Sequence[str], texts: Sequence[str]) -> tuple[list[str], list[str]]:
    """Roles and texts of the repaired conversation; inserted turns have empty texts."""
    new_roles: list[str] = []
    new_texts: list[str] = []
    i = 0
    for edit in audit:
        if edit in "IR":
            new_roles.append(SPEAKERS["a" if new_roles and new_roles[-1][:1] == "u" else "u"])
        elif edit == "K":
            new_roles.append(roles[i])
        if edit != "D":
            new_texts.append("" if edit == "I" else texts[i])
        i += edit != "I"
    return new_roles, new_texts


def _repairer() -> Callable[..., tuple]:
    def repair(turns, roles, texts) -> tuple:
        numbers = {int(turn) for turn in turns if turn is not None and turn == turn}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found = faults(roles, texts)
        initials = [role[:1] for role in roles]
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
        cost, audit = Alignment(initials, found).best()
        counts = [found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        return gaps, *counts, illegal, cost, audit, *apply_edits(audit, roles, texts)

    return repair


def repair_conversations(
    turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: what was wrong, the cheapest repair, and the repaired turns.

    Turns are taken by number, those without one first; turns of equal number by role and text.
    ``gaps`` counts missing numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first
    fault, and ``illegal`` neighbours that may not follow each other. ``audit`` lists the edits:
    K(eep), R(erole), D(elete), I(nsert). A NULL role or text counts as one space, so it is no known
    speaker or blank. Rows without a conversation's id form one conversation. Columns of other
    names are not used. A conversation is read as a whole, as its repaired text is one value.
    """
    space = F.lit(" ")
    row = F.struct(
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), space).alias("role"),
        F.coalesce(F.col(text), space).alias("text"),
    )
    whole = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    fields = (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "roles array<string>, texts array<string>"
    )
    repaired = text_function(_repairer, fields)("turns.turn", "turns.role", "turns.text")
    return whole.select(conversation, repaired.alias("repair")).select(conversation, "repair.*")
