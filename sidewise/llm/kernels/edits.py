"""Edit lattice for repairing a conversation into an optional system turn followed by user/assistant pairs.

A state tracks the last turn of the repaired conversation, and each row is a layer of arcs between states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from sidewise.llm.kernels.auction import Arc

# The last row transitions back to OUTSIDE, so a complete conversation is a path that starts and ends there.
OUTSIDE, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

KEEP, REROLE, DELETE, INSERT = "KRDI"

# A row's kind is the 1-based index of its role's initial in this string (0 for any other role), plus its bit flags.
ROLE_INITIALS = "sua"
TRUNCATED, VOID, LAST = 4, 8, 16

_TRANSITIONS = {
    (OUTSIDE, "s"): AFTER_SYSTEM,
    (OUTSIDE, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_CLOSING_INSERTIONS = {
    OUTSIDE: "",
    AFTER_SYSTEM: "ua",
    AFTER_USER: "a",
    AFTER_ASSISTANT: "",
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row costs 0, and ``truncated`` is a penalty per truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and an insertion must cost at least 1"
            )

    def by_letter(self) -> dict[str, int]:
        return {KEEP: 0, REROLE: self.rerole, DELETE: self.delete, INSERT: self.insert}


def build_row_arcs(kind: int, costs: EditCosts) -> dict[Arc, list[str]]:
    """Return the cheapest arc and its edits for each pair of states, given a row kind, sorted by opcodes.

    An edit is a one-letter opcode followed by the initial of the resulting role. Deletions have no role.
    """
    cost_by_opcode, candidates = costs.by_letter(), []
    for source in STATES:
        for target, edits in _candidate_edits(source, kind):
            penalty = costs.truncated if kind & TRUNCATED and edits != [DELETE] else 0
            if kind & LAST:
                target, edits = OUTSIDE, edits + [
                    INSERT + role for role in _CLOSING_INSERTIONS[target]
                ]
            opcodes = "".join(edit[0] for edit in edits)
            candidates.append(
                (
                    penalty + sum(map(cost_by_opcode.get, opcodes)),
                    opcodes,
                    source,
                    target,
                    edits,
                )
            )

    best = {}
    for cost, opcodes, source, target, edits in sorted(candidates):
        best.setdefault((source, target), (opcodes, Arc(source, target, cost), edits))
    return {arc: edits for _, arc, edits in sorted(best.values())}


def _candidate_edits(state: int, kind: int) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(next state, edits)`` pairs, skipping consecutive insertions and insert-then-delete, which are never preferred."""
    yield state, [DELETE]
    if kind & VOID:
        return
    role = f" {ROLE_INITIALS}"[kind % TRUNCATED]
    for from_state, insertions in (
        (state, []),
        (_TRANSITIONS[state, _expected_role(state)], [INSERT + _expected_role(state)]),
    ):
        if (from_state, role) in _TRANSITIONS:
            yield _TRANSITIONS[from_state, role], [*insertions, KEEP + role]
        yield _TRANSITIONS[from_state, _expected_role(from_state)], [
            *insertions,
            REROLE + _expected_role(from_state),
        ]


def _expected_role(state: int) -> str:
    return "a" if state == AFTER_USER else "u"
