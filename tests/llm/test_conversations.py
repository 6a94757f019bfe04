"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import math
import random
import re
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewise.llm.conversations import (
    audit_repairs,
    drop_costly_repairs,
    repair_conversations,
    get_repaired_turns,
)
from sidewise.llm.kernels.auction import Arc, AuctionSolver, merge_lattice_layers
from sidewise.llm.kernels.edits import EditCosts
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    make_df,
    collect_sorted_rows,
    session_settings,
    get_shuffled_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERT_COSTS = EditCosts(rerole=2, delete=3, insert=1, truncated=2)

ARCS = st.builds(Arc, st.integers(0, 2), st.integers(0, 2), st.integers(0, 3))
LATTICES = st.lists(
    st.lists(ARCS, min_size=3, max_size=7, unique_by=lambda arc: arc[:2]),
    min_size=2,
    max_size=5,
)


def reference_audit(rows, costs=EditCosts()):
    """Compute the expected audit by trying every edit of every row, keeping the cheapest candidate per last role."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        truncation_fault = None if last_char in ".!?" else "truncated"
        faults.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))

    def extend_candidates(candidates, edits):
        for (cost, edit_script, initials, lines), (
            edit_cost,
            op,
            role,
            text,
        ) in product(candidates, edits):
            new_initials = initials + (role[:1] or "?" if op != "D" else "")
            if re.fullmatch("s?(ua)*u?", new_initials):
                yield cost + edit_cost, edit_script + op, new_initials, lines + [
                    f"{role}:{text}"
                ] * (op != "D")

    def with_insertions(candidates):
        with_one_insertion = list(extend_candidates(candidates, insertions))
        return [
            *candidates,
            *with_one_insertion,
            *extend_candidates(with_one_insertion, insertions),
        ]

    candidates, insertions = [(0, "", "", [])], [
        (costs.insert, "I", role, "") for role in ("user", "assistant")
    ]
    for (_, role, text), fault in zip(rows, faults):
        penalty, edits = costs.truncated * (fault == "truncated"), [
            (costs.delete, "D", None, None)
        ]
        if fault in (None, "truncated"):
            edits += [
                (penalty + costs.rerole, "R", new_role, text)
                for new_role in ("user", "assistant")
            ]
            edits.append((penalty, "K", role or "", text))
        extended = sorted(
            extend_candidates(with_insertions(candidates), edits), reverse=True
        )
        candidates = list(
            {candidate[2][-1:]: candidate for candidate in extended}.values()
        )
    cost, edit_script, _, lines = min(
        candidate
        for candidate in with_insertions(candidates)
        if re.fullmatch("(s?(ua)+)?", candidate[2])
    )

    turns = {row[0] for row in rows} - {None}
    initials = [(row[1] or "")[:1] for row in rows]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def generate_noisy_conversation(rng, num_turns):
    def generate_turn(index):
        role = rng.choice(
            [["user", "assistant"][index % 2]] * 8
            + ["user", "system", "agent", "User", "", None]
        )
        text = rng.choice(
            [f"Say {index}."] * 6
            + [f"Ça va {index} ?\t\n", f"Cut {index}", "Again!", " ", "", None]
        )
        return rng.choice([2 * index] * 8 + [2 * index - 2, None]), role, text

    return [generate_turn(index) for index in range(num_turns)]


def run_repair(spark, rows, costs=EditCosts()):
    return repair_conversations(
        with_clashing_columns(make_df(spark, TURN_SCHEMA, rows)), costs
    )


@settings(deadline=None, max_examples=300)
@given(LATTICES, st.integers(0, 2))
def test_auction_finds_first_cheapest_path_and_prices_prove_optimality(
    layers, destination
):
    solver = AuctionSolver(layers, 3, destination)
    merged_layers = [
        merge_lattice_layers(layers[:1], 3),
        merge_lattice_layers(layers[1:], 3),
    ]
    for origin in range(3):
        connected_paths = (
            list(path)
            for path in product(*layers)
            if all(a.target == b.source for a, b in pairwise(path))
        )
        paths = [
            path
            for path in connected_paths
            if (path[0].source, path[-1].target) == (origin, destination)
        ]
        best_path = min(
            paths, key=lambda path: sum(arc.cost for arc in path), default=None
        )
        assert solver.cheapest_path(origin) == best_path
        assert solver.prices[0][origin] == (
            sum(arc.cost for arc in best_path) if best_path else math.inf
        )
        merged_path = best_path and [
            best_path[0],
            Arc(
                best_path[1].source, destination, sum(arc.cost for arc in best_path[1:])
            ),
        ]
        assert (
            AuctionSolver(merged_layers, 3, destination).cheapest_path(origin)
            == merged_path
        )
    for layer, (source_prices, target_prices) in zip(layers, pairwise(solver.prices)):
        assert all(
            source_prices[arc.source] <= arc.cost + target_prices[arc.target]
            for arc in layer
        )


@pytest.mark.parametrize(
    "costs, limit",
    [(EditCosts(), 500_000), (CHEAP_INSERT_COSTS, 500_000), (CHEAP_INSERT_COSTS, 6)],
)
def test_audits_match_reference_implementation(spark, group_limit, costs, limit):
    rng = random.Random(3)
    conversations = {
        conv_id: generate_noisy_conversation(rng, rng.randrange(1, 9))
        for conv_id in range(150)
    }
    # Add skew: one conversation holds a third of the rows, and another is a single row duplicated many times.
    conversations |= {
        150: [(0, "user", "Hello?")] * 140,
        None: generate_noisy_conversation(rng, 400),
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    with group_limit(limit):
        audits = collect_sorted_rows(
            audit_repairs(run_repair(spark, rng.sample(rows, len(rows)), costs))
        )
    assert audits == [
        (conv_id, *reference_audit(turns, costs))
        for conv_id, turns in conversations.items()
    ]
    assert any("I" in audit[-2] for audit in audits) == (costs == CHEAP_INSERT_COSTS)


def test_lists_each_edit_and_renumbers_repaired_turns(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi."),
        (2, "assistant", "Hi."),
        (5, "user", "Well"),
    ]
    edits_df = run_repair(
        spark,
        [(7, *row) for row in turns],
        EditCosts(rerole=9, delete=4, insert=1, truncated=2),
    )
    assert [row[3:] for row in collect_sorted_rows(edits_df)] == [
        ("K", 0, "system", "Be brief.", None, 0, False, "system", 0),
        ("I", None, None, "", None, 0, False, "user", 1),
        ("K", 1, "assistant", "Hi.", None, 0, True, "assistant", 0),
        ("D", 2, "assistant", "Hi.", "duplicate", 0, True, None, 4),
        ("K", 5, "user", "Well", "truncated", 2, False, "user", 2),
        ("I", None, None, "", None, 0, False, "assistant", 1),
    ]
    assert [row[1:] for row in collect_sorted_rows(get_repaired_turns(edits_df))] == [
        (0, "system", "Be brief."),
        (1, "user", ""),
        (2, "assistant", "Hi."),
        (3, "user", "Well"),
        (4, "assistant", ""),
    ]


def test_handles_long_texts_extreme_turn_numbers_and_small_arrow_batches(spark):
    long_text = "word " * 200_000
    long_turns = [
        (0, "user", f"{long_text}a?"),
        (1, "assistant", "Yes."),
        (2, "user", f"{long_text}b?"),
        (3, "user", f"{long_text}a?"),
    ]
    extreme_turns = [(-(2**63), "user", "First?"), (2**63 - 1, "assistant", "Last.")]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        audits = collect_sorted_rows(
            audit_repairs(
                run_repair(
                    spark,
                    [(1, *row) for row in long_turns]
                    + [(2, *row) for row in extreme_turns],
                )
            )
        )
    assert audits == [
        (1, *reference_audit(long_turns)),
        (2, None, *reference_audit(extreme_turns)[1:]),
    ]


def test_short_conversations_are_repaired_with_one_shuffle(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert get_shuffled_columns(run_repair(spark, [(1, 0, "user", "Hi.")])) == [
            ["conv_id", "turn", "role", "text"]
        ]


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    edits_df = run_repair(spark, [])
    assert (
        edits_df.collect()
        == audit_repairs(edits_df).collect()
        == get_repaired_turns(edits_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_drops_entire_conversation_when_repair_cost_per_turn_is_too_high(spark):
    rng = random.Random(8)
    conversations = {
        conv_id: generate_noisy_conversation(rng, rng.randrange(1, 9))
        for conv_id in range(60)
    }
    valid_turns = [(0, "user", "Ready?"), (1, "assistant", "Yes.")]
    conversations |= {
        60: [(0, "user", " ")],
        61: valid_turns * 2,
        None: [*valid_turns, valid_turns[-1]],
    }

    def is_within_cost_limit(rows):
        *_, cost, edit_script, _ = reference_audit(rows)
        return cost <= len(edit_script.replace("D", ""))

    edits_df = run_repair(
        spark,
        [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns],
    )
    filtered_df = drop_costly_repairs(with_clashing_columns(edits_df))
    expected = [
        (conv_id, *reference_audit(turns))
        for conv_id, turns in conversations.items()
        if is_within_cost_limit(turns)
    ]
    assert (
        collect_sorted_rows(audit_repairs(filtered_df)) == expected
        and 5 < len(expected) < 55
        and expected[-1][0] is None
    )
    assert (
        filtered_df.columns == with_clashing_columns(edits_df).columns
        and drop_costly_repairs(filtered_df.limit(0)).isEmpty()
    )
