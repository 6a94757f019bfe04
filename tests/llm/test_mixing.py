import random
import time
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewise.llm import queries, recipe
from sidewise.llm.flows import allocate_capped_shares, solve_word_allocation
from sidewise.llm.mixing import MixSettings, mix_sources
from tests.llm.corpus import documents, words
from tests.support import make_df, collect_sorted_rows

PATTERNS = [("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "b", "c")]


def reference_targets(sizes):
    """Allocate by weight, clamp sources that exceed their cap, and redistribute the rest until none do."""
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_excess_above_cap_is_redistributed():
    weights = {"a": 3, "b": 1, "c": 2, "d": 0}
    caps = {"a": 10, "b": 500, "c": 50, "d": 9, "e": 9}
    assert allocate_capped_shares(120, weights, caps) == {
        "a": 10,
        "b": 60,
        "c": 50,
        "d": 0,
        "e": 0,
    }


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.integers(0, 2), max_size=3),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 5))),
)
def test_allocation_is_min_cost_max_flow(sizes, quotas):
    def score_flows(flows):
        outflow = {pattern: sum(flow.values()) for pattern, flow in flows.items()}
        inflow = sum(map(Counter, flows.values()), Counter())
        if any(outflow[pattern] > 2 * sizes[pattern] for pattern in outflow) or any(
            inflow[source] > quotas[source] for source in inflow
        ):
            return -1, 0
        return sum(outflow.values()), -sum(
            max(outflow[pattern] - sizes[pattern], 0) for pattern in outflow
        )

    def enumerate_flows(pattern):
        splits = product(range(2 * sizes[pattern] + 1), repeat=len(pattern))
        return [
            dict(zip(pattern, split))
            for split in splits
            if sum(split) <= 2 * sizes[pattern]
        ]

    allocation = solve_word_allocation(sizes, quotas, max_epochs=2, steps_per_epoch=4)
    assert all(amount >= 0 for flow in allocation.values() for amount in flow.values())
    assert score_flows(allocation) == max(
        score_flows(dict(zip(sizes, flows)))
        for flows in product(*map(enumerate_flows, sizes))
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.frozensets(st.sampled_from("abcdef"), max_size=3).map(tuple),
        st.integers(0, 40),
        max_size=12,
    ),
    st.fixed_dictionaries(dict.fromkeys("abcdef", st.integers(0, 120))),
)
def test_flow_equals_min_cut_at_every_cost_level(sizes, quotas):
    allocation = solve_word_allocation(sizes, quotas, max_epochs=3, steps_per_epoch=2)
    assert sum(map(Counter, allocation.values()), Counter()) <= Counter(quotas)
    assert all(
        set(flow) <= set(pattern) and min(flow.values(), default=1) > 0
        for pattern, flow in allocation.items()
    )
    for step in range(1, 7):
        capacities = {pattern: size * step // 2 for pattern, size in sizes.items()}
        cut_capacities = (
            sum(quotas[source] for source in saturated)
            + sum(
                capacities[pattern]
                for pattern in sizes
                if set(pattern) - set(saturated)
            )
            for count in range(7)
            for saturated in combinations(quotas, count)
        )
        assert sum(
            min(sum(allocation[pattern].values()), capacities[pattern])
            for pattern in sizes
        ) == min(cut_capacities)


def test_allocates_over_100_000_overlapping_patterns_within_a_minute():
    rng = random.Random(3)
    sources = [f"s{i}" for i in range(40)]
    sizes = {
        tuple(sorted(rng.sample(sources, rng.randint(1, 9)))): rng.randrange(10**6)
        for _ in range(180_000)
    }
    weights = {source: 1.15**i for i, source in enumerate(sources)}
    shares = allocate_capped_shares(
        2 * sum(sizes.values()), weights, dict.fromkeys(sources, 10**12)
    )
    quotas = {source: round(share) for source, share in shares.items()}
    start_time = time.process_time()
    allocation = solve_word_allocation(sizes, quotas, max_epochs=4, steps_per_epoch=16)
    assert len(sizes) > 100_000 and time.process_time() - start_time < 60
    assert {
        source: sum(flow.get(source, 0) for flow in allocation.values())
        for source in sources
    } == quotas


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    memberships = (
        [["web"]] * 300
        + [["web", "books"], ["books", "web", "web"]] * 50
        + [["books"]] * 20
        + [None, []]
    )
    rows = [
        (doc_id, f"{doc_id} " * 10, tags) for doc_id, tags in enumerate(memberships)
    ]
    docs_df = make_df(spark, "doc_id long, text string, tags array<string>", rows)
    selection = (
        mix_sources(docs_df, {"web": 1, "books": 1}, MixSettings(volume=0.5), "tags")
        .selection()
        .collect()
    )
    assert max(len(row.taken_for) for row in selection) == 1
    docs_per_source = Counter(source for row in selection for source in row.taken_for)
    assert docs_per_source == pytest.approx({"web": 105.5, "books": 105.5}, abs=2)
    assert all(set(row.taken_for) <= set(row.sources) for row in selection) and len(
        selection
    ) == len(rows)


def test_mix_meets_targets_and_emits_selected_copies_regardless_of_partitioning(spark):
    rng = random.Random(11)
    sources = ["big"] * 6 + ["Zoo", "é", None]
    rows = [
        (doc_id, "w " * rng.randrange(50), None, rng.choice(sources))
        for doc_id in range(900)
    ]
    docs_df = documents(
        spark,
        rows + [(None, "no id", None, "big"), (901, None, None, "silent"), rows[0]],
    )
    mix = recipe.build_standard_mix(docs_df)
    selection = mix.selection().collect()
    quotas = {row.source: row for row in mix.quotas.collect()}
    assert sum(row.target for row in quotas.values()) == pytest.approx(
        1.5 * sum(row.size for row in selection)
    )
    for source, quota in quotas.items():
        assert quota.target == 2 * quota.source_size or source == "big"
        assert sum(
            row.taken for row in selection if row.sources == [source]
        ) == pytest.approx(quota.target, abs=50)
    assert len(selection) == docs_df.count() and all(
        row.taken <= 2 * row.size for row in selection
    )

    mixed_df = recipe.build_standard_mix(docs_df.repartition(3)).documents()
    assert mixed_df.columns == docs_df.columns
    expected_copies = Counter(row.doc_id for row in selection for _ in row.taken_for)
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


@pytest.mark.parametrize("volume, copies", [(1.4, 1), (1.5, 2)])
def test_long_document_is_sampled_whole_and_ties_round_up(spark, volume, copies):
    mix = mix_sources(
        documents(spark, [(1, "word " * 2_000_000, None, "x")]),
        {"x": 1},
        MixSettings(volume=volume),
    )
    assert collect_sorted_rows(mix.selection().select("size", "taken")) == [
        (2_000_000, copies * 2_000_000)
    ]


def test_handles_empty_input_and_rejects_too_many_patterns(spark):
    mix = recipe.build_standard_mix(documents(spark, []))
    assert mix.selection().collect() == mix.documents().collect() == []
    with pytest.raises(ValueError, match="more than 1 membership"):
        mix_sources(
            documents(spark, [(1, "a", None, "x"), (2, "b", None, "y")]),
            {},
            MixSettings(max_patterns=1),
        )


def test_source_mix_query_is_within_half_a_document_of_each_target(spark, medium_dir):
    mixed_df = queries.source_mix(spark, medium_dir).join(
        recipe.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    source_stats_df = mixed_df.groupBy("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        collect_sorted_rows(
            source_stats_df.filter(
                "abs(`sum(taken)` - `max(target)`) > `max(size)` / 2 + 1"
            )
        )
        == []
    )

    sizes = Counter()
    for source, text in mixed_df.select("source", "text").collect():
        sizes[source] += len(words(text))
    assert dict(
        source_stats_df.select("source", "max(target)").collect()
    ) == pytest.approx(reference_targets(sizes))
