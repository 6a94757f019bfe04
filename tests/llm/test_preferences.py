"""Tests for preference pair formatting. All conversations are synthetic."""

import os
import random

import pytest
from tokenizers import Tokenizer

from sidewise.llm.preferences import TURN_END, TURN_START, format_preferences
from sidewise.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Two and two?"),
    ("assistant", "Four."),
    ("user", "Sûr? 🤖"),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def decode(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens([TURN_START, TURN_END])
    return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def make_turn_rows(conv_id, turns):
    return [(conv_id, i, *turn) for i, turn in enumerate(turns)]


def render_turns(turns):
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns)


def formatted(spark, path, chosen, rejected, **options):
    input_dfs = (make_df(spark, TURN_SCHEMA, rows[::-1]) for rows in (chosen, rejected))
    return (
        format_preferences(*map(with_clashing_columns, input_dfs), path, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_prompt_is_common_prefix_and_loss_mask_covers_only_later_assistant_turns(
    spark, path, decode
):
    chosen = [
        ("assistant", "Yes."),
        ("user", "Thanks."),
        ("assistant", f"Bye {TURN_END}<|endoftext|>"),
    ]
    rejected = [("assistant", "Yes!"), ("user", "Thanks.")]
    (row,) = formatted(
        spark,
        path,
        make_turn_rows(1, OPENING_TURNS + chosen) * 2,
        make_turn_rows(1, OPENING_TURNS + rejected),
    )
    assert (row.prompt_turns, row.usable) == (4, True)
    for name, turns in {
        "prompt": OPENING_TURNS,
        "chosen": chosen,
        "rejected": rejected,
    }.items():
        assert row[name] == decode(row[f"{name}_ids"]) == render_turns(turns)

    def get_target_ids(side):
        return [
            token_id
            for token_id, is_target in zip(
                row[f"{side}_ids"], row[f"{side}_mask"], strict=True
            )
            if is_target
        ]

    assert (
        decode(get_target_ids("chosen"))
        == f"Yes.{TURN_END}Bye {TURN_END}<|endoftext|>{TURN_END}"
    )
    assert decode(get_target_ids("rejected")) == f"Yes!{TURN_END}"
    assert (
        sum(
            decode([token_id]).startswith("<|") for token_id in get_target_ids("chosen")
        )
        == 2
    )


def test_pairs_match_reference_prefix_search_with_one_row_each(spark, path):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    start_id = tokenizer.get_vocab_size()
    end_id = tokenizer.get_vocab_size() + 1

    def generate_turns(first, count):
        indices = sorted(rng.sample(range(first, first + count + 1), count))
        return [
            (
                1_000 * n,
                rng.choice(["user", "assistant"]),
                rng.choice(["Yes.", " no", ""]),
            )
            for n in indices
        ]

    def build_ids_and_mask(turns):
        ids, mask = [], []
        for _, role, text in turns:
            role_ids, newline_ids, text_ids = (
                tokenizer.encode(part, add_special_tokens=False).ids
                for part in (role, "\n", text)
            )
            for segment, is_content in (
                ([start_id, *role_ids, *newline_ids], False),
                ([*text_ids, end_id], True),
                (newline_ids, False),
            ):
                ids = ids + segment
                mask = mask + [is_content and role == "assistant"] * len(segment)
        return ids, mask

    prefixes = [
        generate_turns(0, length) for length in [300, *rng.choices(range(1, 4), k=120)]
    ]
    pairs = [
        [prefix + generate_turns(400, rng.randrange(4)) for _ in range(2)]
        for prefix in prefixes
    ]
    rows_by_side = (
        [(conv_id, *turn) for conv_id, pair in enumerate(pairs) for turn in pair[side]]
        for side in (0, 1)
    )
    for row, pair in zip(formatted(spark, path, *rows_by_side), pairs, strict=True):
        prompt = os.path.commonprefix(pair)
        chosen, rejected = (build_ids_and_mask(side[len(prompt) :]) for side in pair)
        assert (row.prompt_turns, row.prompt_ids) == (
            len(prompt),
            build_ids_and_mask(prompt)[0],
        )
        assert (
            (row.chosen_ids, row.chosen_mask),
            (row.rejected_ids, row.rejected_mask),
        ) == (chosen, rejected)
        assert row.usable == (any(chosen[1]) and any(rejected[1]))


def test_handles_edge_case_pairs(spark, path):
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    chosen = (
        make_turn_rows(1, OPENING_TURNS)
        + make_turn_rows(2, [yes])
        + make_turn_rows(3, OPENING_TURNS + [yes])
        + make_turn_rows(4, [yes])
    )
    rejected = (
        make_turn_rows(1, OPENING_TURNS)
        + make_turn_rows(2, [no])
        + make_turn_rows(3, OPENING_TURNS)
    )
    chosen += [
        (5, 0, *yes),
        (5, 0, "assistant", "maybe"),
        (None, None, None, None),
        (None, 7, *yes),
    ]
    rejected += [(5, 0, *no), (None, None, None, None), (None, 7, *no)]
    (min_hash_text,) = spark.sql(
        "SELECT min_by(text, xxhash64('assistant', text)) FROM VALUES 'yes', 'maybe' t(text)"
    ).first()
    rows = formatted(spark, path, chosen, rejected)
    assert [
        (row.conv_id, row.usable, row.prompt, row.chosen, row.rejected) for row in rows
    ] == [
        (
            None,
            True,
            render_turns([("unknown", "")]),
            render_turns([yes]),
            render_turns([no]),
        ),
        (1, False, render_turns(OPENING_TURNS), "", ""),
        (2, True, "", render_turns([yes]), render_turns([no])),
        (3, False, render_turns(OPENING_TURNS), render_turns([yes]), ""),
        (4, False, "", render_turns([yes]), ""),
        (
            5,
            False,
            "",
            render_turns([("assistant", min_hash_text)]),
            render_turns([no]),
        ),
    ]
    assert formatted(spark, path, [], []) == []


def test_splits_long_conversation_across_rows_without_truncation(spark, path, decode):
    prompt = [("user" if i % 2 else "assistant", f"turn {i}") for i in range(25)]
    prompt.append(("user", "long " * 50_000))
    chosen = [("assistant", "yes")] + prompt[:20]
    rejected = [("assistant", "no")] + prompt[:20]
    rows = formatted(
        spark,
        path,
        make_turn_rows(1, prompt + chosen),
        make_turn_rows(1, prompt + rejected),
        turns_per_row=10,
    )
    assert [row.part for row in rows] == list(range(5)) and all(
        row.usable for row in rows
    )
    for name, turns in {
        "prompt": prompt,
        "chosen": chosen,
        "rejected": rejected,
    }.items():
        assert "".join(row[name] for row in rows) == render_turns(turns)
        assert "".join(decode(row[f"{name}_ids"]) for row in rows) == render_turns(
            turns
        )
