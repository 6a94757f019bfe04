"""Format pairs of chosen and rejected conversations for preference training.

Turns are compared by hash, so the text is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sidewise.llm.frames import attach, map_batches
from sidewise.llm.kernels.arrays import lengths_to_offsets, ranges
from sidewise.llm.vocabulary import BroadcastTokenizer
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import materialize
from sidewise.operators.skew import lookup_join

# ChatML turn delimiters. They take the first two token ids after the tokenizer's vocabulary.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TARGET_ROLE = "assistant"
MISSING_ROLE = "unknown"
MISSING_TURN = -(2**63)

SIDES = ("chosen", "rejected")
TOKENIZE_BATCH_ROWS = 256
OUTPUT_SCHEMA = """
    conv_id long, part long, usable boolean, prompt_turns int, prompt string, chosen string, rejected string,
    prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>
"""


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    turns_per_row: int | None = None,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and two completions.

    Both inputs have one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. The ``prompt`` is
    the longest prefix of turns that match on number, role and text, and is rendered and tokenized once.
    ``chosen`` and ``rejected`` hold the remaining turns of each side. All three have an ``_ids`` column,
    and each completion has a loss ``_mask`` that is true for assistant text and its end delimiter.
    Delimiter strings inside a text are tokenized as plain text. A pair is ``usable`` if both
    completions contain an assistant turn and no turn has conflicting rows.

    By default each pair produces one row, with ``part`` 0, regardless of turn count or text length.
    If a conversation may be too large for one row, set ``turns_per_row`` to split it into parts of that
    many turns. Concatenate the parts in order to rebuild it; ``usable`` applies to the whole pair.

    Exact duplicate rows are deduplicated. If different rows share a side and turn, the one with the lowest
    hash is kept and the turn is marked as conflicting. A null turn sorts first, a null role becomes
    ``unknown``, a null text becomes empty, and all null ids form one pair. A missing side has no turns,
    and empty inputs produce no rows. Other columns are ignored.
    """
    turns = _normalize_turns(chosen, "chosen").union(
        _normalize_turns(rejected, "rejected")
    )
    aligned = materialize(_align_turn_hashes(turns))
    winning_hash = when(col("side") == "chosen", col("chosen")).otherwise(
        col("rejected")
    )
    resolved = attach(turns, aligned.filter("disputed"), ["pair", "turn"], "left")
    resolved = resolved.filter(winning_hash.isNull() | (winning_hash == col("hash")))

    distinct_turns = collect_set(struct("turn", "side", "role", "text")).alias("turns")
    if turns_per_row is None:
        grouped = (
            resolved.groupBy("pair")
            .agg(distinct_turns)
            .join(_find_divergence_points(aligned), "pair")
            .withColumn("part", expr("0L"))
        )
    else:
        numbered = add_running_columns(
            aligned.select("pair", "turn"), ["pair"], ["turn"], "number"
        )
        turn_parts = materialize(
            numbered.selectExpr(
                "pair", "turn", f"(number - 1) DIV {turns_per_row} AS part"
            )
        )
        divergence_points = lookup_join(
            turn_parts.select("pair", "part").distinct(),
            _find_divergence_points(aligned),
            ["pair"],
        )
        grouped = (
            attach(resolved, turn_parts, ["pair", "turn"])
            .groupBy("pair", "part")
            .agg(distinct_turns)
        )
        grouped = grouped.join(divergence_points, ["pair", "part"])

    def select_turns(side: str, in_prompt: bool) -> Column:
        def is_selected(turn: Column) -> Column:
            return (turn["side"] == side) & (
                coalesce(turn["turn"] < col("fork"), lit(True)) == in_prompt
            )

        return sort_array(F.filter("turns", is_selected))

    turn_lists = {"prompt": select_turns("chosen", in_prompt=True)} | {
        side: select_turns(side, in_prompt=False) for side in SIDES
    }
    parts = (
        grouped.select(
            "pair.conv_id",
            "part",
            "usable",
            *(turn_lists[name].alias(f"{name}_list") for name in turn_lists),
        )
        .withColumn("prompt_turns", size("prompt_list"))
        .withColumns({name: _render_turns(col(f"{name}_list")) for name in turn_lists})
    )
    tokenizer = BroadcastTokenizer(
        chosen.sparkSession, tokenizer_path, specials_as_text=True
    )
    return map_batches(parts, partial(_tokenize, tokenizer=tokenizer), OUTPUT_SCHEMA)


def _normalize_turns(conversations: DataFrame, side: str) -> DataFrame:
    """Fill nulls in one side's turns and hash them. The id is wrapped in a struct to make it a null-safe join key."""
    return conversations.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("pair"),
        coalesce(col("turn").cast("long"), lit(MISSING_TURN)).alias("turn"),
        lit(side).alias("side"),
        coalesce("role", lit(MISSING_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn("hash", xxhash64("role", "text"))


def _align_turn_hashes(turns: DataFrame) -> DataFrame:
    """Return one row per pair and turn number, with each side's hash and assistant flag, plus a conflict flag."""
    aggregations, has_conflict = [], lit(False)
    for side in SIDES:
        side_hash = when(col("side") == side, col("hash"))
        aggregations += [
            F.min(side_hash).alias(side),
            min_by(col("role") == TARGET_ROLE, side_hash).alias(f"{side}_answers"),
        ]
        has_conflict |= ~F.min(side_hash).eqNullSafe(F.max(side_hash))
    return turns.groupBy("pair", "turn").agg(
        *aggregations, has_conflict.alias("disputed")
    )


def _find_divergence_points(aligned: DataFrame) -> DataFrame:
    """Return the first turn at which each pair's sides differ, and whether the pair is usable."""
    divergence_turn = F.min(
        when(~col("chosen").eqNullSafe(col("rejected")), col("turn"))
    )
    chosen_has_answer, rejected_has_answer = (
        F.max(when(col(f"{side}_answers"), col("turn"))) >= divergence_turn
        for side in SIDES
    )
    usable = coalesce(
        chosen_has_answer & rejected_has_answer & ~bool_or("disputed"), lit(False)
    )
    return aligned.groupBy("pair").agg(
        divergence_turn.alias("fork"), usable.alias("usable")
    )


def _render_turns(turns: Column) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, TOKENIZE_BATCH_ROWS):
            rows = batch.slice(offset, TOKENIZE_BATCH_ROWS)
            columns = {
                name: rows[name]
                for name in rows.column_names
                if not name.endswith("_list")
            }
            columns["prompt_ids"], _ = _build_ids_and_mask(
                rows["prompt_list"], tokenizer
            )
            for side in SIDES:
                columns[f"{side}_ids"], columns[f"{side}_mask"] = _build_ids_and_mask(
                    rows[f"{side}_list"], tokenizer
                )
            yield pa.record_batch(columns)


def _build_ids_and_mask(
    turn_lists: pa.ListArray, tokenizer: BroadcastTokenizer
) -> tuple[pa.ListArray, pa.ListArray]:
    """Build token ids and loss masks from six separately tokenized segments per turn, so no token crosses a mask boundary."""
    turns = turn_lists.flatten()
    texts = pa.concat_arrays(
        [pa.array(["\n"]), turns.field("role"), turns.field("text")]
    )
    ids, segment_offsets = tokenizer.encoder().encode(texts)
    ids = np.append([tokenizer.size, tokenizer.size + 1], ids).astype(np.int32)
    segment_offsets = np.append([0, 1], segment_offsets + 2)

    start_idx = 0
    end_idx = 1
    newline_idx = 2
    role_idx = 3 + np.arange(len(turns))
    segments = np.column_stack(
        np.broadcast_arrays(
            start_idx,
            role_idx,
            newline_idx,
            role_idx + len(turns),
            end_idx,
            newline_idx,
        )
    ).ravel()
    loss_mask = pc.equal(turns.field("role"), TARGET_ROLE).to_numpy(
        zero_copy_only=False
    )
    loss_mask = np.outer(loss_mask, [False, False, False, True, True, False]).ravel()

    lengths = np.diff(segment_offsets)[segments]
    offsets = lengths_to_offsets(lengths)[
        6 * lengths_to_offsets(turn_lists.value_lengths().to_numpy())
    ]
    token_ids = ids[ranges(segment_offsets[segments], lengths)]
    return pa.ListArray.from_arrays(offsets, token_ids), pa.ListArray.from_arrays(
        offsets, np.repeat(loss_mask, lengths)
    )
