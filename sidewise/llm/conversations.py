"""Repair conversation structure with minimum-cost edits, using an auction algorithm over a lattice.

Short conversations are validated and repaired after a single shuffle. Long ones are split into blocks
of rows. Each block is reduced to one layer of arcs, and these layers are merged recursively until one
block remains. Its shortest path fixes the start and end states of its child blocks, down to the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sidewise.llm.frames import map_batches
from sidewise.llm.kernels import edits
from sidewise.llm.kernels.auction import Arc, AuctionSolver, Layer, merge_lattice_layers
from sidewise.llm.kernels.edits import DELETE, INSERT, KEEP, OUTSIDE, STATES, EditCosts
from sidewise.llm.kernels.texts import TextBuffer
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import (
    dispatch_by_group_size,
    lookup_join,
    get_max_group_rows,
)

DEFECT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")

# The auction algorithm is quadratic in the number of layers, so longer conversations are split into blocks.
MAX_UNSPLIT_ROWS = 128
LAYERS_PER_BLOCK = 32

# ``copy`` is the tiebreaker for identical rows.
ROW_ORDER = ["turn", "role", "text", "copy"]
LAYER_SCHEMA = "array<struct<source int, target int, cost long>>"
AUDIT_COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
LONG_OVERFLOW_BOUND = 2**63


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair each ``conv_id`` into an optional system turn followed by user/assistant pairs.

    Rows are ordered by ``turn`` (nulls first), then ``role`` and ``text``. Roles are matched on their first
    letter. ``fault`` is the first defect that applies: 'blank' (whitespace only), 'duplicate' (role and text
    seen earlier) or 'truncated' (not ending in ``.``, ``!`` or ``?``). Blank and duplicate rows are always
    deleted. Ties between minimum-cost repairs are broken lexicographically by their edit codes.

    Returns one row per ``edit``: 'K' keeps a row, 'R' changes its role, 'D' deletes it and 'I' inserts an
    empty turn. Each has a ``repaired_role`` and a ``cost``. Edits of input rows also have their ``turn``,
    ``role``, ``text`` and ``fault``, the count of ``missing`` turn numbers before them, and whether the
    transition from the previous role is ``illegal``. ``position`` and ``step`` define the edit order.

    Null or empty text is blank, and long text is compared in full. A null role is never valid. Repeated
    rows are duplicates, null IDs form one conversation, and empty input returns no rows. Conversations
    can be of any length. Other columns are ignored.
    """
    rows = turns_df.select("conv_id", col("turn").cast("long"), "role", "text")
    max_rows = min(MAX_UNSPLIT_ROWS, get_max_group_rows(turns_df.sparkSession))
    repair_large_groups = partial(
        _repair_in_blocks, costs=costs, size=max(min(LAYERS_PER_BLOCK, max_rows), 2)
    )
    return dispatch_by_group_size(
        rows,
        ["conv_id"],
        partial(_repair_unsplit, costs=costs),
        repair_large_groups,
        max_rows,
    )


def drop_costly_repairs(
    edits_df: DataFrame, max_cost_per_turn: float = 1.0
) -> DataFrame:
    """Keep the edits of conversations whose repair cost per remaining turn is at most ``max_cost_per_turn``.

    The threshold is inclusive, and conversations with no remaining turns are dropped. Null IDs form one
    conversation, and conversations can be of any length. Empty input returns no rows. Other columns are preserved.
    """
    keyed_df = materialize(
        edits_df.select(struct("conv_id").alias("key"), struct("*").alias("row"))
    )
    cost_per_turn_df = keyed_df.groupBy("key").agg(
        try_divide(F.sum("row.cost"), count_if(col("row.edit") != DELETE))
    )
    low_cost_df = cost_per_turn_df.toDF("key", "per_turn").where(
        col("per_turn") <= max_cost_per_turn
    )
    return lookup_join(
        keyed_df, low_cost_df.select("key"), ["key"], "left_semi"
    ).select("row.*")


def get_repaired_turns(edits_df: DataFrame) -> DataFrame:
    """Apply the edits and return ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
    remaining_df = materialize(edits_df.where(col("edit") != DELETE))
    numbered_df = add_running_columns(
        remaining_df, ["conv_id"], ["position", "step"], "number"
    )
    return numbered_df.selectExpr(
        "conv_id", "number - 1 AS turn", "repaired_role AS role", "text"
    )


def audit_repairs(edits_df: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` with counts of ``gaps``, defects and ``illegal`` roles, and the total ``cost``.

    ``audit`` concatenates the edit codes, and ``repaired_sha256`` hashes the repaired turns as ``role:text``
    lines. The hash must be computed sequentially, so each conversation's edits stream through a single
    task, which retains only one character per edit. ``gaps`` is null if it overflows a long.
    """
    defect_flags = [
        col("fault").eqNullSafe(defect).alias(defect) for defect in DEFECT_TYPES
    ]
    line = coalesce(
        concat(lit("\n"), "repaired_role", lit(":"), "text"), lit("")
    ).alias("line")
    sorted_df = edits_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "step"
    )
    counts_ddl = ", ".join(f"{name} long" for name in AUDIT_COUNT_COLUMNS)
    schema = f"conv_id {dict(edits_df.dtypes)['conv_id']}, {counts_ddl}, audit string, repaired_sha256 string"
    return map_batches(
        sorted_df.select(
            "conv_id", "edit", line, "missing", *defect_flags, "illegal", "cost"
        ),
        _audit_batches,
        schema,
    )


def _repair_unsplit(rows: DataFrame, costs: EditCosts) -> DataFrame:
    content_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turn_window = Window.partitionBy("conv_id").orderBy(*ROW_ORDER)
    positioned_df = (
        rows.repartition("conv_id")
        .withColumn("copy", F.row_number().over(content_window))
        .withColumns(
            {
                "position": F.row_number().over(turn_window).cast("long"),
                "previous": lag(_neighbour_struct()).over(turn_window),
                "is_last": lead("copy").over(turn_window).isNull(),
                "is_repeat": col("copy") > 1,
                "source": lit(OUTSIDE),
                "target": lit(OUTSIDE),
            }
        )
    )
    return _compute_edits(_flag_defects(positioned_df), ["conv_id"], costs)


def _repair_in_blocks(rows: DataFrame, costs: EditCosts, size: int) -> DataFrame:
    # Materialize so that the tiebreaker IDs for identical rows are stable across task retries.
    # Wrap the ID in a struct to get a null-safe join key.
    rows = materialize(
        rows.withColumns(
            {"copy": monotonically_increasing_id(), "key": struct("conv_id")}
        )
    )
    numbered_df = add_running_columns(
        rows,
        ["conv_id"],
        ROW_ORDER,
        "position",
        lags={"previous": (_neighbour_struct(), 1)},
    )
    numbered_df = materialize(
        numbered_df.withColumn("content", struct("conv_id", "role", sha2("text", 256)))
    )
    first_positions_df = numbered_df.groupBy("content").agg(
        F.min("position").alias("first")
    )
    lengths_df = numbered_df.groupBy("key").agg(F.count("*").alias("length"))
    positioned_df = lookup_join(
        lookup_join(numbered_df, first_positions_df, ["content"]), lengths_df, ["key"]
    ).withColumns(
        {
            "is_repeat": col("position") > col("first"),
            "is_last": col("position") == col("length"),
            "block": expr(f"(position - 1) DIV {size}"),
        }
    )
    flagged_df = materialize(_flag_defects(positioned_df))

    kinds = sort_array(collect_list(struct("position", "kind")))["kind"].alias("kinds")
    merge_udf = _make_memoized_udf(
        partial(_merge_rows, arcs=_build_arcs_by_kind(costs)), LAYER_SCHEMA
    )
    layers = (
        flagged_df.groupBy("key", "block")
        .agg(kinds)
        .select("key", "block", merge_udf("kinds").alias("layer"))
    )
    return _compute_edits(
        flagged_df.join(_find_block_boundary_states(layers, size), ["key", "block"]),
        ["key", "block"],
        costs,
    )


def _find_block_boundary_states(layers: DataFrame, size: int) -> DataFrame:
    """Return the ``source`` and ``target`` states of each ``block`` on its conversation's minimum-cost path."""
    sorted_layers = sort_array(collect_list(struct("block", "layer")))["layer"].alias(
        "layers"
    )
    parent_blocks = layers.groupBy(
        "key", expr(f"block DIV {size}").alias("larger")
    ).agg(sorted_layers)
    parent_blocks = Snapshot(
        parent_blocks.withColumnRenamed("larger", "block"), F.max("block").alias("last")
    )
    if parent_blocks.totals["last"]:
        merged_df = parent_blocks.rows.select(
            "key",
            "block",
            _make_memoized_udf(_merge_layers, LAYER_SCHEMA)("layers").alias("layer"),
        )
        boundaries_df = parent_blocks.rows.join(
            _find_block_boundary_states(merged_df, size), ["key", "block"]
        )
    else:
        boundaries_df = parent_blocks.rows.withColumns(
            {"source": lit(OUTSIDE), "target": lit(OUTSIDE)}
        )
    path = _make_memoized_udf(_find_cheapest_path, LAYER_SCHEMA)(
        "layers", "source", "target"
    )
    arcs_df = boundaries_df.select("key", "block", posexplode(path))
    return arcs_df.selectExpr(
        "key", f"block * {size} + pos AS block", "col.source", "col.target"
    )


def _neighbour_struct() -> Column:
    return struct("turn", substring("role", 1, 1).alias("initial"))


def _flag_defects(positioned_df: DataFrame) -> DataFrame:
    """Add the defect columns and ``kind``, which encodes everything the lattice needs from a row."""
    role_initial = substring("role", 1, 1)
    ending = col("ending")
    defect = col("fault")
    first_defect = (
        when(ending == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~ending.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    kind = (
        coalesce(array_position(lit(list(edits.ROLE_INITIALS)), role_initial), lit(0))
        + when(defect.isNull(), 0)
        .when(defect == "truncated", edits.TRUNCATED)
        .otherwise(edits.VOID)
        + when(col("is_last"), edits.LAST).otherwise(0)
    )
    turn_gap = col("turn").cast("decimal(19)") - col("previous.turn") - 1
    last_character = substring(rtrim(coalesce("text", lit("")), lit(WHITESPACE)), -1, 1)
    return (
        positioned_df.withColumn("ending", last_character)
        .withColumn("fault", first_defect)
        .withColumns(
            {
                "missing": greatest(turn_gap, lit(0)).try_cast("long"),
                "illegal": (col("position") > 1)
                & ~concat_ws("", "previous.initial", role_initial).isin(
                    *VALID_ROLE_TRANSITIONS
                ),
                "kind": kind.cast("byte"),
            }
        )
    )


def _compute_edits(
    flagged_df: DataFrame, block_cols: Sequence[str], costs: EditCosts
) -> DataFrame:
    """Return the edits on each block's minimum-cost path from ``source`` to ``target``. Text stays in the JVM."""
    block_window = Window.partitionBy(*block_cols).orderBy(*ROW_ORDER)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    encoded_df = flagged_df.withColumns(
        {
            "kinds": array_join(collect_list(char("kind")).over(unbounded_window), ""),
            "place": F.row_number().over(block_window),
        }
    )
    edit_codes = _make_row_edits_udf(_build_arcs_by_kind(costs))(
        col("kinds").cast("binary"), "source", "target", "place"
    )

    edit, code = col("edit"), col("code")
    assigned_role = when(code.endswith("u"), "user").when(
        code.endswith("a"), "assistant"
    )
    base_cost = create_map(
        *(lit(part) for entry in costs.by_letter().items() for part in entry)
    )[edit]
    truncation_penalty = when(
        (col("fault") == "truncated") & ~edit.isin(DELETE, INSERT), costs.truncated
    ).otherwise(0)
    insert_defaults = {
        "turn": None,
        "role": None,
        "text": "",
        "fault": None,
        "missing": 0,
        "illegal": False,
    }
    return (
        encoded_df.select("*", posexplode(edit_codes).alias("step", "code"))
        .withColumn("edit", code[1:1])
        .select(
            "conv_id",
            "position",
            "step",
            "edit",
            *(
                when(edit == INSERT, value).otherwise(col(name)).alias(name)
                for name, value in insert_defaults.items()
            ),
            when(edit == KEEP, col("role"))
            .otherwise(assigned_role)
            .alias("repaired_role"),
            (base_cost.cast("long") + truncation_penalty).alias("cost"),
        )
    )


def _build_arcs_by_kind(costs: EditCosts) -> list[dict[Arc, list[str]]]:
    return [edits.build_row_arcs(kind, costs) for kind in range(2 * edits.LAST)]


def _make_row_edits_udf(arcs: Sequence[dict[Arc, list[str]]]) -> Callable[..., Column]:
    """Build a UDF that returns each row's edit codes.

    Most conversations share a few ``kinds`` patterns, so each pattern is solved once per batch.
    """

    def solve_block(kinds: bytes, source: int, target: int) -> list[list[str]]:
        path = _find_cheapest_path([arcs[kind] for kind in kinds], source, target)
        return [arcs[kind][arc] for kind, arc in zip(kinds, path)]

    def get_row_edits(
        kinds: pa.Array, sources: pa.Array, targets: pa.Array, row_numbers: pa.Array
    ) -> pa.Array:
        blocks = list(
            zip(
                kinds.to_pylist(),
                sources.to_numpy().tolist(),
                targets.to_numpy().tolist(),
            )
        )
        edits_by_block = {block: solve_block(*block) for block in set(blocks)}
        row_edits = [
            edits_by_block[block][row_number - 1]
            for block, row_number in zip(blocks, row_numbers.to_numpy().tolist())
        ]
        return pa.array(row_edits, pa.list_(pa.string()))

    return arrow_udf(get_row_edits, "array<string>")


def _merge_rows(
    kinds: Sequence[int], arcs: Sequence[dict[Arc, list[str]]]
) -> list[Arc]:
    return _merge_layers([arcs[kind] for kind in kinds])


def _merge_layers(layers: Sequence[Iterable[tuple]]) -> list[Arc]:
    return merge_lattice_layers(_build_lattice(layers), len(STATES))


def _find_cheapest_path(
    layers: Sequence[Iterable[tuple]], source: int, target: int
) -> list[Arc]:
    return AuctionSolver(_build_lattice(layers), len(STATES), target).cheapest_path(
        source
    )


def _build_lattice(layers: Sequence[Iterable[tuple]]) -> list[Layer]:
    return [[Arc(*arc) for arc in layer] for layer in layers]


def _make_memoized_udf(func: Callable, schema: str) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF that calls it once per distinct row in a batch, passing arrays and structs as tuples."""
    return_type = to_arrow_type(DataType.fromDDL(schema))

    def to_hashable(value: object) -> object:
        if isinstance(value, dict):
            return tuple(value.values())
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*(to_hashable(column.to_pylist()) for column in columns)))
        results = {row: func(*row) for row in set(rows)}
        return pa.array([results[row] for row in rows], return_type)

    return arrow_udf(evaluate_batch, schema)


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted edits by conversation, carrying state over because a conversation can span batches."""
    current: _AuditAccumulator | None = None
    for batch in batches:
        completed, id_type, stop = [], batch["conv_id"].type, 0
        edit_codes, lines = TextBuffer.of(batch["edit"]), TextBuffer.of(batch["line"])
        # A conversation spans fewer than 2 ** 64 turns, so differences of unsigned prefix sums are exact.
        count_columns = [
            column.cast(pa.uint64()).fill_null(LONG_OVERFLOW_BOUND)
            for column in batch.columns[-len(AUDIT_COUNT_COLUMNS) :]
        ]
        prefix_sums = np.pad(np.column_stack(count_columns), ((1, 0), (0, 0))).cumsum(
            axis=0
        )
        for conv_id, rows in groupby(batch["conv_id"].to_pylist()):
            if current and current.conv_id != conv_id:
                completed.append(current)
                current = None
            current, start, stop = (
                current or _AuditAccumulator(conv_id),
                stop,
                stop + len(list(rows)),
            )
            byte_slices = (
                buffer.data[buffer.borders[start] : buffer.borders[stop]].data
                for buffer in (edit_codes, lines)
            )
            current.extend(
                (prefix_sums[stop] - prefix_sums[start]).tolist(), *byte_slices
            )
        if completed:
            yield _audits_to_batch(completed, id_type)
    if current:
        yield _audits_to_batch([current], id_type)


class _AuditAccumulator:
    """Accumulates the counts, edit codes and hash of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.counts = [0] * len(AUDIT_COUNT_COLUMNS)
        self.letters = bytearray()
        self.digest = hashlib.sha256()
        self._has_lines = False

    def extend(
        self, counts: Sequence[int], edit_codes: memoryview, lines: memoryview
    ) -> None:
        """Add consecutive edits. Every line has a leading newline, which is stripped from the first line only."""
        self.counts = list(map(add, self.counts, counts))
        self.letters += edit_codes
        if lines:
            self.digest.update(lines if self._has_lines else lines[1:])
            self._has_lines = True


def _audits_to_batch(
    audits: Sequence[_AuditAccumulator], id_type: pa.DataType
) -> pa.RecordBatch:
    columns = {"conv_id": pa.array([audit.conv_id for audit in audits], id_type)}
    for name, counts in zip(
        AUDIT_COUNT_COLUMNS, zip(*(audit.counts for audit in audits))
    ):
        columns[name] = pa.array(
            [count if count < LONG_OVERFLOW_BOUND else None for count in counts],
            pa.int64(),
        )
    columns["audit"] = [audit.letters.decode() for audit in audits]
    columns["repaired_sha256"] = [audit.digest.hexdigest() for audit in audits]
    return pa.record_batch(columns)
