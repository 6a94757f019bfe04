"""Distributed conjugate gradient solver for least-squares systems too large for a single task.

The input is a table of lineups: distinct ``members`` lists, each with the number of equations it
represents (``weight``) and the sums of their targets. Each group's unknowns are hash-partitioned into blocks,
which hold their rows of the normal matrix A'A. As in MLlib's ALS, the blocks and their vectors stay cached
in place, and an iteration shuffles only the values that a block needs from other blocks. Only a few dot
products are collected to the driver, so each iteration is a single job (the single-reduction variant of
Chronopoulos and Gear, 1989).

Multiple groups are solved together as one block-diagonal system.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from sidewise.operators.components import connected_components
from sidewise.operators.in_task import blocks
from sidewise.operators.in_task.groups import Kernel, map_colocated_groups
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import (
    Transform,
    broadcast_if_small,
    get_max_group_rows,
    materialize_lookup,
)

MAX_ITERATIONS = 2_000

# Minimum number of matrix cells that justifies the overhead of a separate block.
_MIN_BLOCK_CELLS = 150_000

# Size estimates: a packed cell is far smaller than a group's row, and an unknown costs several cells per target.
_CELLS_PER_ROW, _CELLS_PER_VALUE = 16, 4

# Members with at most _WEAK_CELLS off-diagonal cells are weak (low-degree). Connected weak members share a
# block, unless there are more than _MAX_CLUSTER of them.
_WEAK_CELLS, _MAX_CLUSTER = 3, 1_000

# Iterations between checkpoints. Checkpointing bounds the lineage and the recomputation after executor loss.
_SAVE_INTERVAL = 40

# A system that has not converged after this many iterations is ill-conditioned and switches to full-precision messages.
_ROUNDED_ITERATIONS = 80

# Random probe magnitude and the recovery error that marks a member as free, both as multiples of the tolerance.
_PROBE_COLUMNS = ("_probe_0", "_probe_1")
_PROBE_SCALE = 1e7
_PROBE_ERROR_THRESHOLD = 1e2


class ConvergenceError(ArithmeticError):
    """Raised when the solver stalls or reaches the iteration limit before the residuals are within tolerance."""


def solve_minimum_norm(
    lineups: DataFrame,
    keys: Sequence[str],
    targets: Sequence[str],
    tolerance: float,
    max_iterations: int,
    solve_free: Transform,
) -> DataFrame:
    """Compute the minimum-norm solution at the speed of a preconditioned solve.

    Preconditioning by each member's equation count cuts the iterations about tenfold, but converges to a
    different solution if the system is rank-deficient. To detect this, the same solve also tries to
    recover random probe values from their lineup sums. Members whose probes are not recovered are free
    variables; all others are uniquely determined. ``solve_free`` then computes the minimum-norm solution
    of the remaining equations over the free members, of which there are usually few or none.
    """
    member_keys = [*keys, "member"]

    def probe_value(name: str, member: Column) -> Column:
        return xxhash64(lit(name), member) * (_PROBE_SCALE * tolerance / 2**63)

    def sum_probes(name: str) -> Column:
        return col("weight") * aggregate(
            "members", lit(0.0), lambda acc, member: acc + probe_value(name, member)
        )

    probed_df = lineups.withColumns({name: sum_probes(name) for name in _PROBE_COLUMNS})
    solution_df = solve(
        probed_df, keys, [*targets, *_PROBE_COLUMNS], tolerance, max_iterations
    )
    probe_error = greatest(
        *(
            F.abs(col(name) - probe_value(name, col("member")))
            for name in _PROBE_COLUMNS
        )
    )
    is_free = probe_error > _PROBE_ERROR_THRESHOLD * tolerance
    free_df = solution_df.filter(is_free).drop(*_PROBE_COLUMNS)
    determined_df = solution_df.filter(~is_free).drop(*_PROBE_COLUMNS)
    if free_df.isEmpty():
        return determined_df

    free_lineups_df = (
        lineups.select(
            *keys, col("members").alias("_lineup"), explode("members").alias("member")
        )
        .join(materialize_lookup(free_df), member_keys)
        .groupBy(*keys, "_lineup")
        .agg(
            collect_list("member").alias("members"),
            *(F.sum(name).alias(name) for name in targets),
        )
        .select(*keys, "members", lit(1.0).alias("weight"), *targets)
    )
    free_solution_df = solve_free(materialize(free_lineups_df)).drop("equations")
    return determined_df.unionByName(
        free_df.drop(*targets).join(free_solution_df, member_keys)
    )


def solve(
    lineups: DataFrame,
    keys: Sequence[str],
    targets: Sequence[str],
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
    ridge: float = 0.0,
    precondition: bool = True,
) -> DataFrame:
    """Return a least-squares solution with ``keys``, ``member``, ``equations`` and one column per target.

    Iterates until every member's mean residual is within ``tolerance``. Keys must not be null.
    Without preconditioning, the result is the minimum-norm solution.
    """
    if not keys:
        keyed_df = lineups.withColumn("_system", lit(0))
        return solve(
            keyed_df,
            ["_system"],
            targets,
            tolerance,
            max_iterations,
            ridge,
            precondition,
        ).drop("_system")
    with closing(
        _BlockPartitionedSystem(lineups, keys, targets, ridge, precondition)
    ) as system:
        alpha, beta = np.zeros((2, len(targets)))
        low_precision_iterations = (
            _ROUNDED_ITERATIONS
            if precondition and system.work > _MIN_BLOCK_CELLS
            else 0
        )
        # The first iteration does not update the solution; it only multiplies the right-hand side by the matrix.
        for iteration in range(max_iterations + 1):
            if iteration and not iteration % _SAVE_INTERVAL:
                system.save()
            dot_products, residuals = system.advance(
                blocks.IterationStep(
                    alpha, beta, precondition, iteration < low_precision_iterations
                )
            )
            unconverged = ~(residuals <= tolerance)
            if not unconverged.any():
                return system.solution()
            alpha, beta = _compute_step_sizes(
                dot_products, unconverged, restart=iteration == low_precision_iterations
            )
    raise ConvergenceError(
        f"Residuals are still above {tolerance} after {max_iterations} iterations"
    )


def _compute_step_sizes(
    dot_products: np.ndarray, unconverged: np.ndarray, restart: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Compute alpha and beta per target. Converged targets are frozen, as rounding errors would make them diverge."""
    ru, uw, us, ps = dot_products
    beta = np.divide(
        -us, ps, out=np.zeros_like(ps), where=unconverged & (ps > 0) & (not restart)
    )
    curvature = uw + beta * us
    if not (curvature[unconverged] > 0).all():
        raise ConvergenceError(
            "The iteration stalled before the residuals were small enough"
        )
    return np.divide(ru, curvature, out=np.zeros_like(ru), where=unconverged), beta


class _BlockPartitionedSystem:
    """The matrix and iteration state of one solve, stored as cached, co-partitioned RDDs.

    DataFrames would have to be materialized and reshuffled in every iteration to keep their query plans short.

    Members are hash-partitioned, with two exceptions. Chains of weak (low-degree) members would dominate the
    iteration count, so each chain is assigned to one block, whose preconditioner solves it. The matrix row of
    a hub, which has too many cells for one task, is split across the blocks of its neighbors.
    """

    def __init__(
        self,
        lineups: DataFrame,
        keys: Sequence[str],
        targets: Sequence[str],
        ridge: float,
        precondition: bool,
    ):
        self.spark = lineups.sparkSession
        self.keys = list(keys)
        self.targets = list(targets)
        self.limit = get_max_group_rows(self.spark)
        exploded_df = lineups.withColumn("member", explode("members"))
        cells = exploded_df.select(
            *keys, "member", "weight", explode("members").alias("other")
        ).filter("other != member")
        unknowns = Snapshot(
            self._unknowns(exploded_df),
            count_if("weak").alias("weak"),
            count_if("hub").alias("hubs"),
        )
        self.ranges, self.work, self.partitions = self._deal_blocks(unknowns.rows)
        self.special = self._special_members(unknowns, cells, precondition)

        block_members_df = self._located(unknowns.rows, "member").select(
            col("member_block").alias("block"),
            "member",
            "weak",
            "totals",
            col("equations").cast("long"),
            (col("equations") + ridge).alias("diagonal"),
        )
        block_cells_df = self._located(
            self._located(cells, "member"), "other"
        ).selectExpr(
            "if(member_hub, other_block, member_block) AS block",
            "if(member_hub, member_block, other_block) AS peer",
            "member_hub AS pushed",
            "member",
            "other",
            "weight",
        )
        packed = self._packed(block_members_df, blocks.pack_members).union(
            self._packed(block_cells_df, blocks.pack_cells)
        )
        self.matrix = self._unpacked(packed).mapPartitions(
            blocks.assemble, preservesPartitioning=True
        )
        self.matrix.persist(StorageLevel.MEMORY_AND_DISK)
        self.state: RDD | None = None
        self.saved: Snapshot | None = None

    def advance(self, step: blocks.IterationStep) -> tuple[np.ndarray, np.ndarray]:
        """Run one iteration and return the new state's dot products and maximum mean residuals."""
        messages = (
            self._blocks_with().mapPartitions(step.send).partitionBy(self.partitions)
        )
        state = self._blocks_with(messages).mapPartitions(
            step.receive, preservesPartitioning=True
        )
        try:
            summaries = (
                state.persist(StorageLevel.MEMORY_AND_DISK)
                .map(lambda block: block[1]["summary"])
                .collect()
            )
        finally:
            self._replace_state(state)
        summaries = np.reshape(summaries, (-1, 5, len(self.targets)))
        return summaries[:, :4].sum(axis=0), summaries[:, 4].max(axis=0, initial=0)

    def save(self) -> None:
        """Checkpoint the state and reload it from the written files to truncate its lineage."""
        previous_snapshot, self.saved = self.saved, Snapshot(
            self._table(self.state.mapValues(pickle.dumps))
        )
        self._replace_state(self._unpacked(self.saved.rows))
        if previous_snapshot:
            previous_snapshot.discard()

    def solution(self) -> DataFrame:
        packed = self._table(
            self._blocks_with().mapPartitions(
                partial(blocks.pack_solutions, targets=self.targets)
            )
        )
        output_schema = ", ".join(
            [
                "member long",
                "equations long",
                *(f"{name} double" for name in self.targets),
            ]
        )
        block_keys_df = self.ranges.selectExpr(
            *self.keys, "explode(sequence(_first, _first + _blocks - 1)) AS block"
        )
        solution_df = map_colocated_groups(
            packed, ["block"], blocks.unpack_solution, output_schema
        ).join(broadcast(block_keys_df), "block")
        return materialize(
            solution_df.select(*self.keys, "member", "equations", *self.targets)
        )

    def close(self) -> None:
        self._replace_state(None)
        self.matrix.unpersist()
        if self.saved:
            self.saved.discard()

    def _unknowns(self, exploded_df: DataFrame) -> DataFrame:
        num_cells = F.sum(size("members") - 1)
        return exploded_df.groupBy(*self.keys, "member").agg(
            F.sum("weight").alias("equations"),
            array(*map(F.sum, self.targets)).alias("totals"),
            (num_cells + _CELLS_PER_VALUE * len(self.targets)).alias("work"),
            num_cells.between(1, min(_WEAK_CELLS, self.limit)).alias("weak"),
            (num_cells > self.limit).alias("hub"),
        )

    def _deal_blocks(self, unknowns_df: DataFrame) -> tuple[DataFrame, int, int]:
        """Return each group's block range (``_first``, ``_blocks``), the total work and the number of partitions.

        Only groups too large for one task reach this solver, so there are fewer groups than tasks to collect.
        """
        groups = (
            unknowns_df.groupBy(*self.keys).agg(F.sum("work").alias("work")).toArrow()
        )
        work = groups["work"].to_numpy()
        total_work = int(work.sum())
        max_partitions = max(total_work // _MIN_BLOCK_CELLS, 2)
        block_shares = (
            work
            / max(total_work, 1)
            * min(max_partitions, max(self.spark.sparkContext.defaultParallelism, 2))
        )
        block_counts = np.maximum(
            np.ceil(work / (_CELLS_PER_ROW * self.limit)), block_shares.round()
        ).astype(np.int32)
        block_offsets = pa.array(block_counts.cumsum() - block_counts, pa.int32())
        ranges = (
            groups.select(self.keys)
            .append_column("_first", block_offsets)
            .append_column("_blocks", pa.array(block_counts))
        )
        schema = unknowns_df.selectExpr(
            *self.keys, "0 AS _first", "0 AS _blocks"
        ).schema
        return (
            self.spark.createDataFrame(ranges, schema),
            total_work,
            min(max(int(block_counts.sum()), 1), max_partitions),
        )

    def _special_members(
        self, unknowns: Snapshot, cells: DataFrame, precondition: bool
    ) -> DataFrame | None:
        """Return hubs and weak members with the ``_leader`` that determines their block, or None if there are none."""
        hubs_df = unknowns.rows.filter("hub").selectExpr(
            *self.keys, "member", "member AS _leader", "hub AS _hub"
        )
        if not precondition or unknowns.totals["weak"] < 2:
            return (
                broadcast_if_small(hubs_df, unknowns.totals["hubs"])
                if unknowns.totals["hubs"]
                else None
            )
        edges_df = cells.filter("member < other").selectExpr(
            *self.keys, "member AS a", "other AS b", "false AS odd"
        )
        for endpoint in ("a", "b"):
            weak_df = unknowns.rows.filter("weak").selectExpr(
                *self.keys, f"member AS {endpoint}"
            )
            edges_df = edges_df.join(
                broadcast_if_small(weak_df, unknowns.totals["weak"]),
                [*self.keys, endpoint],
                "left_semi",
            )
        components_df = connected_components(materialize(edges_df), self.keys).filter(
            col("nodes") <= _MAX_CLUSTER
        )
        return materialize_lookup(
            hubs_df.union(
                components_df.select(*self.keys, "node", "component", lit(False))
            )
        )

    def _located(self, rows: DataFrame, end: str) -> DataFrame:
        """Add the block ID and hub flag for the member in the column named by ``end``."""
        leader, is_hub = col(end), lit(False)
        if self.special is not None:
            rows = rows.join(
                self.special.withColumnRenamed("member", end), [*self.keys, end], "left"
            )
            leader = coalesce("_leader", leader)
            is_hub = coalesce("_hub", is_hub)
        block_id = (col("_first") + pmod(xxhash64(leader), "_blocks")).cast("int")
        assigned_df = rows.join(broadcast(self.ranges), self.keys).withColumns(
            {f"{end}_block": block_id, f"{end}_hub": is_hub}
        )
        return assigned_df.drop("_leader", "_hub", "_first", "_blocks")

    def _packed(self, rows: DataFrame, kernel: Kernel) -> DataFrame:
        return map_colocated_groups(
            rows.repartitionById(self.partitions, "block"),
            ["block"],
            kernel,
            "packed binary",
        )

    def _unpacked(self, packed: DataFrame) -> RDD:
        return packed.rdd.flatMap(blocks.unpack).partitionBy(self.partitions)

    def _table(self, packed: RDD) -> DataFrame:
        return self.spark.createDataFrame(packed, "block int, packed binary")

    def _blocks_with(self, *messages: RDD) -> RDD:
        """Union each block's matrix, state and messages. The RDDs are co-partitioned, so this needs no shuffle."""
        return self.spark.sparkContext.union(
            [self.matrix, *([self.state] if self.state else []), *messages]
        )

    def _replace_state(self, state: RDD | None) -> None:
        if self.state:
            self.state.unpersist()
        self.state = state
