"""Solvers for a least-squares system that fits in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sidewise.operators.in_task import graphs

# Systems with up to this many unknowns are factorized; larger ones stay sparse and are solved iteratively.
MAX_DENSE_UNKNOWNS = 1_000

# Cutoffs relative to the matrix's largest values: smaller pivots suggest singularity, smaller eigenvalues count as zero.
_PIVOT_CUTOFF = 1e-6
_EIGENVALUE_CUTOFF = 1e-12

# Convergence tolerance, and the error in recovering a unit-scale probe above which a member is a free variable.
_RELATIVE_RESIDUAL = 1e-13
_NULL_SPACE_THRESHOLD = 1e-9

# Sampling continues until each estimate is within this relative error at this z-score,
# which keeps the error of its square root within 10%.
_CONFIDENCE_Z_SCORE = 5.5
_RELATIVE_ERROR = 0.19
MIN_SAMPLES = 32
_MAX_NOISE_CELLS = 1 << 21
_MAX_RESPONSE_LINEUPS = 400


def minimum_norm(
    group: pa.RecordBatch, targets: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the minimum-norm solution for each target, given ``members``, ``weight`` and target total columns."""
    members, matrix, totals = _build_normal_equations(group, targets)
    solve = _solve_dense if len(members) <= MAX_DENSE_UNKNOWNS else _solve_sparse
    solutions = dict(zip(targets, solve(matrix, totals)))
    return {
        "member": members,
        "equations": matrix.diagonal.astype(np.int64),
        **solutions,
    }


def exact_variances(group: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the diagonal of the normal matrix's pseudo-inverse, along with the matrix rank."""
    members, matrix, _ = _build_normal_equations(group, [])
    eigenvalues, eigenvectors = _eigendecompose(matrix.dense())
    factors = (eigenvectors**2 / eigenvalues).sum(axis=1)
    return {
        "member": members,
        "variance_factor": factors,
        "matrix_rank": np.full(len(members), len(eigenvalues)),
    }


def sampled_variances(group: pa.RecordBatch, max_samples: int) -> dict[str, np.ndarray]:
    """Approximate ``exact_variances`` with the estimator described in ``variances``. The rank is still exact."""
    ids = group["members"].flatten().to_numpy()
    offsets = group["members"].offsets.to_numpy()
    min_ids = ids[offsets[:-1] - offsets[0]]
    max_ids = ids[offsets[1:] - offsets[0] - 1]
    labels = graphs.components(
        pa.record_batch(
            {"a": min_ids, "b": max_ids, "odd": np.ones(len(min_ids), bool)}
        )
    )
    rank = np.count_nonzero(
        labels["odd_cycle"] | (labels["node"] != labels["component"])
    )
    members, matrix, _ = _build_normal_equations(group, [])
    closed_form = (
        2 * np.where(labels["odd_cycle"], 1, 1 - 1 / labels["nodes"]) - 1
    ) / matrix.diagonal

    # Assign noise to lineups in member order, so that it does not depend on the input row order.
    noise_idx = np.argsort(np.lexsort((max_ids, min_ids)))
    order = np.argsort(ids, kind="stable")
    lineup_idx = np.repeat(np.arange(len(min_ids)), np.diff(offsets))[order]
    starts = np.searchsorted(ids[order], members)
    noise_std = np.sqrt(group["weight"].to_numpy())[lineup_idx]
    rng = np.random.default_rng(0)
    solve = _solve_dense if len(members) <= MAX_DENSE_UNKNOWNS else _solve_sparse

    def compute_errors(signs: np.ndarray) -> np.ndarray:
        totals = np.add.reduceat(
            signs[noise_idx[lineup_idx]] * noise_std[:, None], starts
        ).T
        return solve(matrix, totals) - totals / matrix.diagonal

    # Errors are linear in the noise, so for small systems precompute the response to unit noise on each lineup.
    response = None
    if len(min_ids) <= _MAX_RESPONSE_LINEUPS:
        unit_totals = np.zeros((len(min_ids), len(members)))
        unit_totals[noise_idx[lineup_idx], np.searchsorted(members, ids[order])] = (
            noise_std
        )
        response = solve(matrix, unit_totals) - unit_totals / matrix.diagonal

    sum_squares = 0.0
    num_samples = 0
    required_samples = MIN_SAMPLES
    while num_samples < required_samples:
        if required_samples > max_samples:
            raise ArithmeticError(
                f"Variances have not settled within {max_samples} samples"
            )
        batch_size = max(
            min(required_samples - num_samples, _MAX_NOISE_CELLS // len(ids)),
            MIN_SAMPLES,
        )
        signs = 2 * rng.integers(0, 2, (len(min_ids), batch_size), np.int8) - 1
        sum_squares += (
            (
                compute_errors(signs)
                if response is None
                else signs.astype(float).T @ response
            )
            ** 2
        ).sum(axis=0)
        num_samples += batch_size
        required_samples = required_sample_count(
            np.max(sum_squares / (closed_form * num_samples + sum_squares))
        )
    return {
        "member": members,
        "variance_factor": closed_form + sum_squares / num_samples,
        "matrix_rank": np.full(len(members), rank),
    }


def required_sample_count(sampled_fraction: float) -> int:
    """Return the number of samples an estimate needs to converge, given the fraction of it that is sampled."""
    return math.ceil(
        2 * (_CONFIDENCE_Z_SCORE * sampled_fraction / _RELATIVE_ERROR) ** 2
    )


class _NormalMatrix(NamedTuple):
    """Sparse A'A: equation counts per member (``diagonal``) and per ``first``/``second`` pair (``weight``)."""

    diagonal: np.ndarray
    first: np.ndarray
    second: np.ndarray
    weight: np.ndarray

    def dense(self) -> np.ndarray:
        size = len(self.diagonal)
        off_diagonal = np.bincount(
            self.first * size + self.second, self.weight, size * size
        ).reshape(size, size)
        return off_diagonal + off_diagonal.T + np.diag(self.diagonal)

    def times(self, vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(self.first, self.weight * vector[self.second], len(vector))
        return (
            self.diagonal * vector
            + upper
            + np.bincount(self.second, self.weight * vector[self.first], len(vector))
        )

    def among(self, chosen: np.ndarray) -> _NormalMatrix:
        mask = chosen[self.first] & chosen[self.second]
        new_idx = np.cumsum(chosen) - 1
        first = new_idx[self.first[mask]]
        second = new_idx[self.second[mask]]
        return _NormalMatrix(self.diagonal[chosen], first, second, self.weight[mask])


def _build_normal_equations(
    group: pa.RecordBatch, targets: Sequence[str]
) -> tuple[np.ndarray, _NormalMatrix, np.ndarray]:
    """Return the sorted members, A'A, and A'y for each target, where A is the lineup-member incidence matrix."""
    lineups = group["members"]
    members, column = np.unique(lineups.flatten().to_numpy(), return_inverse=True)
    sizes = np.diff(lineups.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    weight = group["weight"].to_numpy()
    totals = np.array(
        [np.bincount(column, group[target].to_numpy()[row]) for target in targets]
    )

    # Entries with the same row index share a lineup, so check every possible lag to find all pairs.
    pairs = [np.empty((2, 0), int)]
    pairs += [
        np.flatnonzero(row[:-lag] == row[lag:]) + [[0], [lag]]
        for lag in range(1, sizes.max())
    ]
    first, second = np.concatenate(pairs, axis=1)
    return (
        members,
        _NormalMatrix(
            np.bincount(column, weight[row]),
            column[first],
            column[second],
            weight[row[first]],
        ),
        totals,
    )


def _solve_dense(matrix: _NormalMatrix, totals: np.ndarray) -> np.ndarray:
    """Solve directly if the matrix is clearly nonsingular; otherwise use the pseudo-inverse, which is 10x slower."""
    dense = matrix.dense()
    with suppress(np.linalg.LinAlgError):
        if (
            np.linalg.cholesky(dense).diagonal().min() ** 2
            > _PIVOT_CUTOFF * matrix.diagonal.max()
        ):
            return np.linalg.solve(dense, totals.T).T
    eigenvalues, eigenvectors = _eigendecompose(dense)
    return (totals @ eigenvectors / eigenvalues) @ eigenvectors.T


def _solve_sparse(matrix: _NormalMatrix, totals: np.ndarray) -> list[np.ndarray]:
    """Solve within a single task, using the method described in ``conjugate_gradient.solve_minimum_norm``."""
    probe = np.random.default_rng(0).standard_normal(len(matrix.diagonal))
    recovered_probe, *solutions = (
        _run_conjugate_gradient(matrix, total, 1 / matrix.diagonal)
        for total in (matrix.times(probe), *totals)
    )
    is_free = np.abs(recovered_probe - probe) > _NULL_SPACE_THRESHOLD
    if is_free.any():
        submatrix = matrix.among(is_free)
        for solution in solutions:
            solution[is_free] = _run_conjugate_gradient(
                submatrix, submatrix.times(solution[is_free]), 1.0
            )
    return solutions


def _run_conjugate_gradient(
    matrix: _NormalMatrix, total: np.ndarray, preconditioner: np.ndarray | float
) -> np.ndarray:
    """Run the preconditioned conjugate gradient method from a zero initial guess."""
    solution = np.zeros_like(total)
    direction = np.zeros_like(total)
    residual = total
    prev_rho = 1.0
    tolerance = _RELATIVE_RESIDUAL * max(np.abs(total / matrix.diagonal).max(), 1.0)
    for _ in range(100 + 10 * len(total)):
        if np.abs(residual / matrix.diagonal).max() <= tolerance:
            return solution
        rho = residual @ (preconditioner * residual)
        direction = preconditioner * residual + rho / prev_rho * direction
        matvec = matrix.times(direction)
        alpha = rho / (direction @ matvec)
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        prev_rho = rho
    raise ArithmeticError(f"A system of {len(total)} unknowns did not converge")


def _eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero eigenvalues of a normal matrix and their eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    nonzero = eigenvalues > _EIGENVALUE_CUTOFF * eigenvalues[-1]
    return eigenvalues[nonzero], eigenvectors[:, nonzero]
