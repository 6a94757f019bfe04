"""Task-local steps of the distributed conjugate gradient solver, operating on blocks of bounded size.

A block owns a subset of one system's members, along with their vector entries and matrix rows. Block state
and messages are both ``(block_id, dict of NumPy arrays)`` pairs. Each block requests the member values it
needs once during setup, so later messages carry only the values, in the requested order.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BlockMessage = tuple[int, dict]

# Iteration count and relative diagonal shift for the Chebyshev solve over weak members.
_SMOOTHING_STEPS, _SMOOTHING_SHIFT = 32, 0.01
_FLOAT16_LIMIT = 2.0**15


def pack_members(block: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Serialize a block's members, sorted by id, into a single binary value."""
    block = block.sort_by("member")
    arrays = {
        name: block[name].to_numpy(zero_copy_only=False)
        for name in ("member", "equations", "diagonal", "weak")
    }
    totals = block["totals"].flatten().to_numpy().reshape(block.num_rows, -1).T.copy()
    return _pickle_to_column({**arrays, "totals": totals})


def pack_cells(block: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Serialize a block's matrix entries into a single binary value.

    ``peer`` is the block that owns an entry's other member. A block pulls values from its peers to compute
    its own rows. For ``pushed`` entries, which belong to the rows of hubs (high-degree members), it already
    holds the values and sends partial sums instead.
    """
    member, other, peer, weight = (
        block[name].to_numpy() for name in ("member", "other", "peer", "weight")
    )
    pushed = block["pushed"].to_numpy(zero_copy_only=False)
    push_idx = np.flatnonzero(pushed)
    pushes = {
        dst: _build_sparse_matrix(member[idx], other[idx], weight[idx])
        for dst, idx in _split_by_block(push_idx, peer[pushed])
    }

    required_ids, col_idx = np.unique(other[~pushed], return_inverse=True)
    owner, position = np.empty((2, len(required_ids)), np.int32)
    owner[col_idx] = peer[~pushed]
    position[np.argsort(owner, kind="stable")] = np.arange(len(required_ids))
    pulls = _build_sparse_matrix(member[~pushed], position[col_idx], weight[~pushed])
    local_start = np.count_nonzero(owner < block["block"][0].as_py())
    return _pickle_to_column(
        {
            "pulls": pulls,
            "pushes": pushes,
            "own_start": local_start,
            "needs": _split_by_block(required_ids, owner),
        }
    )


def unpack(row: tuple[int, bytes]) -> Iterator[BlockMessage]:
    """Deserialize a packed row, yielding a request to each block it depends on and then its own payload."""
    block_id, payload = row[0], pickle.loads(row[1])
    for owner, members in payload.pop("needs", ()):
        yield owner, {("request", block_id): members}
    yield block_id, payload


def assemble(parcels: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    """Merge each block's members, matrix entries and requests, mapping member ids to local indices."""
    for block_id, block in _group_messages_by_block(parcels):
        index_of = block["member"].searchsorted
        routes = {
            peer: index_of(members).astype(np.int32)
            for peer, members in _get_messages(block, "request").items()
        }
        pushes = {
            dst: {**matrix, "columns": index_of(matrix["columns"])}
            for dst, matrix in block.get("pushes", {}).items()
        }
        pulls = block.get("pulls") or _build_sparse_matrix(*np.empty((3, 0), int))
        pulls["rows"] = index_of(pulls["rows"])
        links = _extract_weak_links(
            pulls,
            routes.get(block_id, np.empty(0, int)),
            block.get("own_start", 0),
            block["weak"],
        )
        arrays = {
            name: block[name] for name in ("member", "equations", "diagonal", "totals")
        }
        yield block_id, {
            **arrays,
            "routes": routes,
            "pulls": pulls,
            "pushes": pushes,
            "links": links,
        }


def pack_solutions(
    parcels: Iterable[BlockMessage], targets: list[str]
) -> Iterator[tuple[int, bytes]]:
    """Serialize each block's result columns into a single binary value."""
    for block_id, block in _group_messages_by_block(parcels):
        solutions = dict(zip(targets, block["vectors"][0]))
        yield block_id, pickle.dumps(
            {"member": block["member"], "equations": block["equations"], **solutions}
        )


def unpack_solution(block: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Deserialize a block's solution into columns with one row per member."""
    return pickle.loads(block["packed"][0].as_py())


@dataclass(frozen=True)
class IterationStep:
    """One conjugate gradient iteration, with a step size ``alpha`` and direction coefficient ``beta`` per target.

    If ``rounded`` is set, the preconditioned residual is quantized to float16 before use. This only slightly
    perturbs the next search direction; the solution, residual and all products keep full precision.
    """

    alpha: np.ndarray
    beta: np.ndarray
    precondition: bool
    rounded: bool

    def send(self, parcels: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
        """Send each block's updated preconditioned residual to its peers, as requested entries or partial sums."""
        for block_id, block in _group_messages_by_block(parcels):
            scale, quantized, _ = self._move(block)
            for peer, indices in block["routes"].items():
                if peer != block_id:
                    yield peer, {
                        ("values", block_id): (scale, quantized.take(indices, axis=1))
                    }
            for peer, matrix in block["pushes"].items():
                partial_sums = np.array(
                    [_sparse_multiply(matrix, values) for values in scale * quantized]
                )
                yield peer, {("sums", block_id): (matrix["rows"], partial_sums)}

    def receive(self, parcels: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
        """Yield each block's next state, its partial dot products and its maximum absolute mean residuals."""
        for block_id, block in _group_messages_by_block(parcels):
            scale, quantized, (x, r, p, s) = self._move(block)
            u = scale * quantized
            w = block["diagonal"] * u
            if block_id in block["routes"]:
                block["values", block_id] = scale, quantized.take(
                    block["routes"][block_id], axis=1
                )
            if received := _get_messages(block, "values").values():
                for target_idx, matvec in enumerate(w):
                    values = np.concatenate(
                        [
                            scales[target_idx] * chunk[target_idx]
                            for scales, chunk in received
                        ]
                    )
                    matvec[block["pulls"]["rows"]] += _sparse_multiply(
                        block["pulls"], values
                    )
            for hub_ids, partial_sums in _get_messages(block, "sums").values():
                w[:, block["member"].searchsorted(hub_ids)] += partial_sums
            dot_products = [
                np.einsum("ij,ij->i", *pair)
                for pair in ((r, u), (u, w), (u, s), (p, s))
            ]
            max_residuals = np.abs(r / block["diagonal"]).max(axis=1)
            yield block_id, {
                "vectors": (x, r, p, s, u, w),
                "summary": np.array([*dot_products, max_residuals]),
            }

    def _move(
        self, block: dict
    ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Update the solution x, the residual r, the search direction p and its matrix-vector product s.

        The stored w is the matrix times u, the previous preconditioned residual. The new u is returned as a
        scale factor and an array of values, which are quantized only if ``rounded`` is set.
        """
        zeros = np.zeros(block["totals"].shape)
        x, r, p, s, u, w = block.get(
            "vectors", (zeros, block["totals"], zeros, zeros, zeros, zeros)
        )
        alpha = self.alpha[:, None]
        beta = self.beta[:, None]
        p, s = u + beta * p, w + beta * s
        x, r = x + alpha * p, r - alpha * s
        u = (
            _apply_preconditioner(r, block["diagonal"], block["links"])
            if self.precondition
            else r
        )
        if not self.rounded:
            return np.ones_like(alpha), u, (x, r, p, s)
        scale = np.maximum(
            np.abs(u).max(axis=1, keepdims=True) / _FLOAT16_LIMIT, np.finfo(float).tiny
        )
        return scale, (u / scale).astype(np.float16), (x, r, p, s)


def _apply_preconditioner(
    residual: np.ndarray, diagonal: np.ndarray, links: dict
) -> np.ndarray:
    """Apply Jacobi preconditioning, plus a fixed-degree Chebyshev solve over linked weak members."""
    result = residual / diagonal
    weak_idx = links["rows"]
    if not len(weak_idx):
        return result
    weak_diagonal = diagonal[weak_idx]
    weak_residual = result[:, weak_idx]
    radius = (
        1 + (_sparse_multiply(links, np.ones(len(weak_idx))) / weak_diagonal).max()
    ) / 2
    center = radius + _SMOOTHING_SHIFT
    solution = 0.0
    step = weak_residual / center
    rho = radius / center
    for _ in range(_SMOOTHING_STEPS):
        solution = solution + step
        weak_residual = (
            weak_residual
            - (1 + _SMOOTHING_SHIFT) * step
            - _sparse_multiply(links, step) / weak_diagonal
        )
        prev_rho = rho
        rho = 1 / (2 * center / radius - rho)
        step = rho * (prev_rho * step + 2 / radius * weak_residual)
    result[:, weak_idx] = solution
    return result


def _extract_weak_links(
    pulls: dict, local_idx: np.ndarray, local_start: int, is_weak: np.ndarray
) -> dict:
    """Return the submatrix linking a block's weak members, with columns indexed in the same order as its rows."""
    entries = np.flatnonzero(
        (pulls["columns"] >= local_start)
        & (pulls["columns"] < local_start + len(local_idx))
    )
    rows = pulls["rows"][pulls["starts"].searchsorted(entries, "right") - 1]
    columns = local_idx[pulls["columns"][entries] - local_start]
    mask = is_weak[rows] & is_weak[columns]
    return _build_sparse_matrix(
        rows[mask],
        np.unique(rows[mask]).searchsorted(columns[mask]),
        pulls["weights"][entries[mask]],
    )


def _build_sparse_matrix(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> dict:
    order = np.argsort(rows)
    unique_rows, starts = np.unique(rows[order], return_index=True)
    return {
        "rows": unique_rows,
        "starts": starts,
        "columns": columns[order],
        "weights": weights[order],
    }


def _sparse_multiply(matrix: dict, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        matrix["weights"] * values.take(matrix["columns"], axis=-1),
        matrix["starts"],
        axis=-1,
    )


def _split_by_block(
    values: np.ndarray, block_ids: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(block_ids, kind="stable")
    unique_ids, starts = np.unique(block_ids[order], return_index=True)
    return list(zip(unique_ids.tolist(), np.split(values[order], starts[1:])))


def _group_messages_by_block(parcels: Iterable[BlockMessage]) -> Iterable[BlockMessage]:
    blocks: dict[int, dict] = {}
    for block_id, payload in parcels:
        blocks.setdefault(block_id, {}).update(payload)
    return blocks.items()


def _get_messages(block: dict, message_type: str) -> dict:
    """Return a block's messages of the given type, keyed and ordered by sender id."""
    return {
        key[1]: block[key]
        for key in sorted(
            key for key in block if isinstance(key, tuple) and key[0] == message_type
        )
    }


def _pickle_to_column(payload: dict) -> dict[str, np.ndarray]:
    return {"packed": np.array([pickle.dumps(payload)], dtype=object)}
