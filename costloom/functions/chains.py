"""Critical path computation for many small task graphs, vectorized per Arrow batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RESULT_TYPE = "task_count bigint, critical_path_ms bigint, chain_length int"


def _build_task_graph(runs: pa.Array) -> tuple[np.ndarray, ...]:
    """Index tasks across runs. Return each task's run and duration, and each edge's endpoints."""
    items = pc.list_flatten(runs)
    item_run_idx = pc.list_parent_indices(runs).to_numpy()
    edge_item_idx = pc.list_parent_indices(items.field("parents")).to_numpy()
    names = pa.concat_arrays(
        [items.field("task"), pc.list_flatten(items.field("parents"))]
    )
    name_run_idx = np.concatenate([item_run_idx, item_run_idx[edge_item_idx]])
    keys = name_run_idx << 32 | names.dictionary_encode().indices.to_numpy()
    item_keys, parent_keys = np.split(keys, [len(items)])

    task_keys, item_task_idx = np.unique(item_keys, return_inverse=True)
    durations_ms = np.zeros(len(task_keys), np.int64)
    np.add.at(durations_ms, item_task_idx, items.field("ms").to_numpy())
    parent_exists = np.isin(parent_keys, task_keys)
    parent = np.searchsorted(task_keys, parent_keys[parent_exists])
    return (
        task_keys >> 32,
        durations_ms,
        parent,
        item_task_idx[edge_item_idx[parent_exists]],
    )


def _compute_longest_paths(
    weights: np.ndarray, parent: np.ndarray, child: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute longest paths level by level in topological order (Kahn's algorithm).

    Returns the maximum path weight to each task for each column of `weights`, and each task's
    remaining in-degree, which is positive only for tasks in or downstream of a cycle.
    """
    edges_by_parent = np.argsort(parent)
    edge_starts = np.searchsorted(parent[edges_by_parent], np.arange(len(weights) + 1))
    distances = weights.copy()
    in_degree = np.bincount(child, minlength=len(weights))
    frontier = np.flatnonzero(in_degree == 0)
    while len(frontier):
        out_degree = edge_starts[frontier + 1] - edge_starts[frontier]
        offsets = np.repeat(edge_starts[frontier + 1] - out_degree.cumsum(), out_degree)
        edges = edges_by_parent[offsets + np.arange(len(offsets))]
        successors = child[edges]
        np.maximum.at(
            distances, successors, distances[parent[edges]] + weights[successors]
        )
        np.subtract.at(in_degree, successors, 1)
        frontier = np.unique(successors[in_degree[successors] == 0])
    return distances, in_degree


def longest_chains(runs: pa.Array) -> pa.Array:
    """Compute `RESULT_TYPE` for each run, a non-empty list of `struct<task, ms, parents>`."""
    task_run_idx, durations_ms, parent, child = _build_task_graph(runs)
    distances, in_degree = _compute_longest_paths(
        np.column_stack([durations_ms, np.ones_like(durations_ms)]), parent, child
    )
    task_counts = np.bincount(task_run_idx)
    path_ms, length = np.maximum.reduceat(
        distances, task_counts.cumsum() - task_counts
    ).T
    has_cycle = np.bincount(task_run_idx, in_degree) > 0
    return pa.StructArray.from_arrays(
        [
            pa.array(task_counts),
            pa.array(path_ms, mask=has_cycle),
            pa.array(length, pa.int32(), has_cycle),
        ],
        ["task_count", "critical_path_ms", "chain_length"],
    )
