"""Connected components of an id graph, each labeled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costloom.llm.batches import Columns, map_partitions
from costloom.operators.cluster_groups import contract_graph, propagate_leaders
from costloom.operators.frames import aggregate
from costloom.operators.skew import skew_join
from costloom.session import materialize

MAX_EDGES_PER_TASK = 1 << 20


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Link each root to its smallest adjacent root and compress paths until convergence."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield {"node": nodes, "leader": nodes[parents]}


def find_connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `doc_id` in the edges (a, b) with its `component`, the minimum reachable id.

    Joins contract the graph until at most `max_task_edges` edges remain. A single task then runs
    union-find, avoiding several more distributed passes over very little data.
    """
    contracted_edges, merges = contract_graph(edges, max_task_edges)
    leaders = map_partitions(
        contracted_edges.coalesce(1), _union_find, "node long, leader long"
    )
    if merges:
        members, _ = materialize(propagate_leaders(leaders, merges))
        component_ids = aggregate(members, ["leader"], least="min(node)")
        leaders = skew_join(members, component_ids, ["leader"]).select("node", "least")
    return materialize(leaders.toDF("doc_id", "component"))[0]
