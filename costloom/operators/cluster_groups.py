"""Group clusters that are connected by shared jobs and must be budgeted or migrated together."""

from pyspark.sql import DataFrame

from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join
from costloom.session import checkpoint, materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader. Nodes without a leader are unchanged."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = skew_join(df, lookup, [column], "left")
    return with_columns(joined, **{column: f"coalesce(_leader, {column})"}).drop(
        "_leader"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick the highest-degree node among each node and its neighbours, breaking ties by hash."""
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    degrees = aggregate(adjacency, ["neighbour"], degree="count(*)")
    return aggregate(
        skew_join(adjacency, degrees, ["neighbour"]),
        ["node"],
        leader=f"max_by(neighbour, struct(degree, xxhash64(neighbour, {seed})))",
    )


def contract_graph(
    edges: DataFrame, max_edges: int = 0
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract a graph of edges (a, b) until at most `max_edges` remain.

    Returns the remaining edges and the node-to-leader mapping from each iteration.

    Each iteration merges every node into its leader and continues with the edges between leaders.
    A hub absorbs its neighbours in one iteration and a chain halves in length, so this converges
    quickly. Neighbours are only aggregated, never collected or expanded into pairs.
    """
    edges, edge_count = materialize(_normalize_edges(edges))
    mappings = []
    while edge_count > max_edges:
        mapping, _ = materialize(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(mapping)
        leader_edges = _relabel(_relabel(edges, "a", mapping), "b", mapping)
        edges, edge_count = materialize(_normalize_edges(leader_edges))
    return edges, mappings


def propagate_leaders(leaders: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    """Propagate the `leader` of each `node` in a contracted graph to the nodes merged into it."""
    for mapping in reversed(mappings):
        leaders = _relabel(mapping, "leader", leaders)
    return leaders


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component `leader` of each `node` in edges (a, b), ignoring self-loops."""
    empty_edges, mappings = contract_graph(edges)
    return propagate_leaders(empty_edges.toDF("node", "leader"), mappings)


def shared_cluster_groups(attempts: DataFrame) -> DataFrame:
    """Return each cluster's group, along with the group's cluster and job counts.

    A group is identified by its smallest cluster id. Most clusters serve a single job, so the graph
    uses jobs as nodes: each cluster is anchored to its smallest job key, and only its other jobs
    add edges.
    """
    cluster_attempts = attempts.where("cluster_id IS NOT NULL")
    cluster_jobs = checkpoint(
        cluster_attempts.selectExpr(
            "cluster_id", "concat(job_id, '@', workspace_id) AS job"
        ).distinct()
    )
    anchors = aggregate(cluster_jobs, ["cluster_id"], anchor="min(job)")
    leaders = connected_components(
        skew_join(cluster_jobs, anchors, ["cluster_id"]).selectExpr(
            "job AS a", "anchor AS b"
        )
    )
    members = union_all(
        [
            anchors.selectExpr("anchor AS job", "cluster_id"),
            cluster_jobs.select("job").distinct(),
        ]
    )
    grouped = checkpoint(_relabel(members, "job", leaders))
    groups = aggregate(
        grouped,
        ["job"],
        group_id="min(cluster_id)",
        group_clusters="count(cluster_id)",
        group_jobs="count_if(cluster_id IS NULL)",
    )
    return skew_join(grouped.where("cluster_id IS NOT NULL"), groups, ["job"]).drop(
        "job"
    )
