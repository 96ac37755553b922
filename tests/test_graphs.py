import json
import random
from collections import Counter, defaultdict
from graphlib import CycleError, TopologicalSorter

import pytest

from costloom.operators import cluster_groups, critical_path
from tests.rows import SmallModel, make_attempt, collect_sorted, make_df, sort_rows

CLUSTER_USAGE_SCHEMA = "workspace_id string, job_id bigint, cluster_id string"


def reference_connected_components(edges):
    components = []
    for workspace, job, cluster in edges:
        if cluster is not None:
            endpoints = {(workspace, job), cluster}
            overlapping = [
                component for component in components if component & endpoints
            ]
            components = [
                component for component in components if not component & endpoints
            ] + [endpoints.union(*overlapping)]
    for component in components:
        clusters = {node for node in component if isinstance(node, str)}
        yield from (
            (cluster_id, min(clusters), len(clusters), len(component - clusters))
            for cluster_id in clusters
        )


def test_cluster_groups_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        ("1", job, f"chain{job + step:03}")
        for job in range(100, 250)
        for step in (0, 1)
    ]
    edges += [
        ("2", job, cluster)
        for job in range(100, 200)
        for cluster in ("hub", f"spoke{job}")
    ]
    edges += [("3", rng.randrange(150), f"é{rng.randrange(150)}") for _ in range(170)]
    edges += [("4", 1, "alone"), ("4", 1, "alone"), ("4", 2, None)]
    result_df = cluster_groups.shared_cluster_groups(
        make_df(spark, CLUSTER_USAGE_SCHEMA, edges)
    )
    assert collect_sorted(result_df) == sort_rows(reference_connected_components(edges))


def test_isolated_clusters_form_singleton_groups(spark):
    result_df = cluster_groups.shared_cluster_groups(
        make_df(spark, CLUSTER_USAGE_SCHEMA, [("1", 1, "a"), ("2", 1, "b")])
    )
    assert collect_sorted(result_df) == [("a", "a", 1, 1), ("b", "b", 1, 1)]


def make_dependencies_json(*keys):
    return json.dumps([{"task_key": key} for key in keys])


def reference_critical_paths(attempts):
    durations_by_run = defaultdict(Counter)
    dependencies = defaultdict(set)
    for row in attempts:
        durations_by_run[row["run_id"]][row["task_key"]] += max(
            row["execution_duration"] or 0, 0
        )
        dependencies[row["run_id"], row["task_key"]] |= {
            dependency["task_key"] for dependency in json.loads(row["depends_on"])
        }
    for run_id, durations in durations_by_run.items():
        parents = {
            task: dependencies[run_id, task] & durations.keys() for task in durations
        }
        path_ms, depth = {}, {}
        try:
            for task in TopologicalSorter(parents).static_order():
                path_ms[task] = durations[task] + max(
                    (path_ms[parent] for parent in parents[task]), default=0
                )
                depth[task] = 1 + max(
                    (depth[parent] for parent in parents[task]), default=0
                )
            path_metrics = max(path_ms.values()), max(depth.values())
        except CycleError:
            path_metrics = None, None
        yield ("1", run_id, len(durations), sum(durations.values()), *path_metrics)


@pytest.mark.parametrize(
    "max_gathered",
    [critical_path.MAX_COLLECTED_ITEMS, 12, 0],
    ids=["gathered", "mixed", "contracted"],
)
def test_critical_paths_match_reference_on_random_runs(spark, max_gathered):
    rng = random.Random(6)
    attempts = []
    for run_id in range(60):
        num_tasks = rng.randint(1, 9)
        for task in range(num_tasks):
            # Every fifth run allows any task as a parent, so it may contain cycles.
            candidate_parents = [
                f"t{i}" for i in range(num_tasks if run_id % 5 == 0 else task)
            ] + [
                "absent",
            ]
            for attempt_number in range(rng.randint(1, 2)):
                duration_ms = rng.choice(
                    [None, -5, 0, rng.randrange(10**12), rng.randrange(100)]
                )
                parents = make_dependencies_json(
                    *rng.choices(candidate_parents, k=rng.randint(0, 2))
                )
                attempts.append(
                    make_attempt(
                        run_id,
                        duration_ms,
                        f"t{task}",
                        attempt_number,
                        depends_on=parents,
                    )
                )
    model = SmallModel(spark, job_runs_tasks=attempts)
    stored_df = model.table("job_runs_tasks")
    expected = sort_rows(reference_critical_paths(attempts))
    assert {None, 1, 4} <= {row[-1] for row in expected}
    assert (
        collect_sorted(
            critical_path.task_critical_path(model.attempts(), stored_df, max_gathered)
        )
        == expected
    )


def test_critical_path_ignores_malformed_dependencies(spark):
    # The malformed JSON is synthetic test data.
    invalid_dependencies = [
        None,
        "",
        '[{"task_key": "a"}',
        '[{"task_key": "a"}] x',
        '{"task_key": "a"}',
        '["a"]',
        make_dependencies_json("A"),
    ]
    attempts = [make_attempt(1, 10, "a")] + [
        make_attempt(1, 1, f"t{n}", depends_on=text)
        for n, text in enumerate(invalid_dependencies)
    ]
    attempts += [
        make_attempt(2, 10, "a"),
        make_attempt(2, 1, "b", depends_on='[1, null, {"task_key": "a"}]'),
    ]
    model = SmallModel(spark, job_runs_tasks=attempts)
    result_df = critical_path.task_critical_path(
        model.attempts(), model.table("job_runs_tasks")
    )
    assert collect_sorted(result_df, "critical_path_ms", "chain_length") == [
        (10, 1),
        (11, 2),
    ]
