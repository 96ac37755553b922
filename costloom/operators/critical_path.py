"""Compute each run's critical path: its longest chain of dependent tasks.

This is the time that a larger cluster cannot save. A normal-sized run is collected into one row and
traversed in memory. An oversized run is never collected; its graph is contracted by iterative joins
instead. Both methods are exact.
"""

from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions import chains, documents
from costloom.operators.documents import allow_duplicate_json_keys
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join
from costloom.session import materialize
from costloom.sources.schemas import RUN_KEY

# Maximum combined number of attempts and dependencies to collect into one row.
MAX_COLLECTED_ITEMS = 100_000

PARENT_KEYS = f"""coalesce(array_compact(transform(
    {documents.as_array(documents.parse_strict_json("depends_on", "variant"))},
    parent -> try_variant_get(parent, '$.task_key', 'string'))), array())"""

# Every parent is a JSON object, so counting braces gives an upper bound without parsing.
STORED_SIZE_EXPR = """count(*)
    + coalesce(sum(octet_length(depends_on) - octet_length(replace(depends_on, '{'))), 0)"""

TASK_KEY = (*RUN_KEY, "task")


def _compute_paths_in_memory(items: DataFrame) -> DataFrame:
    # Pickle by value so the UDF also runs on executors that don't have this package installed.
    cloudpickle.register_pickle_by_value(chains)
    longest_chains_udf = F.arrow_udf(chains.longest_chains, chains.RESULT_TYPE)
    runs = aggregate(
        items,
        RUN_KEY,
        total_task_ms="sum(ms)",
        items="collect_list(struct(task, ms, parents))",
    )
    with_paths = runs.withColumn("longest", longest_chains_udf("items"))
    return with_paths.select(*RUN_KEY, "total_task_ms", "longest.*")


def _deduplicate_items(items: DataFrame) -> DataFrame:
    """Collapse each task's attempts into one row for its total duration and one row per parent."""
    exploded = items.selectExpr(
        *TASK_KEY, "ms", "explode(array_append(parents, NULL)) AS parent"
    )
    summed = aggregate(
        exploded, [*TASK_KEY, "parent"], ms="sum(IF(parent IS NULL, ms, 0))"
    )
    return summed.selectExpr(*TASK_KEY, "ms", "array_compact(array(parent)) AS parents")


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return aggregate(
        edges, [*RUN_KEY, "parent", "child"], ms="max(ms)", tasks="max(tasks)"
    )


def _build_initial_edges(items: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build parent-to-child edges weighted by child duration. Null marks a run's start or end."""
    dependencies = items.selectExpr(
        *RUN_KEY, "task AS child", "explode(parents) AS task"
    )
    valid_dependencies = skew_join(
        dependencies, tasks.select(*TASK_KEY), TASK_KEY
    ).selectExpr(*RUN_KEY, "task AS parent", "child AS task")
    incoming = union_all([skew_join(valid_dependencies, tasks, TASK_KEY), tasks])
    return union_all(
        [
            incoming.selectExpr(
                *RUN_KEY, "parent", "task AS child", "ms", "1 AS tasks"
            ),
            tasks.selectExpr(*RUN_KEY, "task AS parent", "0L AS ms", "0 AS tasks"),
        ]
    )


def _find_removable_tasks(edges: DataFrame, iteration: int) -> DataFrame:
    """Find an independent set of tasks whose removal adds no edges: those with at most one parent
    or at most one child. Among adjacent candidates, the lowest hash takes priority."""
    adjacency = edges.selectExpr(
        *RUN_KEY,
        "stack(2, child, parent, true, parent, child, false) AS (task, other, is_parent)",
    ).where("task IS NOT NULL")
    degrees = aggregate(
        adjacency,
        TASK_KEY,
        fewest="least(count(IF(is_parent, other, NULL)), count(IF(is_parent, NULL, other)))",
        loops="count_if(task = other)",
    )
    candidates = degrees.where("fewest <= 1 AND loops = 0").select(*TASK_KEY)
    deferred = (
        skew_join(adjacency.where("other IS NOT NULL"), candidates, TASK_KEY)
        .where(
            f"(xxhash64(task, {iteration}), task) < (xxhash64(other, {iteration}), other)"
        )
        .selectExpr(*RUN_KEY, "other AS task")
        .distinct()
    )
    return candidates.join(deferred, list(TASK_KEY), "left_anti")


def _bypass_tasks(edges: DataFrame, removed_tasks: DataFrame) -> DataFrame:
    """Replace each removed task's edges with direct edges from its parents to its children."""
    flagged = edges
    for endpoint in ("parent", "child"):
        lookup = removed_tasks.selectExpr(
            *RUN_KEY, f"task AS {endpoint}", f"true AS {endpoint}_removed"
        )
        flagged = skew_join(flagged, lookup, [*RUN_KEY, endpoint], "left")
    incoming = flagged.where("child_removed").selectExpr(
        *RUN_KEY, "child AS task", "parent", "ms AS ms_into", "tasks AS tasks_into"
    )
    outgoing = flagged.where("parent_removed").selectExpr(
        *RUN_KEY, "parent AS task", "child", "ms", "tasks"
    )
    shortcuts = with_columns(
        skew_join(incoming, outgoing, TASK_KEY),
        ms="ms_into + ms",
        tasks="tasks_into + tasks",
    )
    unchanged = flagged.where("parent_removed IS NULL AND child_removed IS NULL")
    return _merge_parallel_edges(union_all([unchanged, shortcuts]))


def _contract_task_graph(items: DataFrame) -> DataFrame:
    """Contract each run's graph to a single start-to-end edge, unless it contains a cycle."""
    tasks, _ = materialize(aggregate(items, TASK_KEY, ms="sum(ms)"))
    edges, _ = materialize(_build_initial_edges(items, tasks))
    for iteration in count():
        removed_tasks, removed_count = materialize(
            _find_removable_tasks(edges, iteration)
        )
        if not removed_count:
            break
        edges, _ = materialize(_bypass_tasks(edges, removed_tasks))
    critical_paths = aggregate(
        edges,
        RUN_KEY,
        critical_path_ms="IF(count(*) = 1, max(ms), NULL)",
        chain_length="IF(count(*) = 1, max(tasks), NULL)",
    )
    totals = aggregate(tasks, RUN_KEY, task_count="count(*)", total_task_ms="sum(ms)")
    return totals.join(critical_paths, list(RUN_KEY))


def _find_oversized_runs(
    df: DataFrame, size_expr: str, limit: int
) -> tuple[DataFrame, int]:
    return materialize(
        aggregate(df, RUN_KEY, size=size_expr).where(f"size > {limit:d}").drop("size")
    )


def task_critical_path(
    attempts: DataFrame,
    job_runs_tasks: DataFrame,
    max_collected_items: int = MAX_COLLECTED_ITEMS,
) -> DataFrame:
    """Return each run's task count, total task time, and longest path by time and by task count.

    A task's duration is summed over its attempts. Parents that aren't tasks of the run are ignored.
    Both path metrics are null for a run with a dependency cycle. `job_runs_tasks` is the stored
    table underlying `attempts`, and is used to compute a cheap upper bound on each run's size.
    """
    allow_duplicate_json_keys(attempts)
    items = attempts.selectExpr(
        *RUN_KEY,
        "task_key AS task",
        "greatest(execution_duration, 0) AS ms",
        f"{PARENT_KEYS} AS parents",
    )
    contracted = []
    candidate_runs, candidate_count = _find_oversized_runs(
        job_runs_tasks, STORED_SIZE_EXPR, max_collected_items
    )
    if candidate_count:
        candidate_items, _ = materialize(
            _deduplicate_items(skew_join(items, candidate_runs, RUN_KEY))
        )
        oversized_runs, oversized_count = _find_oversized_runs(
            candidate_items, "count(*)", max_collected_items
        )
        small_run_items = skew_join(items, candidate_runs, RUN_KEY, "left_anti")
        items = small_run_items.unionByName(
            skew_join(candidate_items, oversized_runs, RUN_KEY, "left_anti")
        )
        if oversized_count:
            contracted.append(
                _contract_task_graph(
                    skew_join(candidate_items, oversized_runs, RUN_KEY)
                )
            )
    runs = union_all([_compute_paths_in_memory(items), *contracted])
    return runs.select(
        *RUN_KEY, "task_count", "total_task_ms", "critical_path_ms", "chain_length"
    )
