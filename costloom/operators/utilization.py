"""Instance counts, resource utilization and idle cost."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions import utc
from costloom.operators.activity import CLUSTER_DAY_KEY, split_at_midnight
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join
from costloom.session import checkpoint

ROLE_EXPR = "IF(driver, 'driver', 'worker')"
CPU_MODES = ("user", "system", "wait")

# An instance is idle while its user CPU usage is below this percentage.
IDLE_THRESHOLD_PERCENT = 10

# Each window partition sorts the start and end events of at most this much of a cluster's day.
SLICE_MS = utc.MS_PER_HOUR

CPU_WAIT = {"cpu_wait_percent": "avg(cpu_wait_percent)"}
MEMORY_USED = {
    "perc_memory_used": "100 * try_divide(sum(memory_mb_used), sum(tot_memory_mb))"
}
NETWORK = {
    "network_sent_bytes": "sum(network_sent_bytes)",
    "network_received_bytes": "sum(network_received_bytes)",
}


def _date_and_hour_exprs(timestamp: str) -> list[str]:
    return [
        f"{utc.date_of(timestamp)} AS metric_date",
        f"{utc.hour_of_day(timestamp)} AS metric_hour",
    ]


def machine_hours(timeline: DataFrame) -> DataFrame:
    """Deduplicate samples by instance, role, node type and hour for the hourly instance counts."""
    hour_expr = f"{utc.truncate_to_hour('start_time')} AS start_time"
    return timeline.selectExpr(
        hour_expr, "driver", "node_type", "instance_id"
    ).distinct()


def _hourly_instances(timeline: DataFrame, *keys: str) -> DataFrame:
    samples = with_columns(
        timeline,
        metric_date_hour=utc.truncate_to_hour("start_time"),
        worker_driver=ROLE_EXPR,
    )
    return aggregate(
        samples,
        ["metric_date_hour", "worker_driver", *keys],
        num_instances="count(DISTINCT instance_id)",
    )


def nodes_per_hour(timeline: DataFrame) -> DataFrame:
    """Count instances per hour and role, in time order. An unknown role counts as a worker."""
    return (
        _hourly_instances(timeline)
        .orderBy("metric_date_hour", "worker_driver")
        .selectExpr(
            *_date_and_hour_exprs("metric_date_hour"), "worker_driver", "num_instances"
        )
    )


def peak_usage(timeline: DataFrame) -> DataFrame:
    """Return the role and node type with the most instances in each hour, including ties."""
    counts = _hourly_instances(
        with_columns(timeline, machine_type="node_type"), "machine_type"
    )
    ranked = with_columns(
        counts,
        place="rank() OVER (PARTITION BY metric_date_hour ORDER BY num_instances DESC)",
    )
    return ranked.where("place = 1").selectExpr(
        "metric_date_hour",
        "worker_driver",
        "machine_type",
        *_date_and_hour_exprs("metric_date_hour"),
        "num_instances",
    )


def _sample_minutes(timeline: DataFrame) -> DataFrame:
    return timeline.selectExpr(
        "workspace_id", f"{utc.epoch_minutes('start_time')} AS minute"
    )


def _spine_days(minutes: DataFrame) -> DataFrame:
    """Return the first and last epoch minute of the time spine per workspace and day."""
    minutes_per_day = utc.MINUTES_PER_DAY
    bounds = aggregate(
        minutes, ["workspace_id"], low="min(minute) - 1", high="max(minute)"
    )
    days = with_columns(
        bounds,
        day=f"explode(sequence(floor(low / {minutes_per_day}), floor(high / {minutes_per_day})))",
    )
    return days.selectExpr(
        "workspace_id",
        "day",
        f"greatest(low, day * {minutes_per_day}) AS first_minute",
        f"least(high, (day + 1) * {minutes_per_day} - 1) AS last_minute",
    )


def minute_spine(timeline: DataFrame) -> DataFrame:
    """Generate a minute spine per workspace, from one minute before its first sample to its last.

    Days are generated and repartitioned first, so no array holds more than one day of minutes.
    """
    parallelism = timeline.sparkSession.sparkContext.defaultParallelism
    days = _spine_days(_sample_minutes(timeline)).repartition(
        parallelism, "workspace_id", "day"
    )
    return with_columns(
        days, minute="explode(sequence(first_minute, last_minute))"
    ).selectExpr(
        "workspace_id",
        f"timestamp_millis(minute * {utc.MS_PER_MINUTE}) AS time_metric_minute",
    )


def minute_spine_coverage(timeline: DataFrame) -> DataFrame:
    """Return total minutes, active minutes and longest gap per workspace and day of `minute_spine`.

    Gaps are computed from consecutive active minutes, so the spine itself is never generated.
    """
    minutes = _sample_minutes(timeline).distinct()
    active_minutes = with_columns(minutes, day=f"floor(minute / {utc.MINUTES_PER_DAY})")
    gap_expr = (
        "minute - lag(minute) OVER (PARTITION BY workspace_id, day ORDER BY minute) - 1"
    )
    active_days = aggregate(
        with_columns(active_minutes, gap=gap_expr),
        ["workspace_id", "day"],
        active="count(*)",
        first_active="min(minute)",
        last_active="max(minute)",
        inner_gap="max(gap)",
    )
    longest_gap = (
        "greatest(first_active - first_minute, inner_gap, last_minute - last_active)"
    )
    active_days = checkpoint(active_days)
    bounds = active_days.selectExpr(
        "workspace_id", "stack(2, first_active, last_active) AS minute"
    )
    days = _spine_days(bounds).join(active_days, ["workspace_id", "day"], "left")
    return days.selectExpr(
        "workspace_id",
        f"{utc.date_of_day_number('day')} AS metric_date",
        "int(last_minute - first_minute + 1) AS spine_minutes",
        "int(coalesce(active, 0)) AS active_minutes",
        f"int(coalesce({longest_gap}, spine_minutes)) AS longest_gap_minutes",
    )


def filter_samples_by_day(timeline: DataFrame, day: date | None) -> DataFrame:
    """Filter samples to one UTC day, if given, with partition pruning for archived data."""
    if day is None:
        return timeline
    if "event_month" in timeline.columns:
        timeline = timeline.where(F.col("event_month") == day.replace(day=1))
    midnight = datetime.combine(day, time.min, UTC)
    start = F.col("start_time")
    return timeline.where((start >= midnight) & (start < midnight + timedelta(days=1)))


def usage_minute_matrix(
    timeline: DataFrame, node_types: DataFrame, keep_gaps: bool = False
) -> DataFrame:
    """Return CPU, memory and network usage alongside capacity, per instance and minute.

    Unknown node types are excluded. Capacity is summed over the minute's samples, like the network
    bytes. `keep_gaps` adds a row of null metrics for each missing minute of a workspace's spine.
    """
    keys = ["workspace_id", "instance_id", "node_type", "time_metric_minute"]
    cpu_percent_cols = [f"cpu_{mode}_percent" for mode in CPU_MODES]
    minute_metrics = aggregate(
        with_columns(timeline, time_metric_minute=utc.truncate_to_minute("start_time")),
        keys,
        samples="count(*)",
        network_received_bytes="sum(network_received_bytes)",
        network_sent_bytes="sum(network_sent_bytes)",
        **{name: f"avg({name})" for name in ["mem_used_percent", *cpu_percent_cols]},
    )
    matrix = minute_metrics.join(node_types, "node_type").selectExpr(
        *keys,
        "network_received_bytes",
        "network_sent_bytes",
        "samples * memory_mb AS tot_memory_mb",
        "samples * core_count AS tot_cpu_cores",
        "mem_used_percent",
        "mem_used_percent / 100 * memory_mb AS memory_mb_used",
        *cpu_percent_cols,
        *(
            f"cpu_{mode}_percent / 100 * core_count AS cpu_{mode}_cores_used"
            for mode in CPU_MODES
        ),
    )
    if not keep_gaps:
        return matrix
    minute_key = ["workspace_id", "time_metric_minute"]
    gaps = minute_spine(timeline).join(
        matrix.select(*minute_key).distinct(), minute_key, "left_anti"
    )
    return union_all([matrix, gaps])


def _aggregate_per_minute(rows: DataFrame, **measures: str) -> DataFrame:
    return aggregate(rows, ["time_metric_minute"], **measures).selectExpr(
        *_date_and_hour_exprs("time_metric_minute"),
        f"{utc.minute_of_hour('time_metric_minute')} AS metric_minute",
        *measures,
    )


def _filter_known_node_types(timeline: DataFrame, node_types: DataFrame) -> DataFrame:
    return timeline.join(node_types, "node_type", "left_semi")


def instances_per_minute(timeline: DataFrame, node_types: DataFrame) -> DataFrame:
    """Count instances of known node types per minute.

    An instance's active minutes in each hour are encoded as a bitmask, so the exact distinct count
    shuffles one row per instance and hour instead of sixty.
    """
    hourly_masks = aggregate(
        with_columns(
            _filter_known_node_types(timeline, node_types),
            hour=utc.truncate_to_hour("start_time"),
        ),
        ["instance_id", "hour"],
        minutes=f"bit_or(shiftleft(1L, {utc.minute_of_hour('start_time')}))",
    )
    active_minutes = with_columns(
        hourly_masks, minute="explode(sequence(0, 59))"
    ).where("getbit(minutes, minute) = 1")
    minute_start = f"timestamp_millis(unix_millis(hour) + minute * {utc.MS_PER_MINUTE})"
    return _aggregate_per_minute(
        with_columns(active_minutes, time_metric_minute=minute_start),
        num_instances="count(*)",
    )


def network_per_minute(timeline: DataFrame, node_types: DataFrame) -> DataFrame:
    """Sum the bytes sent and received per minute by instances of known node types."""
    samples = _filter_known_node_types(timeline, node_types)
    return _aggregate_per_minute(
        with_columns(samples, time_metric_minute=utc.truncate_to_minute("start_time")),
        **NETWORK,
    )


def cpu_wait_per_minute(matrix: DataFrame) -> DataFrame:
    """Return the unweighted mean CPU wait across instances per minute."""
    return _aggregate_per_minute(matrix, **CPU_WAIT)


def memory_used_per_minute(matrix: DataFrame) -> DataFrame:
    """Return percent memory used per minute. Instances without a reading count toward capacity."""
    return _aggregate_per_minute(matrix, **MEMORY_USED)


def fleet_per_minute(timeline: DataFrame, node_types: DataFrame) -> DataFrame:
    """Return instance count, CPU wait, memory usage and network traffic per minute."""
    matrix = usage_minute_matrix(timeline, node_types)
    instance_count = "count(DISTINCT instance_id)"
    return _aggregate_per_minute(
        matrix, num_instances=instance_count, **CPU_WAIT, **MEMORY_USED, **NETWORK
    )


def cluster_node_events(
    history: DataFrame, timeline: DataFrame, prefix: str
) -> DataFrame:
    """Return each cluster's samples, once per current or past name that starts with `prefix`."""
    matching = history.where(F.col("cluster_name").startswith(prefix))
    cluster_names = matching.select("cluster_id", "cluster_name").distinct()
    return skew_join(timeline, cluster_names, ["cluster_id"]).select(
        "cluster_name",
        "cluster_id",
        "instance_id",
        "driver",
        "start_time",
        *(f"cpu_{mode}_percent" for mode in CPU_MODES),
        "mem_used_percent",
        "mem_swap_percent",
        "network_sent_bytes",
        "network_received_bytes",
        "disk_free_bytes",
    )


def idle_cluster_cost(cost: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return cost, CPU load and idle cost (prorated by idle samples) per cluster and day."""
    samples = with_columns(
        timeline,
        usage_date=utc.date_of("start_time"),
        load="cpu_user_percent + cpu_system_percent",
    )
    daily_load = aggregate(
        samples.where("load IS NOT NULL"),
        CLUSTER_DAY_KEY,
        sample_count="count(*)",
        idle_samples=f"count_if(cpu_user_percent < {IDLE_THRESHOLD_PERCENT})",
        avg_load_percent="avg(load)",
    )
    daily_cost = aggregate(cost, CLUSTER_DAY_KEY, est_total_cost="sum(est_total_cost)")
    idle_cost = "est_total_cost * (idle_samples / sample_count)"
    return with_columns(
        daily_load.join(daily_cost, list(CLUSTER_DAY_KEY)), idle_cost=idle_cost
    )


def _compute_concurrency_deltas(attempts: DataFrame) -> DataFrame:
    """Return the net change in running attempts per cluster, day and millisecond of the day."""
    valid_attempts = attempts.where(
        "cluster_id IS NOT NULL AND start_time > 0 AND execution_duration > 0"
    )
    start_ms = f"start_time % {utc.MS_PER_DAY}"
    deltas = split_at_midnight(valid_attempts).selectExpr(
        *CLUSTER_DAY_KEY,
        f"stack(2, {start_ms}, 1, {start_ms} + execution_duration, -1) AS (instant, change)",
    )
    return aggregate(deltas, [*CLUSTER_DAY_KEY, "instant"], change="sum(change)")


def cluster_task_concurrency(attempts: DataFrame) -> DataFrame:
    """Compute task time, busy time and peak concurrent attempts per cluster and day.

    Runs a sweep line over start and end events in time slices. Each slice's running count starts
    at 0 and is then offset by the attempts already running when it begins. Concurrency is never
    negative, so a cluster can be idle only at a slice's minimum. Busy time is the sum of the
    timestamps at which the cluster becomes idle, minus those at which it becomes busy.
    """
    slice_partition = "PARTITION BY cluster_id, usage_date, slice"
    deltas = with_columns(
        _compute_concurrency_deltas(attempts), slice=f"instant div {SLICE_MS}"
    )
    running_counts = with_columns(
        deltas,
        level=f"sum(change) OVER ({slice_partition} ORDER BY instant ROWS UNBOUNDED PRECEDING)",
    )
    slices = aggregate(
        with_columns(
            running_counts, lowest=f"least(min(level) OVER ({slice_partition}), 0)"
        ),
        [*CLUSTER_DAY_KEY, "slice", "lowest"],
        highest="max(level)",
        net_change="sum(change)",
        task_ms="-sum(change * instant)",
        busy_ms="sum(instant * (int(level = lowest) - int(level - change = lowest)))",
    )
    day_window = "PARTITION BY cluster_id, usage_date ORDER BY slice"
    initial_concurrency = f"sum(net_change) OVER ({day_window}) - net_change"
    return aggregate(
        with_columns(slices, carried_in=initial_concurrency),
        CLUSTER_DAY_KEY,
        task_ms="sum(task_ms)",
        busy_ms="sum(busy_ms) FILTER (WHERE carried_in + lowest = 0)",
        peak_tasks="max(carried_in + highest)",
    )
