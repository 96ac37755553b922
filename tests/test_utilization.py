import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from costloom.operators import utilization
from tests.rows import (
    SmallModel,
    at,
    make_attempt,
    collect_sorted,
    epoch_millis,
    sort_rows,
    sample,
    table,
    values,
    make_cluster_version,
)

NODE_TYPES = [("small", 2, 1_000), ("large", 8, 3_000)]


def test_fleet_per_minute_weights_memory_by_capacity_and_counts_each_sample_once(spark):
    model = SmallModel(
        spark,
        node_types=NODE_TYPES,
        node_timeline=[
            sample(mem_used_percent=50, network_sent_bytes=100),
            sample(
                instance="j",
                workspace_id="2",
                node_type="large",
                mem_used_percent=100,
                network_sent_bytes=100,
            ),
            sample(
                instance="k",
                node_type="unlisted",
                mem_used_percent=1,
                network_sent_bytes=1,
            ),
        ],
    )
    matrix_df = model.usage_minute_matrix()
    assert collect_sorted(matrix_df, "memory_mb_used", "network_sent_bytes") == [
        (500, 100),
        (3_000, 100),
    ]
    fleet_df = utilization.fleet_per_minute(model.samples(), model.table("node_types"))
    assert values(fleet_df) == [(date(2024, 3, 1), 12, 0, 2, None, 87.5, 200, None)]


def test_usage_minute_matrix_can_keep_gaps_or_filter_by_day(spark):
    samples = [
        sample("2024-03-01 23:59:30"),
        sample("2024-03-02 00:00"),
        sample("2024-03-02 00:02"),
    ]
    model = SmallModel(spark, node_types=NODE_TYPES, node_timeline=samples)
    with_gaps = collect_sorted(
        model.usage_minute_matrix(keep_gaps=True), "time_metric_minute", "instance_id"
    )
    assert [(f"{minute:%H:%M}", instance) for minute, instance in with_gaps] == [
        ("23:58", None),
        ("23:59", "i"),
        ("00:00", "i"),
        ("00:01", None),
        ("00:02", "i"),
    ]
    single_day_df = model.usage_minute_matrix(day=date(2024, 3, 1))
    assert values(single_day_df, "time_metric_minute") == [(at("2024-03-01 23:59"),)]


def test_coverage_includes_minute_before_midnight_and_days_without_samples(spark):
    start_times = [
        "2024-03-01 00:00",
        "2024-03-01 00:00:30",
        "2024-03-01 20:00",
        "2024-03-03 00:09",
    ]
    coverage_df = utilization.minute_spine_coverage(
        table(spark, "node_timeline", list(map(sample, start_times)))
    )
    assert [row[2:] for row in collect_sorted(coverage_df)] == [
        (1, 0, 1),
        (1_440, 2, 1_199),
        (1_440, 0, 1_440),
        (10, 1, 9),
    ]


def test_peak_usage_keeps_ties(spark):
    samples = [sample(instance=name, driver=None) for name in "abca"]
    samples += [sample(instance=name, node_type=None, driver=False) for name in "def"]
    samples.append(sample(instance="g", driver=True))
    peaks_df = utilization.peak_usage(table(spark, "node_timeline", samples))
    assert collect_sorted(
        peaks_df, "machine_type", "worker_driver", "num_instances"
    ) == [
        (None, "worker", 3),
        ("small", "worker", 3),
    ]


def test_samples_appear_once_per_matching_cluster_name(spark):
    names = ["50%_a", "50%_a", "50%_b", "50x_c", None]
    history_df = table(
        spark, "cluster_history", [make_cluster_version("c", name) for name in names]
    )
    events_df = utilization.cluster_node_events(
        history_df, table(spark, "node_timeline", [sample()] * 2), "50%"
    )
    assert Counter(values(events_df, "cluster_name")) == {("50%_a",): 2, ("50%_b",): 2}


def test_task_concurrency_matches_brute_force_count(spark):
    rng, tick_ms = random.Random(4), 600_000
    intervals = [
        (rng.choice("aab"), rng.randrange(600), rng.randrange(9)) for _ in range(250)
    ]
    intervals += [("c", 100, 400), ("c", 500, 76), ("d", 0, 6), ("d", 6, 6)]
    tasks_per_tick = Counter(
        (cluster, start + offset)
        for cluster, start, ticks in intervals
        for offset in range(ticks)
    )
    counts_by_day = defaultdict(list)
    for (cluster, tick), task_count in tasks_per_tick.items():
        counts_by_day[cluster, date(2024, 3, 1) + timedelta(days=tick // 144)].append(
            task_count
        )

    attempts = [
        make_attempt(
            run_id,
            ticks * tick_ms,
            cluster_id=cluster,
            start_time=epoch_millis("2024-03-01") + start * tick_ms,
        )
        for run_id, (cluster, start, ticks) in enumerate(intervals)
    ]
    attempts += [
        make_attempt(-1, 5, start_time=0),
        make_attempt(-2, None),
        make_attempt(-3, 5, cluster_id=None),
    ]
    result_df = utilization.cluster_task_concurrency(
        SmallModel(spark, job_runs_tasks=attempts).attempts()
    )
    expected = [
        (*key, sum(counts) * tick_ms, len(counts) * tick_ms, max(counts))
        for key, counts in counts_by_day.items()
    ]
    assert collect_sorted(result_df) == sort_rows(expected)
