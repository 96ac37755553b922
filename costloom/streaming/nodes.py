"""Streaming jobs that compute hourly load and uptime sessions per cluster from node samples.

Samples can arrive arbitrarily late, so no watermark could safely evict state from a state store.
These jobs keep their state in tables instead, and each batch recomputes only the rows it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costloom.functions import utc
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join
from costloom.session import cached
from costloom.sources.table import KeyedTable, Outputs
from costloom.streaming.source import LandingZone

HOURLY_LOAD_TABLE = "cluster_hourly_load"
CLUSTER_HOUR_KEY = ("cluster_id", "hour_start")

SESSIONS_TABLE = "cluster_sessions"
SESSION_COLUMNS = {
    "cluster_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "sample_count": "bigint",
    "driver_samples": "bigint",
}
SESSION_STATE_COLUMNS = {**SESSION_COLUMNS, "last_start": "timestamp"}

# Samples that start at most ten minutes apart belong to the same session.
SESSION_GAP_MICROS = 600_000_000


def hourly_load_table(outputs: Outputs) -> KeyedTable:
    return KeyedTable(outputs.table(HOURLY_LOAD_TABLE), CLUSTER_HOUR_KEY)


def _store_and_reload_samples(incoming_df: DataFrame, path: str) -> DataFrame:
    """Append samples partitioned by day, then read all stored samples in their days and hour range.

    Only the affected day partitions are scanned. Samples are deduplicated downstream, so a plain
    append is safe even if it fails partway and is retried.
    """
    days, min_hour, max_hour = incoming_df.selectExpr(
        "collect_set(day_number)", "min(hour_number)", "max(hour_number)"
    ).first()
    if not days:
        return incoming_df
    rebalanced_df = incoming_df.hint("rebalance", "day_number")
    rebalanced_df.write.parquet(path, mode="append", partitionBy="day_number")
    reader = incoming_df.sparkSession.read.schema(incoming_df.schema).option(
        "basePath", path
    )
    stored_df = reader.parquet(*(f"{path}/day_number={day}" for day in days))
    return stored_df.where(stored_df.hour_number.between(min_hour, max_hour))


def update_hourly_load(batch_df: DataFrame, outputs: Outputs) -> None:
    """Recompute the cluster-hours a batch affects from their deduplicated stored and new samples.

    This is idempotent: replaying a batch only appends duplicate samples.
    """
    hour_expr = utc.hour_number("start_time")
    incoming_df = with_columns(
        batch_df, hour_number=hour_expr, day_number=f"floor({hour_expr} / 24)"
    )
    stored_df = _store_and_reload_samples(
        incoming_df, f"{outputs.path}/{HOURLY_LOAD_TABLE}_samples"
    )
    # Hashing keeps the join keys small and materializing the cache gives Spark their size, so it
    # can usually broadcast them. A hash collision only recomputes an extra cluster-hour.
    key_expr = "xxhash64(cluster_id, hour_number)"
    with cached(
        incoming_df.selectExpr(f"{key_expr} AS key").distinct()
    ) as affected_keys_df:
        affected_keys_df.count()
        keyed_df = with_columns(
            stored_df, key=key_expr, hour_start=utc.truncate_to_hour("start_time")
        )
        hourly_load_df = aggregate(
            skew_join(keyed_df, affected_keys_df, ["key"])
            .drop("key", "hour_number", "day_number")
            .distinct(),
            CLUSTER_HOUR_KEY,
            sample_count="count(*)",
            avg_cpu_user_percent="avg(cpu_user_percent)",
            max_mem_used_percent="max(mem_used_percent)",
            network_sent_bytes="sum(network_sent_bytes)",
        )
        hourly_load_table(outputs).upsert(hourly_load_df)


def cluster_hourly_load(landing: LandingZone, outputs: Outputs) -> StreamingQuery:
    """Start the stream that maintains hourly load per cluster. Exact duplicate rows count once."""
    writer = landing.read("node_timeline").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: update_hourly_load(batch_df, outputs)
    )
    return landing.start(writer, outputs, HOURLY_LOAD_TABLE)


def _session_table(outputs: Outputs) -> KeyedTable:
    return KeyedTable(outputs.table(SESSIONS_TABLE), ["cluster_id", "session_start"])


def read_sessions(outputs: Outputs) -> DataFrame:
    """Read current sessions, skipping zero-sample tombstones left by merges into earlier ones."""
    return _session_table(outputs).read(SESSION_COLUMNS).where("sample_count > 0")


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each cluster's intervals into sessions and return the rows changed by new intervals."""
    cluster_window = "PARTITION BY cluster_id ORDER BY session_start, is_new"
    prev_max_start = f"max(last_start) OVER ({cluster_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    within_gap = f"unix_micros(session_start) - unix_micros({prev_max_start}) <= {SESSION_GAP_MICROS}"
    sessionized_df = with_columns(
        with_columns(intervals_df, opening=f"IF({within_gap}, NULL, session_start)"),
        merged_start=f"max(opening) OVER ({cluster_window} ROWS UNBOUNDED PRECEDING)",
    )
    over_session = "OVER (PARTITION BY cluster_id, merged_start)"
    totals_df = with_columns(
        sessionized_df,
        changed=f"bool_or(is_new) {over_session}",
        last_start=f"max(last_start) {over_session}",
        session_end=f"max(session_end) {over_session}",
        sample_count=f"IF(opening IS NULL, 0, sum(sample_count) {over_session})",
        driver_samples=f"sum(driver_samples) {over_session}",
    )
    return totals_df.where("changed AND (opening IS NOT NULL OR NOT is_new)")


def update_sessions(batch_df: DataFrame, batch_id: int, outputs: Outputs) -> None:
    """Merge a batch into its clusters' sessions. Late samples may extend or merge stored sessions.

    Samples in the same ten-minute tumbling window always share a session, so they are aggregated
    first. This leaves at most 144 rows to sort per cluster and day, regardless of cluster size.
    Only stored sessions that overlap the batch's time range, padded by the session gap, are read.
    """
    table = _session_table(outputs)
    if table.has_applied(batch_id):
        return
    intervals_df = aggregate(
        with_columns(
            batch_df, slot=f"floor(unix_micros(start_time) / {SESSION_GAP_MICROS})"
        ),
        ["cluster_id", "slot"],
        session_start="min(start_time)",
        last_start="max(start_time)",
        session_end="max(end_time)",
        sample_count="count(*)",
        driver_samples="count_if(driver)",
        is_new="true",
    )
    with cached(intervals_df):
        start_micros, end_micros = intervals_df.selectExpr(
            f"coalesce(unix_micros(min(session_start)), 0) - {SESSION_GAP_MICROS}",
            f"coalesce(unix_micros(max(last_start)), 0) + {SESSION_GAP_MICROS}",
        ).first()
        stored_df = table.read(
            SESSION_STATE_COLUMNS,
            matching=intervals_df.select("cluster_id"),
            where=f"last_start >= timestamp_micros({start_micros})"
            f" AND session_start <= timestamp_micros({end_micros})",
        )
        changes_df = _merge_intervals(
            union_all(
                [
                    intervals_df,
                    with_columns(stored_df.where("sample_count > 0"), is_new="false"),
                ]
            )
        )
        table.upsert(changes_df.select(*SESSION_STATE_COLUMNS), batch_id)


def cluster_sessions(landing: LandingZone, outputs: Outputs) -> StreamingQuery:
    """Start the stream that maintains uptime sessions per cluster."""
    writer = landing.read("node_timeline").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: update_sessions(batch_df, batch_id, outputs)
    )
    return landing.start(writer, outputs, SESSIONS_TABLE)
