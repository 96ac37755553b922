"""Daily spend monitoring: anomaly detection and usage restatements."""

from pyspark.sql import DataFrame

from costloom.operators.frames import aggregate, with_columns

# A day is an outlier if it exceeds the upper quartile by this many interquartile ranges.
OUTLIER_IQR_MULTIPLIER = 3

# A record is on time if it arrives at most this many days after its usage date.
ON_TIME_DAYS = 1


def spend_anomalies(workspace_cost: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Return days when a workspace's spend exceeds both its trailing maximum and IQR threshold.

    Quartiles keep one earlier spike from masking the next. A day without usage counts as 0, and a
    workspace is evaluated only once it has `trailing_days` of history.
    """
    daily_cost = aggregate(
        workspace_cost,
        ["workspace_id", "workspace_name", "usage_date"],
        billed_cents="bigint(round(coalesce(sum(est_total_cost), 0), 2) * 100)",
    )
    date_window = "PARTITION BY workspace_id ORDER BY usage_date"
    date_ranges = with_columns(
        daily_cost,
        since=f"coalesce(lag(usage_date) OVER ({date_window}) + 1, usage_date)",
    )
    gap_filled = with_columns(
        date_ranges, day="explode(sequence(since, usage_date))"
    ).selectExpr(
        "workspace_id",
        "workspace_name",
        "IF(day = usage_date, billed_cents, 0) AS cents",
        "day AS usage_date",
    )
    trailing_window = (
        f"OVER ({date_window} ROWS BETWEEN {trailing_days:d} PRECEDING AND 1 PRECEDING)"
    )
    trailing_stats = with_columns(
        gap_filled,
        history=f"count(*) {trailing_window}",
        highest=f"max(cents) {trailing_window}",
        quartiles=f"percentile(cents, array(0.25, 0.5, 0.75)) {trailing_window}",
    )
    threshold = f"greatest(highest, quartiles[2] + {OUTLIER_IQR_MULTIPLIER} * (quartiles[2] - quartiles[0]))"
    return trailing_stats.where(
        f"history = {trailing_days:d} AND cents > {threshold}"
    ).selectExpr(
        "workspace_id",
        "usage_date",
        "workspace_name",
        "cents / 100 AS est_total_cost",
        "quartiles[1] / 100 AS median_cost",
        f"{threshold} / 100 AS expected_at_most",
    )


def usage_restatements(cost: DataFrame) -> DataFrame:
    """Split daily cost into on-time, late and correction amounts, with the maximum ingestion lag.

    Use this to decide how long to wait before charging back a period.
    """
    lag_days = "datediff(ingestion_date, usage_date)"

    def sum_cost_where(condition: str) -> str:
        return f"coalesce(sum(est_total_cost) FILTER (WHERE {condition}), 0)"

    return aggregate(
        cost,
        ["usage_date"],
        on_time_cost=sum_cost_where(
            f"record_type = 'ORIGINAL' AND {lag_days} <= {ON_TIME_DAYS}"
        ),
        late_cost=sum_cost_where(
            f"record_type = 'ORIGINAL' AND {lag_days} > {ON_TIME_DAYS}"
        ),
        corrections=sum_cost_where("record_type != 'ORIGINAL'"),
        final_cost="coalesce(sum(est_total_cost), 0)",
        days_to_settle=f"max({lag_days})",
    )
