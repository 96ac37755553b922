"""Run duration statistics: variance, quantiles and timelines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.config import Period, filter_by_period
from costloom.functions import utc
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import with_running_sum, skew_join
from costloom.sources.schemas import JOB_KEY

QUARTILES = {"q1_duration": 0.25, "median_duration": 0.5, "q3_duration": 0.75}

# Maximum number of distinct values that one task sorts for an exact quantile.
VALUES_PER_BLOCK = 2**18

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute interpolated quantiles from a histogram of value `ms`, count `runs` and key total `n`.

    The built-in `percentile` holds a group's values in one task's memory. This instead assigns each
    value a rank range using a cumulative count, then picks the two values around each target rank.
    """
    ranked = with_running_sum(
        histogram, keys, "ms", f"floor(ms / {VALUES_PER_BLOCK})", "runs", "through"
    )

    def value_at_rank_expr(rank: str) -> str:
        return f"max(IF({rank} BETWEEN through - runs AND through - 1, ms, NULL))"

    def quantile_expr(level: float) -> str:
        rank = f"{level}D * (n - 1)"
        lower = value_at_rank_expr(f"floor({rank})")
        upper = value_at_rank_expr(f"ceil({rank})")
        return f"{lower} + ({upper} - {lower}) * max({rank} % 1)"

    return aggregate(
        ranked, keys, **{name: quantile_expr(level) for name, level in levels.items()}
    )


def _compute_duration_stats(histogram: DataFrame) -> DataFrame:
    """Compute the sample variance, min, max and mean of durations in seconds per job name.

    The sums are exact integers, so ranking by variance doesn't depend on row order. The squared sum
    is decomposed using the integer part of the mean to stay within 38 digits of decimal precision.
    """
    decimal_ms = "CAST(ms AS DECIMAL(19, 0))"
    sums = aggregate(
        histogram,
        ["job_name"],
        n="nullif(sum(runs), 0)",
        total=f"sum({decimal_ms} * runs)",
        squares=f"sum({decimal_ms} * ms * runs)",
        max_duration="max(ms) / 1000",
        min_duration="min(ms) / 1000",
    )
    sum_squared_deviations = (
        "double(squares - (total div n) * (total + total % n)) - pow(total % n, 2) / n"
    )
    return sums.selectExpr(
        "job_name",
        "n",
        f"try_divide({sum_squared_deviations}, n - 1) / 1E6 AS variance",
        "max_duration",
        "min_duration",
        "double(total) / n / 1000 AS avg_duration",
    )


def duration_variance(
    runs: DataFrame, period: Period, top_n: int = 10, skip: int = 0
) -> DataFrame:
    """Return a page of job names ranked by successful-run duration variance, with exact quartiles."""
    successful = filter_by_period(runs.where("result_state = 'SUCCESS'"), period)
    histogram = aggregate(
        with_columns(successful, ms="execution_duration"),
        ["job_name", "ms"],
        runs="count(ms)",
    )
    order_by = "variance DESC NULLS LAST, job_name NULLS LAST"
    sorted_stats = _compute_duration_stats(histogram).orderBy(
        F.desc_nulls_last("variance"), F.asc_nulls_last("job_name")
    )
    page = with_columns(
        sorted_stats.limit(skip + top_n),
        variance_rank=f"row_number() OVER (ORDER BY {order_by})",
    ).where(f"variance_rank > {skip}")
    summary_columns = [
        "job_name",
        "variance_rank",
        "variance",
        "max_duration",
        "min_duration",
        "avg_duration",
    ]
    quartiles = _exact_quantiles(
        skew_join(histogram, page, ["job_name"], nulls_match=True),
        summary_columns,
        QUARTILES,
    )
    in_seconds = with_columns(
        quartiles, **{name: f"{name} / 1000" for name in QUARTILES}
    )
    return in_seconds.orderBy("variance_rank").limit(top_n)


def approx_duration_quartiles(runs: DataFrame) -> DataFrame:
    """Estimate duration quartiles and p95 in seconds per job name, using mergeable sketches."""
    levels = {**QUARTILES, "p95_duration": 0.95}
    levels_expr = f"array({', '.join(map(str, levels.values()))})"
    estimates = aggregate(
        runs.where("result_state = 'SUCCESS' AND execution_duration IS NOT NULL"),
        ["job_name"],
        run_count="count(*)",
        ms=f"percentile_approx(execution_duration, {levels_expr}, {QUANTILE_ACCURACY})",
    )
    seconds_exprs = (
        f"ms[{index}] / 1000 AS {name}" for index, name in enumerate(levels)
    )
    return estimates.selectExpr("job_name", "run_count", *seconds_exprs)


def busiest_jobs_timeline(
    runs: DataFrame, period: Period, top_n: int = 50
) -> DataFrame:
    """Return mean duration in seconds by start minute and result for the period's most-run jobs."""
    period_runs = filter_by_period(runs, period)
    top_jobs = (
        aggregate(period_runs, JOB_KEY, num_runs="count(*)")
        .orderBy(F.desc("num_runs"), "job_id", "workspace_id")
        .limit(top_n)
    )
    return aggregate(
        with_columns(
            period_runs.join(top_jobs, list(JOB_KEY)),
            usage_minute=utc.truncate_to_minute("usage_ts"),
        ),
        [
            *JOB_KEY,
            "usage_minute",
            "result_state",
            "job_name",
            "usage_date",
            "num_runs",
        ],
        duration_secs="avg(execution_duration) / 1000",
    )
