"""Price metered usage with list prices, monthly discounts and infrastructure markups.

Amounts stay exact decimals. With prices, quantities and rates at scale 4, no product is rounded.
"""

import re
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import utc
from costloom.operators.frames import aggregate, with_columns

RATE_TYPE = "decimal(5,4)"


def _parse_rate_point(month: str, rate: str) -> tuple[date, Decimal]:
    if not re.fullmatch(r"-?\d(\.\d{1,4}0*)?", str(rate)):
        raise ValueError(f"the rate {rate!r} of {month} is not a number like 0.2350")
    return datetime.strptime(month, "%m-%Y").date(), Decimal(str(rate))


def densify_monthly_rates(
    spark: SparkSession, schedule: Mapping[str, str], rate_column: str
) -> DataFrame:
    """Forward-fill a rate schedule to one row per `month_date`, from its first to last month."""
    rates = dict(
        sorted(_parse_rate_point(month, rate) for month, rate in schedule.items())
    )
    if not rates or len(rates) < len(schedule):
        raise ValueError(
            "a rate schedule needs at least one point, and each month at most once"
        )
    starts = list(rates)
    ends = [start - timedelta(days=1) for start in starts[1:]] + starts[-1:]
    values_sql = ", ".join(
        f"(DATE '{start}', DATE '{end}', {rates[start]})"
        for start, end in zip(starts, ends)
    )
    return spark.sql(
        f"""SELECT explode(sequence(first_month, last_day, INTERVAL 1 MONTH)) AS month_date,
                   CAST(rate AS {RATE_TYPE}) AS {rate_column}
            FROM VALUES {values_sql} AS spans(first_month, last_day, rate)"""
    )


def _with_rate(usage: DataFrame, monthly_rates: DataFrame, rate_expr: str) -> DataFrame:
    """Join usage to its monthly rate. With one row per month, the rates are safe to broadcast."""
    return usage.join(
        F.broadcast(monthly_rates.selectExpr("month_date", rate_expr)), "month_date"
    )


def usage_cost(
    usage: DataFrame, prices: DataFrame, discounts: DataFrame, markups: DataFrame
) -> DataFrame:
    """Price usage with each list price that covers its interval and the rates of its start month.

    Records that lack a price or rate, or span a price change, are dropped, and overlapping prices
    produce duplicates; `unpriced_usage_audit` reports both. The markup applies to the discounted
    cost. `usage` may be a streaming DataFrame.
    """
    price_periods = prices.selectExpr(
        "cloud",
        "sku_name",
        "price_start_time",
        "price_end_time",
        "pricing.default AS est_dbu_price",
    )
    priced = (
        with_columns(
            usage,
            month_date=utc.month_of("usage_start_time"),
            cluster_id="usage_metadata.cluster_id",
        )
        .join(price_periods, ["cloud", "sku_name"])
        .where(
            "usage_start_time >= price_start_time"
            " AND (price_end_time IS NULL OR usage_end_time <= price_end_time)"
        )
    )
    with_rates = _with_rate(
        _with_rate(priced, discounts, "discount"), markups, "amount AS markup"
    )
    return with_rates.selectExpr(
        "* EXCEPT (price_end_time, discount, markup)",
        "est_dbu_price * usage_quantity AS list_dbu_cost",
        "list_dbu_cost * (1 - discount) AS est_dbu_cost",
        "est_dbu_cost * markup AS est_infra_cost",
        "est_dbu_cost * (1 + markup) AS est_total_cost",
    )


def unpriced_usage_audit(
    usage: DataFrame, prices: DataFrame, discounts: DataFrame, markups: DataFrame
) -> DataFrame:
    """Return record count and quantity per month, cloud, SKU and `usage_cost` pricing status."""
    # Pre-aggregate to shrink the price join: intervals are aligned, so many records share each one.
    interval_keys = ["cloud", "sku_name", "usage_start_time", "usage_end_time"]
    intervals = aggregate(
        usage, interval_keys, records="count(*)", quantity="sum(usage_quantity)"
    )
    price_periods = prices.withColumnsRenamed(
        {"cloud": "price_cloud", "sku_name": "price_sku"}
    )
    join_condition = "cloud = price_cloud AND sku_name = price_sku AND price_start_time <= usage_start_time"
    is_open_ended = "(price_start_time IS NOT NULL AND price_end_time IS NULL)"
    match_counts = aggregate(
        intervals.join(price_periods, F.expr(join_condition), "left"),
        [*interval_keys, "records", "quantity"],
        containing=f"count_if({is_open_ended} OR usage_end_time <= price_end_time)",
        in_force=f"count_if({is_open_ended} OR usage_start_time < price_end_time)",
    )
    months_with_rates = discounts.join(markups, "month_date", "left_semi").selectExpr(
        "month_date AS usage_month", "true AS has_rate"
    )
    with_month = with_columns(
        match_counts, usage_month=utc.month_of("usage_start_time")
    )
    classified = with_columns(
        with_month.join(F.broadcast(months_with_rates), "usage_month", "left"),
        status="""CASE WHEN has_rate IS NULL THEN 'no_rate'
                       WHEN containing = 1 THEN 'priced'
                       WHEN containing > 1 THEN 'several_prices'
                       WHEN in_force > 0 THEN 'spans_change'
                       ELSE 'no_price' END""",
    )
    return aggregate(
        classified,
        ["usage_month", "cloud", "sku_name", "status"],
        record_count="sum(records)",
        usage_quantity="sum(quantity)",
    )


def markup_true_up(cost: DataFrame, new_markups: DataFrame) -> DataFrame:
    """Compare infrastructure cost under the original and new markups, per workspace and month.

    Months missing from `new_markups` are kept, with a null new cost.
    """
    monthly_cost = aggregate(
        cost,
        ["workspace_id", "month_date"],
        dbu_cost="CAST(sum(est_dbu_cost) AS DECIMAL(30, 12))",
        old_infra_cost="CAST(sum(est_infra_cost) AS DECIMAL(36, 16))",
    )
    return monthly_cost.join(F.broadcast(new_markups), "month_date", "left").selectExpr(
        "workspace_id",
        "month_date AS usage_month",
        "old_infra_cost",
        "dbu_cost * amount AS new_infra_cost",
        "new_infra_cost - old_infra_cost AS adjustment",
    )
