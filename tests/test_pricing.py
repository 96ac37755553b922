import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from costloom import Period, Rates, Scope
from costloom.operators import pricing, spend
from tests.rows import (
    SmallModel,
    at,
    collect_sorted,
    sort_rows,
    price,
    make_usage,
    values,
    make_cluster_version,
)


def test_rates_are_forward_filled_regardless_of_input_order(spark):
    schedule_df = pricing.densify_monthly_rates(
        spark, {"02-2024": "0.2", "11-2023": "0.1"}, "discount"
    )
    assert [
        (f"{month:%Y-%m-%d}", float(rate))
        for month, rate in collect_sorted(schedule_df)
    ] == [
        ("2023-11-01", 0.1),
        ("2023-12-01", 0.1),
        ("2024-01-01", 0.1),
        ("2024-02-01", 0.2),
    ]


@pytest.mark.parametrize(
    "points",
    [
        {},
        {"2024-01": "0.1"},
        {"01-2024": "0.12345"},
        {"01-2024": "much"},
        {"1-2024": "0", "01-2024": "1"},
    ],
)
def test_rejects_invalid_rate_schedule(spark, points):
    with pytest.raises(ValueError):
        pricing.densify_monthly_rates(spark, points, "discount")


def test_markup_applies_to_discounted_cost(spark):
    rates = Rates({"03-2024": "0.2"}, {"03-2024": "0.5"})
    model = SmallModel(
        spark, rates, billing_usage=[make_usage("100")], list_prices=[price("0.5")]
    )
    cost_columns = "list_dbu_cost", "est_dbu_cost", "est_infra_cost", "est_total_cost"
    assert values(model.usage_cost, *cost_columns) == [(50, 40, 20, 60)]


def test_costs_preserve_decimal_precision(spark):
    rates = Rates({"03-2024": "0.0001"}, {"03-2024": "0.0001"})
    model = SmallModel(
        spark,
        rates,
        billing_usage=[make_usage("0.0001")],
        list_prices=[price("0.0001")],
    )
    assert values(model.cost_by_workspace, "est_tot_infra_cost") == [
        (Decimal("9.999e-13"),)
    ]


def test_usage_joins_to_price_periods_and_audit_reports_dropped_or_duplicated_rows(
    spark,
):
    price_change_time = "2024-03-01 10:30"
    model = SmallModel(
        spark,
        list_prices=[
            price("1", end=price_change_time),
            price("2", start=price_change_time),
            price("3", sku_name="TWICE"),
            price("4", "2021-01-01", sku_name="TWICE"),
        ],
        billing_usage=[
            make_usage("1", "2024-03-01 09:30"),
            make_usage("2", "2024-03-01 10:00"),
            make_usage("4", price_change_time),
            make_usage("8", sku_name="TWICE"),
            make_usage("16", sku_name="sku"),
            make_usage(None, "2023-12-31 23:00"),
        ],
    )
    assert collect_sorted(model.priced_usage, "usage_quantity", "est_dbu_price") == [
        (1, 1),
        (4, 2),
        (8, 3),
        (8, 4),
    ]
    audit_df = pricing.unpriced_usage_audit(
        model.table("billing_usage"),
        model.table("list_prices"),
        model.discount_schedule,
        model.markup_schedule,
    )
    assert collect_sorted(audit_df, "status", "record_count", "usage_quantity") == [
        ("no_price", 1, 16),
        ("no_rate", 1, None),
        ("priced", 2, 5),
        ("several_prices", 1, 8),
        ("spans_change", 1, 2),
    ]


def test_unchanged_markup_produces_zero_adjustment(spark):
    model = SmallModel(
        spark,
        Rates(),
        billing_usage=[make_usage("12.3457"), make_usage("-0.0001", workspace_id=None)],
    )
    assert values(
        pricing.markup_true_up(model.priced_usage, model.markup_schedule), "adjustment"
    ) == [(0,), (0,)]


def test_business_unit_tag_key_is_configurable(spark):
    tag_maps = [{"team's": "a"}, {"team's": ""}, {"Team's": "a"}, None]
    model = SmallModel(
        spark, billing_usage=[make_usage("1", custom_tags=tags) for tags in tag_maps]
    )
    shares_df = spend.tag_daily_share(model.priced_usage, "team's")
    assert collect_sorted(shares_df, "business_unit", "period_pct_cost") == [
        (None, 0.5),
        ("", 0.25),
        ("a", 0.25),
    ]


@pytest.fixture(scope="module")
def three_workspaces(spark):
    return SmallModel(
        spark,
        workspaces=[("1", "Main"), ("2", "Lab"), ("3", "Idle")],
        cluster_history=[
            make_cluster_version("c", "Shared"),
            make_cluster_version("d", "solo"),
        ],
        billing_usage=[
            make_usage("1", "2024-02-29 23:00"),
            make_usage("2", "2024-03-31 23:00", cluster="d"),
            make_usage("3", "2024-03-01 00:00", workspace_id="2"),
            make_usage(None, workspace_id="3"),
        ],
    )


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(), [("Shared", 4), ("solo", 2)]),
        (Scope(workspaces="MAIN;other"), [("solo", 2), ("Shared", 1)]),
        (Scope(cluster_prefix="sH"), [("Shared", 4)]),
        (Scope(month=date(2024, 3, 15)), [("Shared", 3), ("solo", 2)]),
        (Scope(workspaces="All"), []),
    ],
)
def test_scope_filters(three_workspaces, scope, expected):
    assert (
        values(spend.cluster_cost_total(three_workspaces.cost_by_cluster, scope))
        == expected
    )


def test_tied_workspaces_share_a_rank_and_nulls_rank_last(three_workspaces):
    monthly_df = spend.workspace_monthly_cost(
        three_workspaces.cost_by_workspace, Scope(cluster_prefix="none")
    )
    assert collect_sorted(monthly_df, "workspace_name", "usage_month", "cost_rank") == [
        ("Idle", "Mar 2024", 3),
        ("Lab", "Mar 2024", 1),
        ("Main", "Feb 2024", 1),
        ("Main", "Mar 2024", 1),
    ]


def test_burn_down_period_bounds_are_inclusive(three_workspaces):
    period = Period(date(2024, 2, 29), date(2024, 3, 1))
    burn_down_df = spend.commit_burn_down(
        three_workspaces.priced_usage, three_workspaces.workspaces, period
    )
    assert collect_sorted(
        burn_down_df, "est_dbu_cost", "est_dbu_cost_running_total"
    ) == [(1, 1), (3, 4)]


def test_usage_joins_to_cluster_version_as_of_start_time(spark):
    rng = random.Random(2)

    def random_timestamps(count):
        start = at("2024-03-01").replace(tzinfo=None)
        return [
            str(start + timedelta(hours=rng.randrange(24 * 20))) for _ in range(count)
        ]

    history = [
        make_cluster_version(
            rng.choice("aab"), rng.choice(["x", "y", None]), change_time
        )
        for change_time in random_timestamps(60)
    ]
    history += [{**row, "cluster_name": rng.choice(["z", None])} for row in history[:9]]
    records = [
        make_usage("1", start, cluster=rng.choice("abc"))
        for start in random_timestamps(900)
    ]

    def get_effective_version(record):
        cluster = record["usage_metadata"]["cluster_id"]
        candidate_versions = [
            (cluster, row["change_time"], row["cluster_name"])
            for row in history
            if row["cluster_id"] == cluster
            and row["change_time"] <= record["usage_start_time"]
        ]
        return (
            sort_rows(candidate_versions)[-1]
            if candidate_versions
            else (cluster, None, None)
        )

    model = SmallModel(spark, billing_usage=records, cluster_history=history)
    result_df = spend.cost_by_cluster_version(
        model.priced_usage, model.table("cluster_history")
    )
    expected = [
        (*key, count)
        for key, count in Counter(map(get_effective_version, records)).items()
    ]
    assert collect_sorted(
        result_df, "cluster_id", "change_time", "cluster_name", "record_count"
    ) == sort_rows(expected)
