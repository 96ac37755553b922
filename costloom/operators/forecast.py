"""A linear forecast of each workspace's daily spend."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame

from costloom.config import Period, filter_by_period
from costloom.operators.frames import aggregate, with_columns

# Monday is 0 in both Python's and Spark's weekday().
SATURDAY = 5
COEFFICIENTS = ("base_cost", "daily_trend", "weekend_effect")


def _feature_exprs(date_column: str, history: Period) -> list[str]:
    """Return SQL for the model features: intercept, days since history start and weekend flag."""
    return [
        "1",
        f"datediff({date_column}, DATE '{history.first}')",
        f"int(weekday({date_column}) >= {SATURDAY})",
    ]


def _inverse_gram_matrix(history: Period) -> np.ndarray:
    weekdays = [
        (history.first + timedelta(days=day)).weekday() for day in range(history.days)
    ]
    design_matrix = np.array(
        [[1, day, weekday >= SATURDAY] for day, weekday in enumerate(weekdays)]
    )
    return np.linalg.pinv(design_matrix.T @ design_matrix)


def workspace_spend_forecast(
    workspace_cost: DataFrame, history: Period, horizon_days: int = 30
) -> DataFrame:
    """Fit each workspace's daily DBU cost by least squares and forecast `horizon_days` ahead.

    Days with no cost count as 0, so all workspaces share one design matrix that depends only on the
    dates. All models can therefore be fitted with a single aggregation of three sums.
    """
    if horizon_days < 1:
        raise ValueError("the forecast needs a horizon of at least one day")
    cost_expr = "CAST(est_tot_dbu_cost AS DECIMAL(27, 12))"
    moment_exprs = {
        f"moment_{index}": f"double(coalesce(sum({cost_expr} * {feature}), 0))"
        for index, feature in enumerate(_feature_exprs("usage_date", history))
    }
    coefficient_exprs = {
        name: " + ".join(
            f"{weight:.17e}D * {moment}" for weight, moment in zip(row, moment_exprs)
        )
        for name, row in zip(COEFFICIENTS, _inverse_gram_matrix(history))
    }
    observed = filter_by_period(workspace_cost, history)
    models = with_columns(
        aggregate(observed, ["workspace_id"], **moment_exprs), **coefficient_exprs
    )

    last_day = f"DATE '{history.last}'"
    forecast_dates = with_columns(
        models,
        forecast_date=f"explode(sequence({last_day} + 1, {last_day} + {horizon_days}))",
    )
    terms = zip(COEFFICIENTS, _feature_exprs("forecast_date", history))
    forecast = with_columns(
        forecast_dates,
        forecast_cost=" + ".join(f"{name} * {feature}" for name, feature in terms),
    )
    return forecast.selectExpr(
        "workspace_id",
        "forecast_date",
        "daily_trend",
        "forecast_cost",
        "sum(forecast_cost) OVER (PARTITION BY workspace_id ORDER BY forecast_date)"
        " AS forecast_running_total",
    )
