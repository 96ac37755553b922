"""Shared configuration for reports and jobs: rate schedules, periods and dashboard filters."""

from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default rate schedules, keyed by effective month (MM-YYYY). A rate applies until the next entry.
DBU_DISCOUNTS = {"01-2020": "0.235", "01-2030": "0.235"}
INFRA_MARKUPS = {
    "01-2020": "0.65",
    "02-2024": "0.55",
    "03-2024": "0.55",
    "01-2030": "0.55",
}

# Usage tag that identifies the business unit.
OWNER_TAG = "x_Owner"

# Sentinel value that disables a dashboard filter.
ALL = "all"


@dataclass(frozen=True)
class Rates:
    """The negotiated discount on list prices, and the infrastructure markup on discounted cost.

    Usage before a schedule's first month or after its last is not priced, so each schedule should
    end with a far-future entry.
    """

    discounts: Mapping[str, str] = field(default_factory=DBU_DISCOUNTS.copy)
    markups: Mapping[str, str] = field(default_factory=INFRA_MARKUPS.copy)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return [
            date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)
        ]


def filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Filter `usage_date` to the period, if given, pruning month partitions on archive tables."""
    if period is None:
        return df
    first = f"DATE '{period.first}'"
    last = f"DATE '{period.last}'"
    if "event_month" in df.columns:
        df = df.where(
            f"event_month >= trunc({first}, 'month') AND event_month <= {last}"
        )
    return df.where(f"usage_date >= {first} AND usage_date <= {last}")


@dataclass(frozen=True)
class Scope:
    """Cost dashboard filters. The value "all" disables a filter.

    `workspaces` is a ';'-separated list of names and `cluster_prefix` is a cluster name prefix;
    both are case-insensitive. `month` is any date in the calendar month to select.
    """

    workspaces: str = ALL
    cluster_prefix: str = ALL
    month: date | str = ALL

    @property
    def period(self) -> Period | None:
        """The date range of `month`. Limiting a model to it avoids scanning the full history."""
        if self.month == ALL:
            return None
        day = (
            date.fromisoformat(self.month)
            if isinstance(self.month, str)
            else self.month
        )
        return Period(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def narrow(self, costs_df: DataFrame) -> DataFrame:
        if self.workspaces != ALL:
            workspace_names = F.split(F.lower(F.lit(self.workspaces)), ";")
            costs_df = costs_df.where(
                F.array_contains(workspace_names, F.lower("workspace_name"))
            )
        if self.cluster_prefix != ALL:
            prefix = F.lower(F.lit(self.cluster_prefix))
            costs_df = costs_df.where(F.lower("cluster_name").startswith(prefix))
        if self.month != ALL:
            day = F.lit(self.month).cast("date")
            costs_df = costs_df.where(
                F.col("usage_date").between(F.trunc(day, "month"), F.last_day(day))
            )
        return costs_df


DEFAULT_SCOPE = Scope()
DEFAULT_RATES = Rates()
