"""The reporting layer: composes the operators over one set of tables."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costloom.config import DEFAULT_RATES, Period, Rates, filter_by_period
from costloom.operators import (
    activity,
    apportion,
    clusters,
    pricing,
    spend,
    utilization,
)
from costloom.operators.duplicates import get_latest_rows
from costloom.operators.incremental import materialize_keys
from costloom.session import cached
from costloom.sources.api_pages import (
    FETCH_COLUMN_NAME,
    FETCH_SCHEMA,
    extract_entity_rows,
)
from costloom.sources.entities import Entity
from costloom.sources.folder import Folder
from costloom.sources.inputs import Inputs
from costloom.sources.schemas import INPUT_SCHEMAS, JOB_KEY, RUN_KEY
from costloom.sources.table import Outputs

# Columns required to deduplicate runs or attempts, look up their job names and derive their dates.
RUN_BASE_COLUMNS = (*RUN_KEY, "job_id", "start_time", "snapshot_time")
ATTEMPT_BASE_COLUMNS = ("task_id", *RUN_BASE_COLUMNS, "attempt_number")


class CostModel:
    """Lazy DataFrames over an input folder. Monetary amounts are exact decimals.

    With a `period`, the model includes only the usage and task attempts in that date range and
    avoids processing the rest of the history.

    With `roll_ups`, the daily cost reports share one usage aggregate, and the hourly machine counts
    share one list of machines. This helps when running many reports within `sharing_steps`, but
    adds a shuffle to a cost report that runs alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rates: Rates = DEFAULT_RATES,
        period: Period | None = None,
        roll_ups: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.rates = rates
        self.period = period
        self.roll_ups = roll_ups

    @staticmethod
    def open(
        spark: SparkSession,
        data_dir: str,
        period: Period | None = None,
        roll_ups: bool = False,
    ) -> "CostModel":
        """Create a model for a folder containing either input tables or refresh output."""
        model_cls = (
            RefreshedModel
            if Folder(spark, data_dir).has("dbu_discounts")
            else CostModel
        )
        return model_cls(spark, data_dir, period=period, roll_ups=roll_ups)

    def table(self, name: str) -> DataFrame:
        return Inputs(self.spark, self.data_dir).read(name)

    def table_or_empty(self, name: str) -> DataFrame:
        return Inputs(self.spark, self.data_dir).read_or_empty(name)

    def entity(self, entity: Entity) -> DataFrame:
        """Return the declared columns of every fetched item, plus `FETCH_COLUMN_NAME`."""
        return extract_entity_rows(self.table("api_pages"), entity)

    def current(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return a snapshot table with no conflicting rows for the same key."""
        return self.table(name)

    @cached_property
    def discount_schedule(self) -> DataFrame:
        return pricing.densify_monthly_rates(
            self.spark, self.rates.discounts, "discount"
        )

    @cached_property
    def markup_schedule(self) -> DataFrame:
        return pricing.densify_monthly_rates(self.spark, self.rates.markups, "amount")

    @cached_property
    def workspaces(self) -> DataFrame:
        return self.table("workspaces")

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @cached_property
    def current_jobs(self) -> DataFrame:
        return self.current("jobs", JOB_KEY)

    @cached_property
    def pinned_clusters(self) -> DataFrame:
        return self.current("clusters_pinned", ["cluster_id"])

    def runs(self, *columns: str, period: Period | None = None) -> DataFrame:
        """Return the latest state of known jobs' runs, optionally only those started in `period`.

        A query plan that reads runs in several branches should pass the `columns` it needs beyond
        `RUN_BASE_COLUMNS`, so that the branches reuse one scan and one shuffle.
        """
        snapshots = activity.filter_loads_for_period(self.table("job_runs"), period)
        snapshots = (
            snapshots.select(*RUN_BASE_COLUMNS, *columns) if columns else snapshots
        )
        latest_runs = activity.get_latest_runs(snapshots, prunable=not columns)
        return filter_by_period(
            activity.job_runs_named(latest_runs, self.current_jobs), period
        )

    @cached_property
    def runs_of_attempts(self) -> DataFrame:
        """The latest state of the runs with attempts in the period, regardless of run start."""
        snapshots = self.table("job_runs")
        if self.period:
            period_attempts = activity.filter_by_start_time(
                self.table("job_runs_tasks"), self.period
            )
            run_keys = materialize_keys(
                period_attempts.select(*RUN_KEY).distinct(), RUN_KEY
            )
            snapshots = snapshots.join(run_keys, list(RUN_KEY), "left_semi")
        latest_runs = activity.get_latest_runs(snapshots, prunable=True)
        return activity.job_runs_named(latest_runs, self.current_jobs)

    def current_attempts(self, *columns: str) -> DataFrame:
        """Return the latest state of each task attempt. See `runs` for `columns`."""
        snapshots = activity.filter_loads_for_period(
            self.table("job_runs_tasks"), self.period
        )
        snapshots = (
            snapshots.select(*ATTEMPT_BASE_COLUMNS, *columns) if columns else snapshots
        )
        latest_attempts = activity.current_attempts(snapshots, prunable=not columns)
        return activity.filter_by_start_time(latest_attempts, self.period)

    def attempts(self, *columns: str) -> DataFrame:
        """Return the latest state of each attempt that belongs to a known job."""
        return activity.run_tasks_named(
            self.current_attempts(*columns), self.current_jobs
        )

    @cached_property
    def job_runs_named(self) -> DataFrame:
        return self.runs().select(
            *RUN_KEY,
            "job_id",
            "job_name",
            "creator_user_name",
            "usage_date",
            "usage_ts",
            "execution_duration",
            "result_state",
            "state_message",
        )

    @cached_property
    def run_tasks_named(self) -> DataFrame:
        return self.attempts().select(
            "task_id",
            *JOB_KEY,
            "run_id",
            "job_name",
            "task_key",
            "attempt_number",
            "attempt_type",
            "cluster_id",
            "usage_date",
            "usage_ts",
            "execution_duration",
            "result_state",
        )

    @cached_property
    def clusters_all(self) -> DataFrame:
        return clusters.clusters_all(
            self.table("cluster_history"), self.pinned_clusters
        )

    @cached_property
    def clusters_latest(self) -> DataFrame:
        return clusters.clusters_latest(
            self.table("cluster_history"), self.pinned_clusters
        )

    def price(self, usage: DataFrame) -> DataFrame:
        """Price batch or streaming usage records with this model's prices and rates."""
        prices = self.table("list_prices")
        return pricing.usage_cost(
            usage, prices, self.discount_schedule, self.markup_schedule
        )

    @cached_property
    def priced_usage(self) -> DataFrame:
        return self.price(filter_by_period(self.table("billing_usage"), self.period))

    @cached_property
    def usage_cost(self) -> DataFrame:
        return self.priced_usage.select(
            "record_id",
            "price_start_time",
            "workspace_id",
            "sku_name",
            "usage_date",
            "cluster_id",
            "est_dbu_price",
            "list_dbu_cost",
            "est_dbu_cost",
            "est_infra_cost",
            "est_total_cost",
        )

    @cached_property
    def usage_to_sum(self) -> DataFrame:
        """Priced usage for the daily cost reports, pre-aggregated if `roll_ups` is set."""
        return (
            spend.daily_usage(self.priced_usage) if self.roll_ups else self.priced_usage
        )

    @cached_property
    def cost_by_workspace(self) -> DataFrame:
        return spend.cost_by_workspace(self.usage_to_sum, self.workspaces)

    @cached_property
    def cost_by_cluster(self) -> DataFrame:
        if self.roll_ups:
            cluster_names = self.clusters_latest.select("cluster_id", "cluster_name")
        else:
            cluster_names = clusters.get_latest_names(self.table("cluster_history"))
        return spend.cost_by_cluster(self.usage_to_sum, self.workspaces, cluster_names)

    @cached_property
    def task_time(self) -> DataFrame:
        """The attempts used for both the numerator and the denominator of cost allocation."""
        return self.attempts("cluster_id", "execution_duration")

    @cached_property
    def time_to_sum(self) -> DataFrame:
        """`task_time` pruned to the columns its aggregations need, so no others are cached."""
        keys = *RUN_KEY, *activity.CLUSTER_DAY_KEY
        return self.task_time.select(*keys, "attempt_number", "execution_duration")

    @cached_property
    def run_duration(self) -> DataFrame:
        return activity.run_duration(
            self.time_to_sum, self.runs_of_attempts, self.workspaces
        )

    @cached_property
    def job_duration(self) -> DataFrame:
        return activity.job_duration(self.run_duration)

    @cached_property
    def creator_duration(self) -> DataFrame:
        return activity.creator_duration(self.run_duration)

    @cached_property
    def cluster_day_cost(self) -> DataFrame:
        """Cost per cluster, day and billed workspace."""
        return apportion.cluster_day_cost(
            self.usage_to_sum,
            self.time_to_sum,
            self.clusters_latest,
            by=["workspace_id"],
        )

    @cached_property
    def cluster_days(self) -> DataFrame:
        """The costs to allocate, per cluster and day."""
        return apportion.cluster_day_cost(
            self.usage_to_sum, self.time_to_sum, self.clusters_latest
        )

    @cached_property
    def run_weighted_cost(self) -> DataFrame:
        return apportion.run_weighted_cost(self.run_duration, self.cluster_days)

    @cached_property
    def run_cost_by_day_worked(self) -> DataFrame:
        """Like `run_weighted_cost`, but with task time split across the days each attempt ran."""
        daily_segments = activity.split_at_midnight(self.task_time)
        return apportion.run_weighted_cost(
            activity.run_duration(
                daily_segments, self.runs_of_attempts, self.workspaces
            ),
            apportion.cluster_day_cost(
                self.priced_usage, daily_segments, self.clusters_latest
            ),
        )

    @cached_property
    def job_weighted_cost(self) -> DataFrame:
        return apportion.job_weighted_cost(self.job_duration, self.cluster_days)

    @cached_property
    def creator_weighted_cost(self) -> DataFrame:
        return apportion.creator_weighted_cost(self.creator_duration, self.cluster_days)

    @contextmanager
    def sharing_steps(self) -> Iterator[None]:
        """Cache the intermediate DataFrames shared by most cost reports within this context."""
        # Order matters: a DataFrame reuses an upstream cache only if that was cached first.
        intermediates = [
            self.time_to_sum,
            self.clusters_latest,
            self.run_duration,
            self.cluster_days,
        ]
        if self.roll_ups:
            intermediates = [
                self.usage_to_sum,
                self.machines_to_count,
                *intermediates,
                self.creator_weighted_cost,
            ]
        with ExitStack() as stack:
            for df in intermediates:
                stack.enter_context(cached(df))
            yield

    def samples(self, day: date | None = None) -> DataFrame:
        return utilization.filter_samples_by_day(self.table("node_timeline"), day)

    @cached_property
    def machines_to_count(self) -> DataFrame:
        """Samples for the hourly machine counts, pre-aggregated if `roll_ups` is set."""
        return (
            utilization.machine_hours(self.samples())
            if self.roll_ups
            else self.samples()
        )

    def usage_minute_matrix(
        self, day: date | None = None, keep_gaps: bool = False
    ) -> DataFrame:
        return utilization.usage_minute_matrix(
            self.samples(day), self.table("node_types"), keep_gaps
        )


class RestatedModel(CostModel):
    """A model that reads runs and attempts from `outputs` and other tables from an input folder."""

    def __init__(self, data_dir: str, outputs: Outputs):
        super().__init__(outputs.spark, data_dir)
        self.outputs = outputs

    def table(self, name: str) -> DataFrame:
        if name in ("job_runs", "job_runs_tasks"):
            return self.outputs.table(name).read(INPUT_SCHEMAS[name])
        return super().table(name)


class RefreshedModel(CostModel):
    """A model that reads its tables and rates from the output of a refresh."""

    def _written(self, name: str, schema: dict[str, str]) -> DataFrame:
        return Outputs(self.spark, self.data_dir).table(name).read(schema)

    def table(self, name: str) -> DataFrame:
        partition_schema = (
            {"event_month": "date"}
            if name in ("billing_usage", "node_timeline")
            else {}
        )
        return self._written(name, {**INPUT_SCHEMAS[name], **partition_schema})

    def table_or_empty(self, name: str) -> DataFrame:
        return self.table(name)

    def current_attempts(self, *columns: str) -> DataFrame:
        """Read attempts already deduplicated by refresh, avoiding each report's largest shuffle."""
        return activity.filter_by_start_time(self.table("job_runs_tasks"), self.period)

    def entity(self, entity: Entity) -> DataFrame:
        schema = {"workspace_id": "string", **entity.columns, **FETCH_SCHEMA}
        return self._written(entity.table, schema)

    def current(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest fetch per key, since a stored snapshot may contain several."""
        fetches = self._written(name, {**INPUT_SCHEMAS[name], **FETCH_SCHEMA})
        return get_latest_rows(
            fetches, keys, f"struct({FETCH_COLUMN_NAME})", prunable=True
        ).drop(FETCH_COLUMN_NAME)

    @cached_property
    def discount_schedule(self) -> DataFrame:
        return self._written(
            "dbu_discounts", {"month_date": "date", "discount": pricing.RATE_TYPE}
        )

    @cached_property
    def markup_schedule(self) -> DataFrame:
        return self._written(
            "infra_markups", {"month_date": "date", "amount": pricing.RATE_TYPE}
        )
