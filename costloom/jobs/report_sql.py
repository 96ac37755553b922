"""The reporting layer in Spark SQL, since a catalog can only persist views defined as SQL text.

`RELATIONS` mirrors `CostModel` and `views.VIEWS`, and the tests verify that they return the same
rows. Each relation references output tables and earlier relations by name.

Run and cluster data grow with history and are far larger as hash tables than their file sizes
suggest. They always use sort-merge joins so concurrent view queries don't exhaust driver memory.
"""

from costloom.config import OWNER_TAG
from costloom.functions import money, utc
from costloom.operators.activity import CLUSTER_DAY_KEY, CREATOR_GRAIN, JOB_GRAIN
from costloom.operators.apportion import WEIGHTED_COST
from costloom.operators.spend import COST_SUMS
from costloom.operators.utilization import CPU_MODES, ROLE_EXPR
from costloom.sources.api_pages import FETCH_COLUMN_NAME


def _comma_join(*expressions: str) -> str:
    return ", ".join(expressions)


def _cast_to_doubles(**expressions: str) -> str:
    return _comma_join(
        *(f"double({expr}) AS {alias}" for alias, expr in expressions.items())
    )


def _known_jobs_sql(table: str) -> str:
    return f"""
        SELECT *, {utc.date_of_millis("start_time")} AS usage_date,
               {utc.millis_to_timestamp("start_time")} AS usage_ts
        FROM {table} JOIN job_names USING (workspace_id, job_id)"""


def _prorated_costs_sql(
    weights: str, columns: str, weight: str, **cost_types: str
) -> str:
    total_weight = "day_cluster_task_exec_duration"
    prorated_costs = {
        alias: money.prorate(f"day_cluster_est_{cost_type}_cost", weight, total_weight)
        for alias, cost_type in cost_types.items()
    }
    return f"""
        SELECT /*+ MERGE(cluster_days) */ {columns}, {weight},
               {_cast_to_doubles(cluster_day_exec_duration_mins=money.millis_to_minutes(weight), **prorated_costs)}
        FROM {weights} JOIN cluster_days USING ({_comma_join(*CLUSTER_DAY_KEY)})"""


def _cluster_days_sql(cost_template: str, *extra_keys: str) -> str:
    aliases = {
        cost_type: f"day_cluster_est_{cost_type}_cost"
        for cost_type in ("infra", "dbu", "total")
    }
    sum_exprs = (
        f"{cost_template.format(f'sum(est_{cost_type}_cost)')} AS {alias}"
        for cost_type, alias in aliases.items()
    )
    return f"""
        SELECT /*+ MERGE(worked, v_cluster_inventory) */
               {_comma_join("usage_date", "cluster_id", *extra_keys)}, cluster_name,
               data_security_mode AS cluster_data_security_mode, cluster_source,
               {_comma_join(*aliases.values())}, day_cluster_task_exec_duration
        FROM (SELECT {_comma_join(*CLUSTER_DAY_KEY, *extra_keys, *sum_exprs)} FROM priced GROUP BY ALL)
        JOIN (SELECT cluster_id, usage_date,
                     sum(execution_duration) AS day_cluster_task_exec_duration
              FROM known_attempts GROUP BY ALL) worked USING (cluster_id, usage_date)
        JOIN v_cluster_inventory USING (cluster_id)"""


def _hourly_instances_sql(*extra_keys: str) -> str:
    hour = utc.truncate_to_hour("start_time")
    return f"""
        SELECT {_comma_join(f"{hour} AS metric_date_hour", f"{ROLE_EXPR} AS worker_driver", *extra_keys)},
               {utc.date_of(hour)} AS metric_date, {utc.hour_of_day(hour)} AS metric_hour,
               count(DISTINCT instance_id) AS num_instances
        FROM node_timeline GROUP BY ALL"""


_COSTS = [
    "est_dbu_price",
    "list_dbu_cost",
    "est_dbu_cost",
    "est_infra_cost",
    "est_total_cost",
]
_COSTS_AS_DOUBLES = _cast_to_doubles(**dict(zip(_COSTS, _COSTS)))
_CPU_PERCENTS = [f"cpu_{mode}_percent" for mode in CPU_MODES]
_CORES_USED = [
    f"cpu_{mode}_percent / 100 * core_count AS cpu_{mode}_cores_used"
    for mode in CPU_MODES
]
_CREATOR_COST = f"creator_{WEIGHTED_COST}"

CTES = {
    "job_names": f"""
        SELECT workspace_id, job_id, max_by(name, struct({FETCH_COLUMN_NAME})) AS job_name
        FROM jobs GROUP BY ALL""",
    "pinned": f"""
        SELECT row.* FROM (
            SELECT max_by(struct(* EXCEPT (cluster_name)), struct({FETCH_COLUMN_NAME})) AS row
            FROM clusters_pinned GROUP BY cluster_id)""",
    "cluster_names": """
        SELECT cluster_id, max(struct(change_time, cluster_name)).cluster_name AS cluster_name
        FROM cluster_history GROUP BY cluster_id""",
    "known_runs": _known_jobs_sql("job_runs"),
    "known_attempts": _known_jobs_sql("job_runs_tasks"),
    "priced": f"""
        SELECT u.*, usage_metadata.cluster_id, price_start_time, pricing.default AS est_dbu_price,
               est_dbu_price * usage_quantity AS list_dbu_cost,
               list_dbu_cost * (1 - discount) AS est_dbu_cost,
               est_dbu_cost * amount AS est_infra_cost,
               est_dbu_cost * (1 + amount) AS est_total_cost
        FROM billing_usage u
        JOIN list_prices p ON p.cloud = u.cloud AND p.sku_name = u.sku_name
         AND usage_start_time >= price_start_time
         AND (price_end_time IS NULL OR usage_end_time <= price_end_time)
        JOIN dbu_discounts d ON d.month_date = {utc.month_of("usage_start_time")}
        JOIN infra_markups m ON m.month_date = d.month_date""",
    "cluster_days": _cluster_days_sql("{}"),
    "creator_days": f"""
        SELECT /*+ MERGE(cluster_days) */ job_run_creator, usage_date,
               sum({money.prorate("day_cluster_est_total_cost", "job_creator_exec_duration",
                                  "day_cluster_task_exec_duration")}) AS cost
        FROM v_creator_duration JOIN cluster_days USING (cluster_id, usage_date) GROUP BY ALL""",
    "tag_days": f"""
        SELECT try_element_at(custom_tags, '{OWNER_TAG}') AS business_unit, usage_date,
               sum(est_dbu_cost) AS cost
        FROM priced GROUP BY ALL""",
}

VIEWS = {
    "v_jobs": f"SELECT * EXCEPT ({FETCH_COLUMN_NAME}) FROM jobs",
    "v_workspaces": "SELECT * FROM workspaces",
    "v_managed_flows": "SELECT * FROM managed_flows",
    "v_dashboards": "SELECT * FROM dashboards",
    "v_job_runs_named": """
        SELECT workspace_id, run_id, job_id, job_name, creator_user_name, usage_date, usage_ts,
               execution_duration, result_state, state_message
        FROM known_runs""",
    "v_run_tasks_named": """
        SELECT task_id, workspace_id, job_id, run_id, job_name, task_key, attempt_number,
               IF(attempt_number > 0, 'REPEAT', 'INITIAL') AS attempt_type, cluster_id,
               usage_date, usage_ts, execution_duration, result_state
        FROM known_attempts""",
    "v_clusters_all": """
        SELECT cluster_id, cluster_name, last_change_time,
               coalesce(data_security_mode, '') AS data_security_mode, cluster_source,
               spark_version, state, last_activity_time
        FROM (SELECT cluster_id, cluster_name, max(change_time) AS last_change_time
              FROM cluster_history GROUP BY ALL)
        LEFT JOIN pinned USING (cluster_id)""",
    "v_cluster_inventory": f"""
        SELECT cluster_id, cluster_name, kind,
               coalesce(data_security_mode, '') AS data_security_mode, cluster_source, autoscale,
               spark_version, state, state_message,
               {utc.millis_to_timestamp("start_time")} AS start_time, init_scripts
        FROM cluster_names LEFT JOIN pinned USING (cluster_id)""",
    "v_usage_cost": f"""
        SELECT record_id, price_start_time, workspace_id, sku_name, usage_date, cluster_id,
               {_COSTS_AS_DOUBLES}
        FROM priced""",
    "v_run_duration": """
        SELECT /*+ MERGE(known_runs) */
               workspace_id, run_id, cluster_id, t.usage_date, workspace_name, job_id, job_name,
               creator_user_name AS job_run_creator, result_state, state_message, task_retries,
               IF(task_retries > 0, 'RETRY', 'INITIAL') AS attempt_type, job_run_exec_duration
        FROM (SELECT workspace_id, run_id, cluster_id, usage_date,
                     count_if(attempt_number > 0) AS task_retries,
                     sum(execution_duration) AS job_run_exec_duration
              FROM known_attempts GROUP BY ALL) t
        JOIN known_runs USING (workspace_id, run_id)
        JOIN workspaces USING (workspace_id)""",
    "v_job_duration": f"""
        SELECT {_comma_join(*JOB_GRAIN)}, workspace_name, job_name, attempt_type,
               sum(job_run_exec_duration) AS job_runs_exec_duration
        FROM v_run_duration GROUP BY ALL""",
    "v_creator_duration": f"""
        SELECT {_comma_join(*CREATOR_GRAIN)}, workspace_name, attempt_type,
               sum(job_run_exec_duration) AS job_creator_exec_duration
        FROM v_run_duration GROUP BY ALL""",
    "v_cluster_day_cost": _cluster_days_sql("double({})", "workspace_id"),
    "v_run_weighted_cost": _prorated_costs_sql(
        "v_run_duration",
        """workspace_id, run_id, cluster_id, usage_date, job_id, job_name, cluster_name,
           result_state, state_message, attempt_type""",
        "job_run_exec_duration",
        infra_cost="infra",
        dbu_cost="dbu",
        total_cost="total",
    ),
    "v_job_weighted_cost": _prorated_costs_sql(
        "v_job_duration",
        f"""{_comma_join(*JOB_GRAIN)}, workspace_name, job_name, attempt_type, cluster_name,
            cluster_data_security_mode""",
        "job_runs_exec_duration",
        **{WEIGHTED_COST: "total"},
    ),
    "v_creator_weighted_cost": _prorated_costs_sql(
        "v_creator_duration",
        f"{_comma_join(*CREATOR_GRAIN)}, workspace_name, attempt_type, cluster_name",
        "job_creator_exec_duration",
        **{WEIGHTED_COST: "total"},
    ),
    "v_creator_daily_share": f"""
        SELECT job_run_creator, usage_date, double(cost) AS {_CREATOR_COST},
               {_cast_to_doubles(daily_pct_cost=money.share("cost", "day_cost", 4))}
        FROM creator_days
        JOIN (SELECT usage_date, sum(cost) AS day_cost FROM creator_days GROUP BY ALL)
        USING (usage_date)""",
    "v_tag_daily_share": f"""
        SELECT business_unit, usage_date, {_cast_to_doubles(bu_cost="cost", total_cost="day_cost")},
               {_cast_to_doubles(period_pct_cost=money.share("cost", "day_cost", 4))}
        FROM tag_days
        JOIN (SELECT usage_date, sum(cost) AS day_cost FROM tag_days GROUP BY ALL)
        USING (usage_date)""",
    "v_cost_by_workspace": f"""
        SELECT workspace_id, usage_date, sku_name, workspace_name, {_comma_join(*COST_SUMS)}
        FROM (SELECT workspace_id, usage_date, sku_name, {_cast_to_doubles(**COST_SUMS)}
              FROM priced GROUP BY ALL)
        JOIN workspaces USING (workspace_id)""",
    "v_cost_by_cluster": f"""
        SELECT /*+ MERGE(cluster_names) */
               workspace_id, cluster_id, usage_date, sku_name, workspace_name, cluster_name,
               {_comma_join(*COST_SUMS)}
        FROM (SELECT workspace_id, cluster_id, usage_date, sku_name, {_cast_to_doubles(**COST_SUMS)}
              FROM priced GROUP BY ALL)
        JOIN workspaces USING (workspace_id)
        JOIN cluster_names USING (cluster_id)""",
    "v_nodes_per_hour": f"""
        SELECT metric_date, metric_hour, worker_driver, num_instances
        FROM ({_hourly_instances_sql()})""",
    "v_peak_usage": f"""
        SELECT * EXCEPT (place) FROM (
            SELECT *, rank() OVER (PARTITION BY metric_date_hour ORDER BY num_instances DESC) place
            FROM ({_hourly_instances_sql("node_type AS machine_type")}))
        WHERE place = 1""",
    "v_usage_minute_matrix": f"""
        SELECT workspace_id, instance_id, node_type, time_metric_minute, network_received_bytes,
               network_sent_bytes, samples * memory_mb AS tot_memory_mb,
               samples * core_count AS tot_cpu_cores, mem_used_percent,
               mem_used_percent / 100 * memory_mb AS memory_mb_used,
               {_comma_join(*_CPU_PERCENTS, *_CORES_USED)}
        FROM (SELECT workspace_id, instance_id, node_type,
                     {utc.truncate_to_minute("start_time")} AS time_metric_minute, count(*) AS samples,
                     sum(network_received_bytes) AS network_received_bytes,
                     sum(network_sent_bytes) AS network_sent_bytes,
                     {_comma_join(*(f"avg({column}) AS {column}" for column in ["mem_used_percent", *_CPU_PERCENTS]))}
              FROM node_timeline GROUP BY ALL)
        JOIN node_types USING (node_type)""",
    "priced_usage": f"SELECT * EXCEPT ({_comma_join(*_COSTS)}), {_COSTS_AS_DOUBLES} FROM priced",
}

RELATIONS = CTES | VIEWS
