WITH months AS (
    SELECT strftime(unnest(generate_series(DATE '2020-01-01', DATE '2030-01-01', INTERVAL 1 MONTH)), '%Y-%m-%d') AS month
)
SELECT 'workspaces' AS lookup_name, workspace_id AS entry_key, workspace_name, NULL::DOUBLE AS rate FROM workspaces
UNION ALL SELECT 'dbu_discounts', month, NULL, 0.235 FROM months
UNION ALL SELECT 'infra_markups', month, NULL, IF(month < '2024-02-01', 0.65, 0.55) FROM months
