WITH changes AS (
    SELECT DISTINCT partner_order_id, changed_at, change_id,
        CASE WHEN op = 'delete' THEN 'deleted' ELSE coalesce(lower(status), 'unknown') END AS state
    FROM partner_order_changes
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partner_order_id ORDER BY changed_at, change_id) AS step,
        row_number() OVER (PARTITION BY partner_order_id, state ORDER BY changed_at, change_id) AS step_in_state
    FROM changes
),
runs AS (
    SELECT partner_order_id, state, min(step) AS first_step, min(changed_at) AS valid_from, count(*) AS n_changes
    FROM numbered
    GROUP BY partner_order_id, state, step - step_in_state
)
SELECT partner_order_id, (row_number() OVER in_order)::INTEGER AS version, state, valid_from,
    lead(valid_from) OVER in_order AS valid_to, n_changes
FROM runs
WINDOW in_order AS (PARTITION BY partner_order_id ORDER BY first_step)
