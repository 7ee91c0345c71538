WITH RECURSIVE weeks AS (
    SELECT *, row_number() OVER (PARTITION BY sp_id ORDER BY week_start) AS week_no
    FROM (
        SELECT sp_id, date_trunc('week', closed_date)::DATE AS week_start,
            sum(coalesce(sp_cost, 0) - coalesce(collected_sp, 0))::DECIMAL(18, 2) AS net
        FROM orders
        WHERE closed_date IS NOT NULL AND sp_id IS NOT NULL
        GROUP BY ALL
    )
),
carried(sp_id, week_no, carried_in) AS (
    SELECT sp_id, week_no, 0::DECIMAL(18, 2) FROM weeks WHERE week_no = 1
    UNION ALL
    SELECT sp_id, week_no + 1, CASE WHEN carried_in + net >= 5000 THEN 0 ELSE carried_in + net END
    FROM carried JOIN weeks USING (sp_id, week_no)
)
SELECT sp_id, week_start, carried_in, net,
    CASE WHEN carried_in + net >= 5000 THEN carried_in + net ELSE 0 END::DECIMAL(18, 2) AS payout,
    (carried_in + net - payout)::DECIMAL(18, 2) AS carried_out
FROM weeks JOIN carried USING (sp_id, week_no)
