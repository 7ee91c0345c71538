WITH served AS (
    SELECT *, min(closed_date) OVER (PARTITION BY customer_id) AS first_closed
    FROM orders
    WHERE closed_date IS NOT NULL AND customer_id IS NOT NULL
),
cohorts AS (
    SELECT strftime(first_closed, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM served
    GROUP BY ALL
),
cells AS (
    SELECT strftime(first_closed, '%Y-%m') AS cohort_month,
        date_diff('month', first_closed, closed_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS n_customers, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM served
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, n_customers, revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size AS revenue_per_customer
FROM cells JOIN cohorts USING (cohort_month)
