WITH RECURSIVE placed(id, root_id, above) AS (
    SELECT id, id, []::BIGINT[] FROM customers
    WHERE referrer_id IS NULL OR referrer_id NOT IN (SELECT id FROM customers)
    UNION ALL
    SELECT c.id, p.root_id, list_append(p.above, p.id) FROM placed p JOIN customers c ON c.referrer_id = p.id
),
sales AS (SELECT customer_id AS id, sum(revenue) AS revenue FROM orders WHERE closed_date IS NOT NULL GROUP BY ALL),
grants AS (SELECT user_id AS id, sum(amount) AS granted FROM credit_logs WHERE amount > 0 GROUP BY ALL),
downlines AS (
    SELECT ancestor AS id, count(*) AS size, sum(revenue) AS revenue, sum(granted) AS granted
    FROM (SELECT id, unnest(above) AS ancestor FROM placed) LEFT JOIN sales USING (id) LEFT JOIN grants USING (id)
    GROUP BY ancestor
),
trees AS (
    SELECT id, root_id, len(above)::INTEGER AS depth, coalesce(size, 0) AS downline_size,
        coalesce(revenue, 0)::DECIMAL(18, 2) AS downline_revenue,
        coalesce(granted, 0)::DECIMAL(18, 2) AS downline_granted
    FROM placed LEFT JOIN downlines USING (id)
)
SELECT id AS customer_id, root_id, depth, downline_size, downline_revenue, downline_granted
FROM customers LEFT JOIN trees USING (id)
