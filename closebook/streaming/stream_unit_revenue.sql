SELECT strftime(closed_date, '%Y-%m') AS month, coalesce(sbu, 'Others') AS sbu, count(*) AS n_orders,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS gr,
    coalesce(sum(round(revenue / 1.05)::BIGINT), 0)::BIGINT AS nr
FROM current_orders LEFT JOIN business_units USING (master_category_id)
WHERE closed_date IS NOT NULL
GROUP BY ALL
