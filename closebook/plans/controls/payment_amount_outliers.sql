-- Whole cents and their halves and quarters are exact as doubles.
WITH priced AS (
    SELECT p.id, master_category_id, amount, (amount * 100)::BIGINT::DOUBLE AS cents
    FROM payments p JOIN orders o ON o.id = p.partner_order_id
    WHERE amount > 0 AND master_category_id IS NOT NULL
),
centres AS (SELECT master_category_id, median(cents) AS centre FROM priced GROUP BY ALL HAVING count(*) >= 20),
spreads AS (
    SELECT master_category_id, centre, median(abs(cents - centre)) AS spread
    FROM priced JOIN centres USING (master_category_id)
    GROUP BY ALL
)
SELECT id AS payment_id, master_category_id, amount, centre / 100 AS median_amount, spread / 100 AS mad,
    (cents - centre) / spread AS score
FROM priced JOIN spreads USING (master_category_id)
WHERE spread > 0 AND cents - centre > 10 * spread
