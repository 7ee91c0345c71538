WITH RECURSIVE contacts AS (
    SELECT c.id, p.id AS profile_id, regexp_replace(mobile, '[^0-9]', '', 'g') AS digits,
        regexp_replace(lower(email), '^ +| +$', '', 'g') AS address
    FROM customers c JOIN profiles p ON p.id = c.profile_id
),
marks(id, mark) AS (
    SELECT id, 'profile ' || profile_id FROM contacts
    UNION ALL
    SELECT id, 'mobile ' || right(digits, 10) FROM contacts WHERE length(digits) >= 10
    UNION ALL
    SELECT id, 'email ' || address FROM contacts WHERE contains(address, '@')
),
links AS (SELECT DISTINCT a.id AS here, b.id AS there FROM marks a JOIN marks b USING (mark) WHERE a.id <> b.id),
reached(customer_id, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, other FROM reached JOIN links ON here = customer_id WHERE other < there
),
members AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY ALL),
grants AS (SELECT user_id AS customer_id, sum(amount) AS granted FROM credit_logs WHERE amount > 0 GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(granted) OVER (PARTITION BY group_id), 0)::DECIMAL(18, 2) AS group_granted
FROM members LEFT JOIN grants USING (customer_id)
