-- Every pair of names is tried. DuckDB's own edit distance counts bytes, so it only rules out distant pairs.
WITH names AS (
    SELECT collector, count(*) AS n_payments FROM payments WHERE bucket = 'cod' AND length(collector) >= 6 GROUP BY ALL
),
pairs AS (
    SELECT a.collector, a.n_payments, b.collector AS suggested, b.n_payments AS suggested_payments,
        unnest(range(length(a.collector) + 1)) AS same_start
    FROM names a JOIN names b
        ON b.n_payments > a.n_payments
        AND (left(a.collector, 2) = left(b.collector, 2) OR right(a.collector, 2) = right(b.collector, 2))
    WHERE levenshtein(a.collector, b.collector) <= 4
)
SELECT collector, n_payments, suggested, suggested_payments
FROM pairs
WHERE left(collector, same_start) = left(suggested, same_start)
    AND (
        substr(collector, same_start + 2) IN (substr(suggested, same_start + 1), substr(suggested, same_start + 2))
        OR substr(collector, same_start + 1) = substr(suggested, same_start + 2)
    )
QUALIFY row_number() OVER (PARTITION BY collector ORDER BY suggested_payments DESC, suggested) = 1
