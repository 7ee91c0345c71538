SELECT r.rule_id, r.division, count(m.id) AS n_matched, count(*) FILTER (w.rule_id = r.rule_id) AS n_won,
    coalesce(sum(m.gmv) FILTER (w.rule_id = r.rule_id), 0)::DECIMAL(18, 2) AS gmv_won,
    CASE WHEN n_matched = 0 THEN 'unused' WHEN n_won = 0 THEN 'shadowed' ELSE 'active' END AS state
FROM division_rules r
LEFT JOIN rule_matches m ON m.rule_id = r.rule_id
LEFT JOIN winning_rules w ON w.partner_order_id = m.id
GROUP BY r.rule_id, r.division
