SELECT id, rule_id, coalesce(division, 'Unidentified') AS division, sbu,
    CASE
        WHEN lower(order_portal) = 'resource-app' AND lower(order_media) = 'web' THEN 'sPro'
        WHEN lower(order_portal) = 'web' AND lower(order_media) <> 'resource-app' THEN 'Web'
        ELSE order_media
    END AS media_recoded
FROM orders LEFT JOIN winning_rules ON partner_order_id = id
