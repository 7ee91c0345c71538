WITH kept AS (
    SELECT * FROM partner_order_report JOIN business_units USING (master_category_id)
    WHERE reported AND strftime(closed_date, '%Y-%m') = '2021-03' AND lower(order_media) NOT IN ('b2b', 'bondhu')
),
-- Repeats count on both sides, so the raw payment rows are joined.
terms AS (
    SELECT kept.order_unique_id AS booking, report_column,
        CASE WHEN bucket = report_column THEN raw.amount ELSE 0 END AS term
    FROM kept
    LEFT JOIN partner_order_payments raw ON raw.partner_order_id = kept.id
    LEFT JOIN payments ON payments.id = raw.id,
        unnest(['cod', 'bkash', 'online', 'platform_credit', 'platform_pay']) AS buckets(report_column)
),
paid AS (
    PIVOT terms ON report_column IN ('cod', 'bkash', 'online', 'platform_credit', 'platform_pay')
        USING sum(term) GROUP BY booking
),
priced AS (
    SELECT *,
        CASE
            WHEN contains(service_id, '2392') THEN gmv::DOUBLE * 6200 / 8700
            WHEN contains(service_id, '3446') THEN gmv::DOUBLE * 6800 / 10250
        END AS at_fixed_rate,
        coalesce(regexp_matches(service_id, '2392|3446'), false) AS has_fixed_rate,
        lower(order_code) = 'd-443541-154790' AND coalesce(service_category_id, 562) = 562 AS is_waived
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY order_unique_id ORDER BY id) = 1
),
report AS (
    SELECT order_unique_id, order_code, sbu,
        CASE
            WHEN lower(order_portal) = 'resource-app' AND lower(order_media) = 'web' THEN 'sPro'
            WHEN lower(order_portal) = 'web' AND lower(order_media) <> 'resource-app' THEN 'Web'
            ELSE order_media
        END AS order_media,
        * EXCLUDE (order_unique_id, order_code, sbu, order_media)
    FROM priced JOIN paid ON booking IS NOT DISTINCT FROM order_unique_id
)
SELECT order_unique_id,
    regexp_replace(COLUMNS(['order_code', 'sbu', 'order_media']), '[\x00-\x1F]', '', 'g'),
    master_category_id,
    regexp_replace(COLUMNS(['master_category_name', 'service_category_name', 'services']), '[\x00-\x1F]', '', 'g'),
    order_first_created, schedule_date,
    regexp_replace(schedule_time, '[\x00-\x1F]', '', 'g') AS schedule_time,
    cancelled_date, closed_date AS served_date, '2021-03' AS served_month_year,
    regexp_replace(customer_name, '[\x00-\x1F]', '', 'g') AS customer_name,
    resource_id,
    regexp_replace(COLUMNS(['resource_name', 'sp_name', 'sp_mobile', 'location', 'promo']), '[\x00-\x1F]', '', 'g'),
    gmv, discount, discount_platform, discount_partner, billed_amount, revenue AS gr,
    round(revenue / 1.05)::BIGINT AS nr,
    regexp_replace(COLUMNS(['status', 'job_status']), '[\x00-\x1F]', '', 'g'),
    collection, due, collected_sp, collected_platform, service_charge_percentage,
    gmv_service, gmv_material, sp_cost, sp_cost_service,
    round(CASE
        WHEN has_fixed_rate AND coalesce(sp_cost, 0) = 0 THEN at_fixed_rate
        WHEN is_waived AND NOT has_fixed_rate THEN 0
        ELSE sp_cost_service + sp_cost_additional + sp_cost_delivery + discount_partner
    END, 4) AS sp_share,
    COLUMNS(['cod', 'bkash', 'online', 'platform_credit', 'platform_pay'])::DECIMAL(18, 2)
FROM report
