WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
, s AS (
    SELECT o.*, date_diff('day', order_date, shipped_date) AS days
    FROM o WHERE shipped_date IS NOT NULL
)
SELECT f.shipper_id, f.company_name, count(*) AS shipped_orders,
       CASE WHEN count(days) > 0 THEN CAST(sign(sum(days)) * ((200 * abs(CAST(sum(days) AS HUGEINT)) + count(days)) // (2 * count(days))) AS DECIMAL(38,0)) * 0.01 END AS avg_days,
       count(*) FILTER (WHERE s.shipped_date > s.required_date) AS late_orders,
       CAST(sum(s.freight) AS DECIMAL(38,2)) AS freight
FROM s JOIN freight_carriers f ON f.shipper_id = s.ship_via
GROUP BY 1, 2
