WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
, s AS (
    SELECT freight, date_diff('day', order_date, shipped_date) AS days
    FROM o WHERE shipped_date IS NOT NULL
)
SELECT CAST(sum(freight) AS DECIMAL(38,2)) AS total_shipping_cost,
       count(*) AS total_shipping_quantity,
       CASE WHEN count(days) > 0 THEN CAST(sign(sum(days)) * ((200 * abs(CAST(sum(days) AS HUGEINT)) + count(days)) // (2 * count(days))) AS DECIMAL(38,0)) * 0.01 END AS avg_shipping_time
FROM s
