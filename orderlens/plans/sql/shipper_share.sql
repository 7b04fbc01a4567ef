WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
, g AS (
    SELECT f.company_name AS shipping_company, count(*) AS total_orders
    FROM o JOIN freight_carriers f ON f.shipper_id = o.ship_via
    GROUP BY 1
)
SELECT shipping_company, total_orders,
       CAST(sign(100 * total_orders) * ((200 * abs(CAST(100 * total_orders AS HUGEINT)) + sum(total_orders) OVER ()) // (2 * sum(total_orders) OVER ())) AS DECIMAL(38,0)) * 0.01 AS order_percentage
FROM g
