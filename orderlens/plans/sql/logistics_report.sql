WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
, sh AS (
    SELECT CAST(sum(freight) AS DECIMAL(38,2)) AS total_shipping_cost,
           count(*) AS total_shipping_quantity,
           CASE WHEN count(days) > 0 THEN CAST(sign(sum(days)) * ((200 * abs(CAST(sum(days) AS HUGEINT)) + count(days)) // (2 * count(days))) AS DECIMAL(38,0)) * 0.01 END AS avg_shipping_time
    FROM (SELECT freight, date_diff('day', order_date, shipped_date) AS days
          FROM o WHERE shipped_date IS NOT NULL)
), tc AS (
    SELECT count(*) AS total_customers
    FROM (SELECT DISTINCT customer_id FROM customer_accounts) a
    WHERE EXISTS (SELECT 1 FROM sales_orders s WHERE rtrim(s.customer_id) = a.customer_id)
), g AS (
    SELECT f.company_name AS shipping_company, count(*) AS shipping_company_orders
    FROM o JOIN freight_carriers f ON f.shipper_id = o.ship_via
    GROUP BY 1
), sp AS (
    SELECT shipping_company, shipping_company_orders,
           CAST(sign(100 * shipping_company_orders) * ((200 * abs(CAST(100 * shipping_company_orders AS HUGEINT)) + sum(shipping_company_orders) OVER ()) // (2 * sum(shipping_company_orders) OVER ())) AS DECIMAL(38,0)) * 0.01 AS order_percentage
    FROM g
), cc AS (
    SELECT c.company_name AS customer_company, count(*) AS customer_total_orders
    FROM o JOIN c ON c.customer_id = o.customer_id GROUP BY 1
)
SELECT sh.*, tc.total_customers, sp.shipping_company, sp.shipping_company_orders, sp.order_percentage,
       cc.customer_company, cc.customer_total_orders
FROM sh CROSS JOIN tc CROSS JOIN sp CROSS JOIN cc
ORDER BY customer_total_orders DESC
