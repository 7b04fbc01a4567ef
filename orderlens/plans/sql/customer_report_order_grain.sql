WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
),
sj AS (
    SELECT c.customer_id, c.company_name, lm.order_id, lm.quantity, lm.net, lm.disc,
           lm.net - p.unit_price * lm.quantity AS margin,
           date_diff('day', o.order_date, o.shipped_date) AS days
    FROM lm
    JOIN o ON o.order_id = lm.order_id
    JOIN c ON c.customer_id = o.customer_id
    JOIN product_catalog p ON p.product_id = lm.product_id
    WHERE o.shipped_date IS NOT NULL
)
, og AS (
    SELECT customer_id, order_id, any_value(days) AS days FROM sj GROUP BY 1, 2
), od AS (
    SELECT customer_id, count(*) AS n_orders, sum(days) AS sdays, count(days) AS ndays
    FROM og GROUP BY 1
), cr AS (
    SELECT sj.customer_id, sj.company_name, any_value(od.n_orders) AS total_orders,
           CAST(sum(net) AS DECIMAL(38,4)) AS total_spent,
           CAST(sign(CAST(sum(net) * 10000 AS HUGEINT)) * ((2 * abs(CAST(sum(net) * 10000 AS HUGEINT)) + 100 * any_value(od.n_orders)) // (200 * any_value(od.n_orders))) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
           CAST(sum(disc) AS DECIMAL(38,4)) AS total_discount_given,
           CASE WHEN any_value(od.ndays) > 0 THEN CAST(sign(any_value(od.sdays)) * ((200 * abs(CAST(any_value(od.sdays) AS HUGEINT)) + any_value(od.ndays)) // (2 * any_value(od.ndays))) AS DECIMAL(38,0)) * 0.01 END AS avg_delivery_days,
           CAST(sum(margin) AS DECIMAL(38,4)) AS total_profit,
           CASE WHEN sum(net) >= 10000 THEN 'High Value Customers' WHEN sum(net) BETWEEN 5000 AND 9999 THEN 'Medium Value Customers' ELSE 'Low Value Customers' END AS customer_segment,
           CASE WHEN sum(disc) > 1000 THEN 'Discount Hunter' WHEN sum(disc) BETWEEN 500 AND 1000 THEN 'Occasional Discount User' ELSE 'Non-Discount User' END AS discount_behavior
    FROM sj JOIN od USING (customer_id)
    GROUP BY 1, 2
)
SELECT * FROM cr
UNION ALL
SELECT NULL, k.category_name, CAST(sum(lm.quantity) AS BIGINT), CAST(sum(lm.net) AS DECIMAL(38,4)),
       NULL, CAST(sum(lm.disc) AS DECIMAL(38,4)), NULL, NULL, NULL, NULL
FROM lm
JOIN product_catalog p ON p.product_id = lm.product_id
JOIN product_categories k ON k.category_id = p.category_id
GROUP BY k.category_name
ORDER BY total_spent DESC NULLS FIRST
