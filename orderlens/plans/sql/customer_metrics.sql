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
SELECT customer_id, company_name, count(*) AS line_count,
       CAST(sum(net) AS DECIMAL(38,4)) AS net,
       CAST(sign(CAST(sum(net) * 10000 AS HUGEINT)) * ((2 * abs(CAST(sum(net) * 10000 AS HUGEINT)) + 100 * count(*)) // (200 * count(*))) AS DECIMAL(38,0)) * 0.01 AS net_per_line,
       CAST(sum(disc) AS DECIMAL(38,4)) AS discount_amount,
       CASE WHEN count(days) > 0 THEN CAST(sign(sum(days)) * ((200 * abs(CAST(sum(days) AS HUGEINT)) + count(days)) // (2 * count(days))) AS DECIMAL(38,0)) * 0.01 END AS avg_delivery_days,
       CAST(sum(margin) AS DECIMAL(38,4)) AS margin_over_list
FROM sj
GROUP BY 1, 2
