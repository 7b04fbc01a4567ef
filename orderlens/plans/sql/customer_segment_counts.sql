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
, cr AS (
    SELECT customer_id, CAST(sum(net) AS DECIMAL(38,4)) AS total_spent,
           CASE WHEN sum(net) >= 10000 THEN 'High Value Customers' WHEN sum(net) BETWEEN 5000 AND 9999 THEN 'Medium Value Customers' ELSE 'Low Value Customers' END AS customer_segment, CASE WHEN sum(disc) > 1000 THEN 'Discount Hunter' WHEN sum(disc) BETWEEN 500 AND 1000 THEN 'Occasional Discount User' ELSE 'Non-Discount User' END AS discount_behavior
    FROM sj GROUP BY 1
)
SELECT customer_segment, discount_behavior, count(*) AS customers,
       CAST(sum(total_spent) AS DECIMAL(38,4)) AS total_spent
FROM cr GROUP BY 1, 2
