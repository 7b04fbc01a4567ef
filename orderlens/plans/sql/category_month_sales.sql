WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
)
SELECT k.category_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       k.category_name,
       CAST(sum(lm.quantity) AS BIGINT) AS quantity,
       CAST(sum(lm.net) AS DECIMAL(38,4)) AS net
FROM lm
JOIN o ON o.order_id = lm.order_id
JOIN product_catalog p ON p.product_id = lm.product_id
JOIN product_categories k ON k.category_id = p.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
