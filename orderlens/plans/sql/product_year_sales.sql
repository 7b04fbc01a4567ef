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
SELECT k.category_name, p.product_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
       p.product_name,
       CAST(sum(lm.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(lm.gross) AS DECIMAL(38,2)) AS gross,
       CAST(sum(lm.net) AS DECIMAL(38,4)) AS net,
       CAST(sum(lm.net - p.unit_price * lm.quantity) AS DECIMAL(38,4)) AS margin_over_list
FROM lm
JOIN o ON o.order_id = lm.order_id
JOIN product_catalog p ON p.product_id = lm.product_id
LEFT JOIN product_categories k ON k.category_id = p.category_id
GROUP BY 1, 2, 3, 4
