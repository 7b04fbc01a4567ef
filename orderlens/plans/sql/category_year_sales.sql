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
SELECT k.category_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(sum(lm.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(lm.net) AS DECIMAL(38,4)) AS total_revenue
FROM lm
JOIN product_catalog p ON p.product_id = lm.product_id
JOIN product_categories k ON k.category_id = p.category_id
JOIN o ON o.order_id = lm.order_id
GROUP BY 1, 2
