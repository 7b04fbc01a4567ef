WITH order_lines_dedupe AS (SELECT DISTINCT * FROM order_lines),
sales_orders_current AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
SELECT c.category_name,
       year(o.order_date) AS order_year,
       count(DISTINCT o.order_id) AS orders,
       sum(l.quantity) AS units,
       sum(l.unit_price * l.quantity * (1 - l.discount)) AS net_sales
FROM order_lines_dedupe l
JOIN sales_orders_current o ON o.order_id = l.order_id
JOIN product_catalog p ON p.product_id = l.product_id
JOIN product_categories c ON c.category_id = p.category_id
GROUP BY c.category_name, year(o.order_date)
