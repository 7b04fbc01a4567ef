WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
, v AS (
    SELECT DISTINCT * FROM sales_orders
), lo AS (
    SELECT l.loaded_at, o.order_date
    FROM (SELECT DISTINCT * FROM order_lines) l JOIN o USING (order_id)
), d AS (
    SELECT 'sales_orders' AS table_name, order_date,
           date_diff('day', order_date, CAST(loaded_at AS DATE)) AS delay
    FROM v WHERE order_date IS NOT NULL
    UNION ALL
    SELECT 'order_lines', order_date, date_diff('day', order_date, CAST(loaded_at AS DATE))
    FROM lo WHERE order_date IS NOT NULL
)
SELECT table_name, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE delay > 7) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1, 2
