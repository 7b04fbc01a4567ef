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
SELECT o.employee_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders,
       CAST(sum(lm.net) AS DECIMAL(38,4)) AS net
FROM o
JOIN staff_members e ON e.employee_id = o.employee_id
LEFT JOIN lm ON lm.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
