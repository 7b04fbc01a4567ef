WITH o AS (
    SELECT * REPLACE (rtrim(customer_id, ' ') AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
p AS (
    SELECT DISTINCT customer_id, order_date FROM o
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM o
),
due AS (
    SELECT l.order_date, min(days.day) AS alert_date
    FROM (SELECT DISTINCT order_date FROM p) l
    JOIN days ON l.order_date < CAST(days.day - INTERVAL 6 MONTH AS DATE)
    GROUP BY 1
)
SELECT p.customer_id, p.order_date AS last_order_date, due.alert_date,
       min(q.order_date) AS returned_on
FROM p
JOIN due ON due.order_date = p.order_date
LEFT JOIN p q ON q.customer_id = p.customer_id AND q.order_date > p.order_date
GROUP BY 1, 2, 3
HAVING min(q.order_date) IS NULL OR min(q.order_date) > due.alert_date
