WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT c.customer_id, count(DISTINCT o.order_id) AS frequency
FROM o JOIN c ON c.customer_id = o.customer_id
GROUP BY 1
