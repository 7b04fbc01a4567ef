SELECT
    rtrim(customer_id) AS customer_id,
    count(DISTINCT order_id)::BIGINT AS order_count,
    max(order_date) AS last_order_date
FROM sales_orders
WHERE customer_id IS NOT NULL
GROUP BY rtrim(customer_id)
