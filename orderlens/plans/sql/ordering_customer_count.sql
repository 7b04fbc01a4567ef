SELECT count(*) AS total_customers
FROM (SELECT DISTINCT customer_id FROM customer_accounts) a
WHERE EXISTS (SELECT 1 FROM sales_orders s WHERE rtrim(s.customer_id) = a.customer_id)
