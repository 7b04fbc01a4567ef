WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
, a AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), co AS (
    SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1
), sz AS (
    SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1
)
SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(sz.cohort_size) AS cohort_size
FROM a JOIN co USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2
