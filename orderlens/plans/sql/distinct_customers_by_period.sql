WITH o AS (
    SELECT date_trunc('month', order_date)::DATE AS month, rtrim(customer_id, ' ') AS customer_id
    FROM (
        SELECT * FROM sales_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
    )
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
),
ends AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM o
)
SELECT ends.month, s.months, count(DISTINCT o.customer_id) AS customers
FROM ends
CROSS JOIN (VALUES (1), (3), (12)) s(months)
JOIN o ON o.month <= ends.month AND o.month > ends.month - to_months(s.months)
GROUP BY 1, 2
