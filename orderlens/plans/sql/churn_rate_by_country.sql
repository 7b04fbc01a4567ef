WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
lo AS (
    SELECT c.customer_id, c.company_name, max(o.order_date) AS last_order_date
    FROM o JOIN c ON c.customer_id = o.customer_id
    GROUP BY 1, 2
), ch AS (
    SELECT lo.*, CASE WHEN lo.last_order_date < CAST(mx.latest - INTERVAL 6 MONTH AS DATE)
                      THEN 'Churn' ELSE 'Active' END AS customer_status
    FROM lo CROSS JOIN (SELECT max(order_date) AS latest FROM o) mx
)
SELECT c.country, count(*) AS customers,
       count(*) FILTER (WHERE ch.customer_status = 'Churn') AS churned,
       CAST(count(*) FILTER (WHERE ch.customer_status = 'Churn') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_share
FROM ch JOIN c ON c.customer_id = ch.customer_id
GROUP BY 1
