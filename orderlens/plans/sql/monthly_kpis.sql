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
, j AS (
    SELECT lm.*, o.customer_id, o.freight, CAST(date_trunc('month', o.order_date) AS DATE) AS month
    FROM lm JOIN o USING (order_id)
    WHERE o.order_date IS NOT NULL
), f AS (
    SELECT month, CAST(sum(freight) AS DECIMAL(38,2)) AS freight
    FROM (SELECT DISTINCT order_id, month, freight FROM j) GROUP BY month
)
SELECT j.month,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross,
       CAST(sum(net) AS DECIMAL(38,4)) AS net,
       CAST(sum(disc) AS DECIMAL(38,4)) AS discount_amount,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       any_value(f.freight) AS freight
FROM j JOIN f USING (month)
GROUP BY j.month
