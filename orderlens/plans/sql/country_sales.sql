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
SELECT o.ship_country,
       CAST(sum(lm.quantity) AS BIGINT) AS quantity,
       CAST(sum(lm.net) AS DECIMAL(38,4)) AS net,
       count(DISTINCT o.order_id) AS order_count
FROM lm JOIN o USING (order_id)
GROUP BY 1
