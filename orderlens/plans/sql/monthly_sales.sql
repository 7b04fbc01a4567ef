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
SELECT rpad(strftime(o.order_date, '%B'), 9, ' ') AS month,
       CAST(sum(lm.gross) AS DECIMAL(38,2)) AS total_gross_sales
FROM lm JOIN o USING (order_id)
GROUP BY 1
