WITH loads AS (
    SELECT loaded_at FROM order_lines UNION ALL SELECT loaded_at FROM sales_orders
), closes AS (
    SELECT last_day(month)::DATE AS closed_on
    FROM (SELECT unnest(generate_series(
        date_trunc('month', min(loaded_at)::TIMESTAMP), date_trunc('month', max(loaded_at)::TIMESTAMP),
        INTERVAL 1 MONTH)) AS month FROM loads)
), states AS (
    SELECT closed_on, order_id, order_date
    FROM closes JOIN sales_orders ON loaded_at::DATE <= closed_on
    QUALIFY row_number() OVER (PARTITION BY closed_on, order_id ORDER BY loaded_at DESC) = 1
), lines AS (SELECT DISTINCT * FROM order_lines), nets AS (
    SELECT closed_on, order_id, sum(unit_price * quantity * (1 - discount)) AS net
    FROM closes JOIN lines ON loaded_at::DATE <= closed_on GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS sales_month, closed_on,
       count(*) AS orders, sum(net)::DECIMAL(38, 4) AS net
FROM states LEFT JOIN nets USING (closed_on, order_id)
WHERE order_date IS NOT NULL GROUP BY ALL
