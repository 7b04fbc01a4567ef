WITH waiting AS (
    SELECT order_id, order_date FROM (
        SELECT * FROM sales_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
    WHERE shipped_date IS NULL
), wanted AS (
    SELECT order_id, product_id, order_date, sum(quantity) AS units_wanted
    FROM (SELECT DISTINCT * FROM order_lines) JOIN waiting USING (order_id)
    GROUP BY ALL HAVING sum(quantity) > 0
), shared AS (
    SELECT order_id, product_id, units_wanted, least(units_wanted, greatest(0,
        greatest(coalesce(units_in_stock, 0), 0) - coalesce(sum(units_wanted) OVER (
            PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS units_from_stock
    FROM wanted LEFT JOIN product_catalog USING (product_id)
)
SELECT order_id, product_id, units_wanted::BIGINT AS units_wanted,
       units_from_stock::BIGINT AS units_from_stock,
       (units_wanted - units_from_stock)::BIGINT AS units_short,
       max(units_wanted - units_from_stock) OVER (PARTITION BY order_id) = 0 AS order_ready
FROM shared
