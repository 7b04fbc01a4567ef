WITH newest AS (
    SELECT order_id, arg_max(struct_pack(d := order_date), loaded_at).d AS order_date
    FROM sales_orders
    GROUP BY order_id
)
SELECT
    n.order_date,
    count(*)::BIGINT AS line_rows,
    sum(l.quantity)::BIGINT AS quantity,
    sum(l.unit_price * l.quantity * (1 - l.discount))::DECIMAL(38, 4) AS net
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN newest n USING (order_id)
WHERE n.order_date IS NOT NULL
GROUP BY n.order_date
