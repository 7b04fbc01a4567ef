WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT
    count(*)::BIGINT AS line_rows,
    count(DISTINCT order_id)::BIGINT AS order_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(unit_price * quantity)::DECIMAL(38, 2) AS total_gross,
    sum(unit_price * quantity * (1 - discount))::DECIMAL(38, 4) AS total_net,
    sum(unit_price * quantity * discount)::DECIMAL(38, 4) AS total_discount
FROM lines
