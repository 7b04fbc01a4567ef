WITH l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
)
, u AS (
    SELECT k.category_id, k.category_name, p.product_name,
           CAST(sum(lm.quantity) AS BIGINT) AS total_quantity_sold
    FROM lm
    JOIN product_catalog p ON p.product_id = lm.product_id
    JOIN product_categories k ON k.category_id = p.category_id
    GROUP BY 1, 2, 3
)
SELECT category_id, category_name, product_name, total_quantity_sold
FROM u
QUALIFY row_number() OVER (PARTITION BY category_id
        ORDER BY total_quantity_sold DESC NULLS FIRST, product_name ASC) = 1
ORDER BY total_quantity_sold DESC NULLS FIRST
