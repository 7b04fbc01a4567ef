WITH l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
)
SELECT k.category_name,
       100.0 * CAST(sum(lm.quantity) AS DOUBLE)
             / CAST((SELECT sum(quantity) FROM l) AS DOUBLE) AS category_percentage
FROM lm
JOIN product_catalog p ON p.product_id = lm.product_id
JOIN product_categories k ON k.category_id = p.category_id
GROUP BY 1
