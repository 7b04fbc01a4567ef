WITH l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
)
SELECT k.category_id, k.category_name,
       count(DISTINCT lm.order_id) AS order_count,
       CAST(sum(lm.gross) AS DECIMAL(38,2)) AS total_gross_sales
FROM lm
JOIN product_catalog p ON p.product_id = lm.product_id
JOIN product_categories k ON k.category_id = p.category_id
GROUP BY 1, 2
