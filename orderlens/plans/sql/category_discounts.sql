WITH l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
)
SELECT k.category_name,
       CAST(sum(lm.quantity) AS BIGINT) AS total_sales_quantity,
       CAST(sum(lm.net) AS DECIMAL(38,4)) AS gross_sales,
       CAST(sum(lm.disc) AS DECIMAL(38,4)) AS total_discount
FROM lm
JOIN product_catalog p ON p.product_id = lm.product_id
JOIN product_categories k ON k.category_id = p.category_id
GROUP BY 1
