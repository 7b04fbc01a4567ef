WITH l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
)
SELECT s.company_name AS supplier_name,
       CAST(sum(lm.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(lm.gross) AS DECIMAL(38,2)) AS total_revenue
FROM lm
JOIN product_catalog p ON p.product_id = lm.product_id
JOIN product_suppliers s ON s.supplier_id = p.supplier_id
GROUP BY s.company_name
