SELECT 'line_order' AS relation,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_rows
FROM (SELECT order_id AS ref FROM order_lines) ch LEFT JOIN (SELECT DISTINCT order_id AS k FROM sales_orders) p ON p.k = ch.ref
UNION ALL
SELECT 'line_product' AS relation,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_rows
FROM (SELECT product_id AS ref FROM order_lines) ch LEFT JOIN (SELECT DISTINCT product_id AS k FROM product_catalog) p ON p.k = ch.ref
UNION ALL
SELECT 'order_customer' AS relation,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_rows
FROM (SELECT rtrim(customer_id) AS ref FROM sales_orders) ch LEFT JOIN (SELECT DISTINCT customer_id AS k FROM customer_accounts) p ON p.k = ch.ref
UNION ALL
SELECT 'order_employee' AS relation,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_rows
FROM (SELECT employee_id AS ref FROM sales_orders) ch LEFT JOIN (SELECT DISTINCT employee_id AS k FROM staff_members) p ON p.k = ch.ref
UNION ALL
SELECT 'order_carrier' AS relation,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_rows
FROM (SELECT ship_via AS ref FROM sales_orders) ch LEFT JOIN (SELECT DISTINCT shipper_id AS k FROM freight_carriers) p ON p.k = ch.ref
UNION ALL
SELECT 'product_supplier' AS relation,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_rows
FROM (SELECT supplier_id AS ref FROM product_catalog) ch LEFT JOIN (SELECT DISTINCT supplier_id AS k FROM product_suppliers) p ON p.k = ch.ref
UNION ALL
SELECT 'product_category' AS relation,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_rows
FROM (SELECT category_id AS ref FROM product_catalog) ch LEFT JOIN (SELECT DISTINCT category_id AS k FROM product_categories) p ON p.k = ch.ref
