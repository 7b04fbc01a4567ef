SELECT 'order_lines' AS table_name, CASE WHEN order_id IS NULL OR product_id IS NULL THEN NULL ELSE CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) END AS key_text, count(*) AS rows
FROM order_lines GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, CASE WHEN order_id IS NULL THEN NULL ELSE CAST(order_id AS VARCHAR) END AS key_text, count(*) AS rows
FROM sales_orders GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, CASE WHEN customer_id IS NULL THEN NULL ELSE rtrim(customer_id) END AS key_text, count(*) AS rows
FROM customer_accounts GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
UNION ALL
SELECT 'product_catalog' AS table_name, CASE WHEN product_id IS NULL THEN NULL ELSE CAST(product_id AS VARCHAR) END AS key_text, count(*) AS rows
FROM product_catalog GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
UNION ALL
SELECT 'product_categories' AS table_name, CASE WHEN category_id IS NULL THEN NULL ELSE CAST(category_id AS VARCHAR) END AS key_text, count(*) AS rows
FROM product_categories GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
UNION ALL
SELECT 'staff_members' AS table_name, CASE WHEN employee_id IS NULL THEN NULL ELSE CAST(employee_id AS VARCHAR) END AS key_text, count(*) AS rows
FROM staff_members GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
UNION ALL
SELECT 'product_suppliers' AS table_name, CASE WHEN supplier_id IS NULL THEN NULL ELSE CAST(supplier_id AS VARCHAR) END AS key_text, count(*) AS rows
FROM product_suppliers GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
UNION ALL
SELECT 'freight_carriers' AS table_name, CASE WHEN shipper_id IS NULL THEN NULL ELSE CAST(shipper_id AS VARCHAR) END AS key_text, count(*) AS rows
FROM freight_carriers GROUP BY 2 HAVING count(*) > 1 OR key_text IS NULL
