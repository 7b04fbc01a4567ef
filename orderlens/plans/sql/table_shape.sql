SELECT 'order_lines' AS table_name, count(*) AS row_count, CAST(6 AS INTEGER) AS column_count FROM order_lines
UNION ALL
SELECT 'sales_orders' AS table_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count FROM sales_orders
UNION ALL
SELECT 'customer_accounts' AS table_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count FROM customer_accounts
UNION ALL
SELECT 'product_catalog' AS table_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count FROM product_catalog
UNION ALL
SELECT 'product_suppliers' AS table_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count FROM product_suppliers
UNION ALL
SELECT 'product_categories' AS table_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count FROM product_categories
UNION ALL
SELECT 'staff_members' AS table_name, count(*) AS row_count, CAST(18 AS INTEGER) AS column_count FROM staff_members
UNION ALL
SELECT 'freight_carriers' AS table_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count FROM freight_carriers
UNION ALL
SELECT 'dump_lines' AS table_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count FROM dump_lines
