SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS null_rows FROM order_lines
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM sales_orders
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'company_name' AS column_name, count(*) FILTER (WHERE company_name IS NULL) AS null_rows FROM customer_accounts
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'discontinued' AS column_name, count(*) FILTER (WHERE discontinued IS NULL) AS null_rows FROM product_catalog
UNION ALL
SELECT 'product_categories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_rows FROM product_categories
UNION ALL
SELECT 'product_categories' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL) AS null_rows FROM product_categories
UNION ALL
SELECT 'staff_members' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL) AS null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_rows FROM staff_members
UNION ALL
SELECT 'product_suppliers' AS table_name, 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL) AS null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'company_name' AS column_name, count(*) FILTER (WHERE company_name IS NULL) AS null_rows FROM product_suppliers
UNION ALL
SELECT 'freight_carriers' AS table_name, 'shipper_id' AS column_name, count(*) FILTER (WHERE shipper_id IS NULL) AS null_rows FROM freight_carriers
UNION ALL
SELECT 'freight_carriers' AS table_name, 'company_name' AS column_name, count(*) FILTER (WHERE company_name IS NULL) AS null_rows FROM freight_carriers
