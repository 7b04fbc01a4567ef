SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type, non_null_rows FROM (
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(order_id) AS non_null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(product_id) AS non_null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, 3 AS position, 'decimal(12,2)' AS data_type, count(unit_price) AS non_null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 4 AS position, 'int' AS data_type, count(quantity) AS non_null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount' AS column_name, 5 AS position, 'decimal(3,2)' AS data_type, count(discount) AS non_null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'loaded_at' AS column_name, 6 AS position, 'timestamp' AS data_type, count(loaded_at) AS non_null_rows FROM order_lines
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(order_id) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, 2 AS position, 'string' AS data_type, count(customer_id) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'employee_id' AS column_name, 3 AS position, 'bigint' AS data_type, count(employee_id) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, 4 AS position, 'date' AS data_type, count(order_date) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'required_date' AS column_name, 5 AS position, 'date' AS data_type, count(required_date) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'shipped_date' AS column_name, 6 AS position, 'date' AS data_type, count(shipped_date) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_via' AS column_name, 7 AS position, 'bigint' AS data_type, count(ship_via) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'freight' AS column_name, 8 AS position, 'decimal(12,2)' AS data_type, count(freight) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_name' AS column_name, 9 AS position, 'string' AS data_type, count(ship_name) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_address' AS column_name, 10 AS position, 'string' AS data_type, count(ship_address) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_city' AS column_name, 11 AS position, 'string' AS data_type, count(ship_city) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_region' AS column_name, 12 AS position, 'string' AS data_type, count(ship_region) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_postal_code' AS column_name, 13 AS position, 'string' AS data_type, count(ship_postal_code) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_country' AS column_name, 14 AS position, 'string' AS data_type, count(ship_country) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'loaded_at' AS column_name, 15 AS position, 'timestamp' AS data_type, count(loaded_at) AS non_null_rows FROM sales_orders
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, 1 AS position, 'string' AS data_type, count(customer_id) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'company_name' AS column_name, 2 AS position, 'string' AS data_type, count(company_name) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'contact_name' AS column_name, 3 AS position, 'string' AS data_type, count(contact_name) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'contact_title' AS column_name, 4 AS position, 'string' AS data_type, count(contact_title) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'address' AS column_name, 5 AS position, 'string' AS data_type, count(address) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'city' AS column_name, 6 AS position, 'string' AS data_type, count(city) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'region' AS column_name, 7 AS position, 'string' AS data_type, count(region) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'postal_code' AS column_name, 8 AS position, 'string' AS data_type, count(postal_code) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'country' AS column_name, 9 AS position, 'string' AS data_type, count(country) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'phone' AS column_name, 10 AS position, 'string' AS data_type, count(phone) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'fax' AS column_name, 11 AS position, 'string' AS data_type, count(fax) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'updated_at' AS column_name, 12 AS position, 'timestamp' AS data_type, count(updated_at) AS non_null_rows FROM customer_accounts
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(product_id) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name' AS column_name, 2 AS position, 'string' AS data_type, count(product_name) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'supplier_id' AS column_name, 3 AS position, 'bigint' AS data_type, count(supplier_id) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'category_id' AS column_name, 4 AS position, 'bigint' AS data_type, count(category_id) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'quantity_per_unit' AS column_name, 5 AS position, 'string' AS data_type, count(quantity_per_unit) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'unit_price' AS column_name, 6 AS position, 'decimal(12,2)' AS data_type, count(unit_price) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'units_in_stock' AS column_name, 7 AS position, 'int' AS data_type, count(units_in_stock) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'units_on_order' AS column_name, 8 AS position, 'int' AS data_type, count(units_on_order) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'reorder_level' AS column_name, 9 AS position, 'int' AS data_type, count(reorder_level) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'discontinued' AS column_name, 10 AS position, 'int' AS data_type, count(discontinued) AS non_null_rows FROM product_catalog
UNION ALL
SELECT 'product_suppliers' AS table_name, 'supplier_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(supplier_id) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'company_name' AS column_name, 2 AS position, 'string' AS data_type, count(company_name) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'contact_name' AS column_name, 3 AS position, 'string' AS data_type, count(contact_name) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'contact_title' AS column_name, 4 AS position, 'string' AS data_type, count(contact_title) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'address' AS column_name, 5 AS position, 'string' AS data_type, count(address) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'city' AS column_name, 6 AS position, 'string' AS data_type, count(city) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'region' AS column_name, 7 AS position, 'string' AS data_type, count(region) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'postal_code' AS column_name, 8 AS position, 'string' AS data_type, count(postal_code) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'country' AS column_name, 9 AS position, 'string' AS data_type, count(country) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'phone' AS column_name, 10 AS position, 'string' AS data_type, count(phone) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'fax' AS column_name, 11 AS position, 'string' AS data_type, count(fax) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_suppliers' AS table_name, 'home_page' AS column_name, 12 AS position, 'string' AS data_type, count(home_page) AS non_null_rows FROM product_suppliers
UNION ALL
SELECT 'product_categories' AS table_name, 'category_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(category_id) AS non_null_rows FROM product_categories
UNION ALL
SELECT 'product_categories' AS table_name, 'category_name' AS column_name, 2 AS position, 'string' AS data_type, count(category_name) AS non_null_rows FROM product_categories
UNION ALL
SELECT 'product_categories' AS table_name, 'description' AS column_name, 3 AS position, 'string' AS data_type, count(description) AS non_null_rows FROM product_categories
UNION ALL
SELECT 'product_categories' AS table_name, 'picture' AS column_name, 4 AS position, 'binary' AS data_type, count(picture) AS non_null_rows FROM product_categories
UNION ALL
SELECT 'staff_members' AS table_name, 'employee_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(employee_id) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'last_name' AS column_name, 2 AS position, 'string' AS data_type, count(last_name) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'first_name' AS column_name, 3 AS position, 'string' AS data_type, count(first_name) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'title' AS column_name, 4 AS position, 'string' AS data_type, count(title) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'title_of_courtesy' AS column_name, 5 AS position, 'string' AS data_type, count(title_of_courtesy) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'birth_date' AS column_name, 6 AS position, 'date' AS data_type, count(birth_date) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'hire_date' AS column_name, 7 AS position, 'date' AS data_type, count(hire_date) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'address' AS column_name, 8 AS position, 'string' AS data_type, count(address) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'city' AS column_name, 9 AS position, 'string' AS data_type, count(city) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'region' AS column_name, 10 AS position, 'string' AS data_type, count(region) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'postal_code' AS column_name, 11 AS position, 'string' AS data_type, count(postal_code) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'country' AS column_name, 12 AS position, 'string' AS data_type, count(country) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'home_phone' AS column_name, 13 AS position, 'string' AS data_type, count(home_phone) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'extension' AS column_name, 14 AS position, 'string' AS data_type, count(extension) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'photo' AS column_name, 15 AS position, 'binary' AS data_type, count(photo) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'notes' AS column_name, 16 AS position, 'string' AS data_type, count(notes) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'reports_to' AS column_name, 17 AS position, 'bigint' AS data_type, count(reports_to) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'staff_members' AS table_name, 'photo_path' AS column_name, 18 AS position, 'string' AS data_type, count(photo_path) AS non_null_rows FROM staff_members
UNION ALL
SELECT 'freight_carriers' AS table_name, 'shipper_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(shipper_id) AS non_null_rows FROM freight_carriers
UNION ALL
SELECT 'freight_carriers' AS table_name, 'company_name' AS column_name, 2 AS position, 'string' AS data_type, count(company_name) AS non_null_rows FROM freight_carriers
UNION ALL
SELECT 'freight_carriers' AS table_name, 'phone' AS column_name, 3 AS position, 'string' AS data_type, count(phone) AS non_null_rows FROM freight_carriers
UNION ALL
SELECT 'dump_lines' AS table_name, 'line_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(line_id) AS non_null_rows FROM dump_lines
UNION ALL
SELECT 'dump_lines' AS table_name, 'file_name' AS column_name, 2 AS position, 'string' AS data_type, count(file_name) AS non_null_rows FROM dump_lines
UNION ALL
SELECT 'dump_lines' AS table_name, 'line_no' AS column_name, 3 AS position, 'int' AS data_type, count(line_no) AS non_null_rows FROM dump_lines
UNION ALL
SELECT 'dump_lines' AS table_name, 'line' AS column_name, 4 AS position, 'string' AS data_type, count(line) AS non_null_rows FROM dump_lines
)
