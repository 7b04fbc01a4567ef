SELECT 'customer_accounts' AS table_name, 'company_name' AS column_name,
       count(*) FILTER (WHERE length(rtrim(company_name)) > 40) AS over_limit_rows,
       CAST(max(length(rtrim(company_name))) FILTER (WHERE length(rtrim(company_name)) > 40) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'contact_name' AS column_name,
       count(*) FILTER (WHERE length(rtrim(contact_name)) > 30) AS over_limit_rows,
       CAST(max(length(rtrim(contact_name))) FILTER (WHERE length(rtrim(contact_name)) > 30) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'contact_title' AS column_name,
       count(*) FILTER (WHERE length(rtrim(contact_title)) > 30) AS over_limit_rows,
       CAST(max(length(rtrim(contact_title))) FILTER (WHERE length(rtrim(contact_title)) > 30) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'address' AS column_name,
       count(*) FILTER (WHERE length(rtrim(address)) > 60) AS over_limit_rows,
       CAST(max(length(rtrim(address))) FILTER (WHERE length(rtrim(address)) > 60) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'city' AS column_name,
       count(*) FILTER (WHERE length(rtrim(city)) > 15) AS over_limit_rows,
       CAST(max(length(rtrim(city))) FILTER (WHERE length(rtrim(city)) > 15) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'region' AS column_name,
       count(*) FILTER (WHERE length(rtrim(region)) > 15) AS over_limit_rows,
       CAST(max(length(rtrim(region))) FILTER (WHERE length(rtrim(region)) > 15) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'postal_code' AS column_name,
       count(*) FILTER (WHERE length(rtrim(postal_code)) > 10) AS over_limit_rows,
       CAST(max(length(rtrim(postal_code))) FILTER (WHERE length(rtrim(postal_code)) > 10) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'country' AS column_name,
       count(*) FILTER (WHERE length(rtrim(country)) > 15) AS over_limit_rows,
       CAST(max(length(rtrim(country))) FILTER (WHERE length(rtrim(country)) > 15) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'phone' AS column_name,
       count(*) FILTER (WHERE length(rtrim(phone)) > 24) AS over_limit_rows,
       CAST(max(length(rtrim(phone))) FILTER (WHERE length(rtrim(phone)) > 24) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'fax' AS column_name,
       count(*) FILTER (WHERE length(rtrim(fax)) > 24) AS over_limit_rows,
       CAST(max(length(rtrim(fax))) FILTER (WHERE length(rtrim(fax)) > 24) AS INTEGER) AS max_length
FROM customer_accounts
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_name' AS column_name,
       count(*) FILTER (WHERE length(rtrim(ship_name)) > 40) AS over_limit_rows,
       CAST(max(length(rtrim(ship_name))) FILTER (WHERE length(rtrim(ship_name)) > 40) AS INTEGER) AS max_length
FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_address' AS column_name,
       count(*) FILTER (WHERE length(rtrim(ship_address)) > 60) AS over_limit_rows,
       CAST(max(length(rtrim(ship_address))) FILTER (WHERE length(rtrim(ship_address)) > 60) AS INTEGER) AS max_length
FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_city' AS column_name,
       count(*) FILTER (WHERE length(rtrim(ship_city)) > 15) AS over_limit_rows,
       CAST(max(length(rtrim(ship_city))) FILTER (WHERE length(rtrim(ship_city)) > 15) AS INTEGER) AS max_length
FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_region' AS column_name,
       count(*) FILTER (WHERE length(rtrim(ship_region)) > 15) AS over_limit_rows,
       CAST(max(length(rtrim(ship_region))) FILTER (WHERE length(rtrim(ship_region)) > 15) AS INTEGER) AS max_length
FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_postal_code' AS column_name,
       count(*) FILTER (WHERE length(rtrim(ship_postal_code)) > 10) AS over_limit_rows,
       CAST(max(length(rtrim(ship_postal_code))) FILTER (WHERE length(rtrim(ship_postal_code)) > 10) AS INTEGER) AS max_length
FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ship_country' AS column_name,
       count(*) FILTER (WHERE length(rtrim(ship_country)) > 15) AS over_limit_rows,
       CAST(max(length(rtrim(ship_country))) FILTER (WHERE length(rtrim(ship_country)) > 15) AS INTEGER) AS max_length
FROM sales_orders
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name' AS column_name,
       count(*) FILTER (WHERE length(rtrim(product_name)) > 40) AS over_limit_rows,
       CAST(max(length(rtrim(product_name))) FILTER (WHERE length(rtrim(product_name)) > 40) AS INTEGER) AS max_length
FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'quantity_per_unit' AS column_name,
       count(*) FILTER (WHERE length(rtrim(quantity_per_unit)) > 20) AS over_limit_rows,
       CAST(max(length(rtrim(quantity_per_unit))) FILTER (WHERE length(rtrim(quantity_per_unit)) > 20) AS INTEGER) AS max_length
FROM product_catalog
