WITH o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
),
j AS (
    SELECT lm.*, o.customer_id, o.employee_id, o.freight, p.supplier_id
    FROM lm
    JOIN o ON o.order_id = lm.order_id
    JOIN product_catalog p ON p.product_id = lm.product_id
    JOIN c ON c.customer_id = o.customer_id
    JOIN staff_members e ON e.employee_id = o.employee_id
)
SELECT CAST(sum(gross) AS DECIMAL(38,2)) AS total_gross_sales,
       CAST(sum(net) AS DECIMAL(38,4)) AS total_net_sales,
       count(DISTINCT employee_id) AS total_employees,
       CAST(sum(quantity) AS BIGINT) AS total_sales_quantity,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       CAST(sum(disc) AS DECIMAL(38,4)) AS total_discount_amount,
       CAST(sum(freight) AS DECIMAL(38,2)) AS total_freight,
       count(DISTINCT supplier_id) AS total_suppliers
FROM j
