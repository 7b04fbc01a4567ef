WITH newest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)
SELECT
    l.*,
    o.order_date,
    o.ship_country,
    CASE WHEN rtrim(o.customer_id, ' ') IN (SELECT customer_id FROM customer_accounts)
         THEN rtrim(o.customer_id, ' ') END AS customer_id,
    CASE WHEN o.employee_id IN (SELECT employee_id FROM staff_members) THEN o.employee_id END AS employee_id,
    CASE WHEN o.ship_via IN (SELECT shipper_id FROM freight_carriers) THEN o.ship_via END AS shipper_id,
    CASE WHEN p.supplier_id IN (SELECT supplier_id FROM product_suppliers) THEN p.supplier_id END AS supplier_id,
    CASE WHEN p.category_id IN (SELECT category_id FROM product_categories) THEN p.category_id END AS category_id,
    (l.unit_price * l.quantity)::DECIMAL(38, 2) AS gross,
    (l.unit_price * l.quantity * l.discount)::DECIMAL(38, 4) AS discount_amount,
    (l.unit_price * l.quantity * (1 - l.discount))::DECIMAL(38, 4) AS net
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN newest o ON o.order_id = l.order_id
LEFT JOIN product_catalog p ON p.product_id = l.product_id
