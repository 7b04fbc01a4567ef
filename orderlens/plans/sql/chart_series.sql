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
)
, u AS (
    SELECT k.category_id, k.category_name, p.product_name,
           CAST(sum(lm.quantity) AS BIGINT) AS total_quantity_sold
    FROM lm JOIN product_catalog p ON p.product_id = lm.product_id
    JOIN product_categories k ON k.category_id = p.category_id
    GROUP BY 1, 2, 3
), best AS (
    SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY category_id
        ORDER BY total_quantity_sold DESC NULLS FIRST, product_name) = 1
), top AS (
    SELECT c.customer_id, c.company_name, count(*) AS total_orders, sum(lm.net) AS total_spent
    FROM lm JOIN o ON o.order_id = lm.order_id JOIN c ON c.customer_id = o.customer_id
    GROUP BY 1, 2
    ORDER BY total_spent DESC NULLS FIRST, customer_id LIMIT 10
), bars AS (
    SELECT 'best_sellers' AS chart, product_name AS label, category_name AS hue,
           CAST(total_quantity_sold AS DOUBLE) AS v FROM best
    UNION ALL
    SELECT 'top_orders', company_name, NULL, CAST(total_orders AS DOUBLE) FROM top
    UNION ALL
    SELECT 'top_spent', company_name, NULL, CAST(total_spent AS DOUBLE) FROM top
)
SELECT chart, label, hue, avg(v) AS value, CAST(CAST(trunc(avg(v)) AS BIGINT) AS VARCHAR) AS caption
FROM bars GROUP BY 1, 2, 3
