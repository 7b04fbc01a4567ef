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
h AS (
    SELECT c.customer_id, c.company_name,
           CAST(date_diff('day', max(o.order_date), DATE '2025-01-01') AS INTEGER) AS recency,
           count(*) AS frequency
    FROM o JOIN c ON c.customer_id = o.customer_id
    GROUP BY 1, 2
), mo AS (
    SELECT o.customer_id, CAST(sum(lm.net) AS DECIMAL(38,4)) AS monetary
    FROM lm JOIN o ON o.order_id = lm.order_id JOIN c ON c.customer_id = o.customer_id
    GROUP BY 1
), b AS (
    SELECT h.*, mo.monetary FROM h JOIN mo USING (customer_id)
), s AS (
    SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency ASC NULLS LAST, customer_id) AS INTEGER) AS r0,
        CAST(ntile(5) OVER (ORDER BY frequency DESC NULLS FIRST, customer_id) AS INTEGER) AS f0,
        CAST(ntile(5) OVER (ORDER BY monetary DESC NULLS FIRST, customer_id) AS INTEGER) AS m0
    FROM b
)
SELECT customer_id, recency, frequency, monetary, r0 AS r_score, f0 AS f_score, m0 AS m_score,
       CAST(r0 AS VARCHAR) || CAST(f0 AS VARCHAR) || CAST(m0 AS VARCHAR) AS rfm_score
FROM s
