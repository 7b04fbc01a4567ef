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
),
lo AS (
    SELECT c.customer_id, c.company_name, max(o.order_date) AS last_order_date
    FROM o JOIN c ON c.customer_id = o.customer_id
    GROUP BY 1, 2
), ch AS (
    SELECT lo.*, CASE WHEN lo.last_order_date < CAST(mx.latest - INTERVAL 6 MONTH AS DATE)
                      THEN 'Churn' ELSE 'Active' END AS customer_status
    FROM lo CROSS JOIN (SELECT max(order_date) AS latest FROM o) mx
),
sj AS (
    SELECT c.customer_id, c.company_name, lm.order_id, lm.quantity, lm.net, lm.disc,
           lm.net - p.unit_price * lm.quantity AS margin,
           date_diff('day', o.order_date, o.shipped_date) AS days
    FROM lm
    JOIN o ON o.order_id = lm.order_id
    JOIN c ON c.customer_id = o.customer_id
    JOIN product_catalog p ON p.product_id = lm.product_id
    WHERE o.shipped_date IS NOT NULL
)
, cr AS (
    SELECT customer_id, CASE WHEN sum(net) >= 10000 THEN 'High Value Customers' WHEN sum(net) BETWEEN 5000 AND 9999 THEN 'Medium Value Customers' ELSE 'Low Value Customers' END AS value_segment, CASE WHEN sum(disc) > 1000 THEN 'Discount Hunter' WHEN sum(disc) BETWEEN 500 AND 1000 THEN 'Occasional Discount User' ELSE 'Non-Discount User' END AS discount_behavior
    FROM sj GROUP BY 1
), fr AS (
    SELECT o.customer_id, count(*) AS order_count FROM o JOIN c ON c.customer_id = o.customer_id GROUP BY 1
), rf AS (
    SELECT customer_id, monetary,
           CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m0 AS VARCHAR) AS rfm_score,
           CASE
        WHEN r IN (1, 2) AND f IN (1, 2) THEN 'Uyuyanlar'
        WHEN r IN (1, 2) AND f IN (3, 4) THEN 'Risk Altında'
        WHEN r IN (1, 2) AND f = 5 THEN 'Kaybedemeyiz'
        WHEN r = 3 AND f IN (1, 2) THEN 'Uykuya Dalma Noktasında'
        WHEN r = 3 AND f = 3 THEN 'Dikkat Gerektirenler'
        WHEN r = 3 AND f IN (4, 5) THEN 'Sadık Müşteriler'
        WHEN r = 4 AND f = 1 THEN 'Umut Verenler'
        WHEN r = 4 AND f IN (2, 3) THEN 'Potansiyel Sadıklar'
        WHEN r = 4 AND f IN (4, 5) THEN 'Sadık Müşteriler'
        WHEN r = 5 AND f = 1 THEN 'Yeni Müşteriler'
        WHEN r = 5 AND f IN (2, 3) THEN 'Potansiyel Sadıklar'
        WHEN r = 5 AND f IN (4, 5) THEN 'Şampiyonlar'
        ELSE 'Diğer' END AS rfm_segment
    FROM (SELECT *, r0 AS r, f0 AS f FROM s)
)
SELECT c.customer_id, c.company_name, fr.order_count, ch.last_order_date, ch.customer_status,
       rf.monetary, rf.rfm_score, rf.rfm_segment, cr.value_segment, cr.discount_behavior
FROM c
LEFT JOIN fr ON fr.customer_id = c.customer_id
LEFT JOIN ch ON ch.customer_id = c.customer_id
LEFT JOIN rf ON rf.customer_id = c.customer_id
LEFT JOIN cr ON cr.customer_id = c.customer_id
