WITH o AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
t AS (
    SELECT ship_via, shipped_date IS NOT NULL AS shipped,
           date_diff('day', order_date, coalesce(shipped_date,
               (SELECT greatest(max(order_date), max(shipped_date)) FROM o))) AS days
    FROM o WHERE order_date IS NOT NULL
),
d AS (
    SELECT a.ship_via, a.days, a.shipped,
           (SELECT count(*) FROM t b WHERE b.ship_via = a.ship_via AND b.days >= a.days) AS waiting
    FROM (
        SELECT ship_via, days, count(*) AS shipped FROM t WHERE shipped AND days >= 0 GROUP BY 1, 2
    ) a
)
SELECT f.shipper_id, f.company_name, d.days, d.waiting, d.shipped,
       product(1 - d.shipped / d.waiting) OVER (PARTITION BY d.ship_via ORDER BY d.days) AS share_waiting
FROM d JOIN freight_carriers f ON f.shipper_id = d.ship_via
