WITH RECURSIVE e AS (
    SELECT employee_id AS child, reports_to AS parent FROM staff_members
    WHERE employee_id IS NOT NULL
      AND reports_to IN (SELECT employee_id FROM staff_members WHERE employee_id IS NOT NULL)
), walk(employee_id, manager_id, depth, path) AS (
    SELECT child, parent, 1, [child, parent] FROM e
    UNION ALL
    SELECT w.employee_id, e.parent, w.depth + 1, list_append(w.path, e.parent)
    FROM walk w JOIN e ON e.child = w.manager_id
    WHERE NOT list_contains(w.path[2:], e.parent)
), chain AS (
    SELECT employee_id, manager_id, CAST(min(depth) AS INTEGER) AS depth
    FROM walk GROUP BY 1, 2
), o AS (
    SELECT * REPLACE (rtrim(customer_id) AS customer_id) FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), l AS (
    SELECT DISTINCT * FROM order_lines
), lm AS (
    SELECT *, unit_price * quantity AS gross,
           unit_price * quantity * (1 - discount) AS net,
           unit_price * quantity * discount AS disc
    FROM l
), mem AS (
    SELECT DISTINCT member, leader FROM (
        SELECT employee_id AS member, manager_id AS leader FROM chain
        UNION ALL
        SELECT employee_id, employee_id FROM staff_members WHERE employee_id IS NOT NULL
    )
), ot AS (
    SELECT o.order_id, o.employee_id, sum(lm.net) AS net
    FROM o JOIN lm USING (order_id)
    GROUP BY 1, 2
)
SELECT mem.leader AS employee_id, CAST(count(DISTINCT mem.member) AS INTEGER) AS team_size,
       count(DISTINCT ot.order_id) AS team_orders, CAST(sum(ot.net) AS DECIMAL(38,4)) AS team_net
FROM mem LEFT JOIN ot ON ot.employee_id = mem.member
GROUP BY 1
