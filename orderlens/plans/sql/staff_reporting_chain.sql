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
)
SELECT * FROM chain
