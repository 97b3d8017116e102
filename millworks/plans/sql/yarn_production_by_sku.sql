-- Open yarn work orders of plant P40 per planned yarn.
WITH w AS (SELECT trim(yarn_type) yarn_type, trim(yarn_color) yarn_color, qty_ordered, coalesce(qty_done, 0) done FROM work_orders
           WHERE yarn_type IS NOT NULL AND active AND status < '90' AND trim(plant) = 'P40'),
a AS (SELECT yarn_type, yarn_color, sum(qty_ordered) scheduled, sum(done) produced, sum(greatest(qty_ordered - done, 0)) remaining, count(*) lines FROM w GROUP BY ALL)
SELECT s.yarn_type, s.yarn_color, s.planning_group, coalesce(scheduled, 0) scheduled, coalesce(produced, 0) produced,
       coalesce(remaining, 0) remaining, coalesce(lines, 0) lines
FROM (SELECT trim(yarn_type) yarn_type, trim(yarn_color) yarn_color, planning_group FROM yarn_specs WHERE planning_group IS NOT NULL) s
LEFT JOIN a USING (yarn_type, yarn_color)
