-- Per greige style and plant, the smallest style name and machine among approved active specs.
SELECT trim(p.greige_style) AS greige_style, m.plant, min(p.style_name) AS style_name, min(trim(p.machine_id)) AS machine_id
FROM products p JOIN machines m ON trim(m.machine_id) = trim(p.machine_id)
WHERE p.spec_status = 'APPROVED' AND p.status = 'ACTIVE' AND p.machine_id IS NOT NULL GROUP BY 1, 2
