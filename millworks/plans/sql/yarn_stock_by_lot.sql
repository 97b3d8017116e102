-- Cones and pounds per kind, yarn, lot and warehouse for finished and in-process cartons.
SELECT CASE WHEN source = 'FIN' THEN 'FIN' ELSE 'WIP' END AS kind, trim(yarn_type) AS yarn_type, trim(yarn_color) AS yarn_color,
       lot, warehouse, sum(cones) AS cones, sum(lbs) AS lbs
FROM yarn_ledger
WHERE (source = 'FIN' AND status = 1 AND quality = 1) OR (source = 'WIP' AND status = 1 AND coalesce(trim(location) <> 'WASTE', true))
GROUP BY ALL
