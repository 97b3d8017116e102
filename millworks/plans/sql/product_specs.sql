-- Spec row per planned SKU, with roll size and face weight looked up through the override style.
WITH planned AS (
  SELECT * FROM (
    SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style,
           regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color,
           regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size,
           regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back,
           item_no, planning_group, color_group, override_style, style_name, roll_size, face_wt, machine_id, status
    FROM products WHERE trim(coalesce(planning_group, '')) <> ''
  ) QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY status = 'OBSOLETE', item_no) = 1
),
appr AS (SELECT * FROM (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, roll_size, face_wt, item_no
         FROM products WHERE spec_status = 'APPROVED') QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY item_no) = 1),
p AS (SELECT *, coalesce(nullif(trim(override_style), ''), style) AS spec_style FROM planned)
SELECT p.style, p.color, p.size, p.back, p.planning_group, p.color_group, p.spec_style, p.style_name,
       CASE WHEN a.style IS NOT NULL THEN a.roll_size ELSE p.roll_size END AS roll_size,
       CASE WHEN a.style IS NOT NULL THEN coalesce(a.face_wt, p.face_wt) ELSE p.face_wt END AS face_wt,
       trim(p.machine_id) AS machine_id, m.description AS machine_description
FROM p LEFT JOIN appr a ON a.style = p.spec_style AND a.color = p.color AND a.size = p.size AND a.back = p.back
LEFT JOIN machines m ON trim(m.machine_id) = trim(p.machine_id)
