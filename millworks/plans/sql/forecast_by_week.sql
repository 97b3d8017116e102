-- Weekly forecast (SY and LF) of planned SKUs, summed over repeated forecast rows.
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
f AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM forecast),
u AS (SELECT * FROM f UNPIVOT INCLUDE NULLS (v FOR wk IN (COLUMNS('fc_w[0-9]+')))),
s AS (SELECT style, color, size, back, CAST(substr(wk, 5) AS INTEGER) AS week, sum(coalesce(v, 0)) AS forecast_sy FROM u GROUP BY ALL)
SELECT s.style, s.color, s.size, s.back, p.planning_group, p.color_group, s.week, s.forecast_sy, s.forecast_sy * 9 / 12 AS forecast_lf
FROM s JOIN planned p USING (style, color, size, back)
