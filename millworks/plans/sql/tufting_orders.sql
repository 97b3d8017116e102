-- Active tufting orders whose (style, size) matches a planned SKU.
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
w AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, * EXCLUDE (style, size) FROM work_orders WHERE process = 'TUFT' AND active)
SELECT wo_no, style, size, machine_id, qty_ordered AS feet_ordered, coalesce(qty_done, 0) AS feet_produced, promise_day
FROM w WHERE (style, size) IN (SELECT (style, size) FROM planned)
