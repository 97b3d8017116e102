-- Live rolls tied to an order line of a planned SKU, with the current line's promise day.
WITH planned AS (
  SELECT * FROM (
    SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style,
           regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color,
           regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size,
           regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back,
           item_no, planning_group, color_group, override_style, style_name, roll_size, face_wt, machine_id, status
    FROM products WHERE trim(coalesce(planning_group, '')) <> ''
  ) QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY status = 'OBSOLETE', item_no) = 1
), cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1
),
r AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM rolls)
SELECT r.style, r.color, r.size, r.back, r.roll_id, r.ord_num, r.ord_line, coalesce(r.bal_feet, 0) AS qty, cur.promise_day
FROM r LEFT JOIN cur USING (ord_num, ord_line)
WHERE r.status < 7 AND r.ord_num IS NOT NULL
  AND (r.style, r.color, r.size, r.back) IN (SELECT (style, color, size, back) FROM planned)
