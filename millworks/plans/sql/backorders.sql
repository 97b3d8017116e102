-- Open, uncancelled, unallocated, unassigned order lines of planned SKUs in linear feet.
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
l AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM cur)
SELECT l.style, l.color, l.size, l.back, l.ord_num, l.ord_line, l.uom,
       CASE WHEN trim(l.uom) = 'RL' THEN (l.qty - coalesce(l.shipped, 0)) * coalesce(p.roll_size, 0) ELSE l.qty - coalesce(l.shipped, 0) END AS qty_lf,
       l.promise_day
FROM l JOIN planned p USING (style, color, size, back)
WHERE l.doc_type = 'SO' AND l.status = 'OPEN' AND NOT l.cancelled AND coalesce(l.allocated, 0) = 0
  AND trim(coalesce(l.prod_order, '')) = '' AND l.qty - coalesce(l.shipped, 0) > 0
