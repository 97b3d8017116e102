-- Open assigned lines: assigned feet, feet reserved on rolls of the line, and feet still pending.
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
l AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM cur),
res AS (SELECT ord_num, ord_line, sum(coalesce(bal_feet, 0)) AS reserved FROM rolls WHERE ord_num IS NOT NULL GROUP BY ALL)
SELECT l.style, l.color, l.size, l.back, l.ord_num, l.ord_line, l.prod_order, coalesce(l.asg_qty, 0) AS assigned,
       coalesce(res.reserved, 0) AS reserved, greatest(coalesce(l.asg_qty, 0) - coalesce(res.reserved, 0), 0) AS pending, l.promise_day
FROM l LEFT JOIN res USING (ord_num, ord_line)
WHERE l.doc_type = 'SO' AND l.status = 'OPEN' AND NOT l.cancelled AND l.prod_order IS NOT NULL
  AND (l.style, l.color, l.size, l.back) IN (SELECT (style, color, size, back) FROM planned)
