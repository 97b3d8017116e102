-- Latest incomplete tufting order per planned SKU with remaining feet and weeks out (as of 2026-01-23).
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
w AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back)
      FROM work_orders WHERE process = 'TUFT' AND active AND status < '90'),
best AS (SELECT * FROM w WHERE (style, color, size, back) IN (SELECT (style, color, size, back) FROM planned)
         QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY seq DESC, wo_no DESC) = 1)
SELECT style, color, size, back, wo_no, seq, greatest(qty_ordered - coalesce(qty_done, 0), 0) AS remaining,
       coalesce(promise_day, order_day) AS due_day,
       coalesce(greatest(1, CAST(floor((DATE '1900-12-31' + coalesce(promise_day, order_day) - DATE '2026-01-18') / 7) AS INTEGER)), 1) AS weeks_out
FROM best
