-- Per planned SKU: stock, backorders, reservations, pending and open production, average forecast, availability and cover.
WITH planned AS (
  SELECT * FROM (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, item_no, planning_group, color_group, override_style, style_name, roll_size, face_wt, machine_id, status
                 FROM products WHERE trim(coalesce(planning_group, '')) <> '')
  QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY status = 'OBSOLETE', item_no) = 1), cur AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1),
appr AS (SELECT * FROM (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, roll_size, face_wt, item_no FROM products WHERE spec_status = 'APPROVED')
         QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY item_no) = 1),
specs AS (SELECT p.style, p.color, p.size, p.back, p.planning_group, p.color_group,
                 CASE WHEN a.style IS NOT NULL THEN a.roll_size ELSE p.roll_size END AS roll_size,
                 CASE WHEN a.style IS NOT NULL THEN coalesce(a.face_wt, p.face_wt) ELSE p.face_wt END AS face_wt
          FROM planned p LEFT JOIN appr a ON a.style = coalesce(nullif(trim(p.override_style), ''), p.style)
               AND a.color = p.color AND a.size = p.size AND a.back = p.back),
lines AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM cur),
rl AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM rolls),
stock AS (SELECT style, color, size, back, sum(bal_feet) stock_lf, max(bal_feet) largest_roll FROM rl
          WHERE status < 7 AND quality = 1 AND NOT coalesce(lost, false) AND bal_feet > 3 GROUP BY ALL),
bo AS (SELECT l.style, l.color, l.size, l.back,
              CASE WHEN trim(l.uom) = 'RL' THEN (l.qty - coalesce(l.shipped, 0)) * coalesce(p.roll_size, 0) ELSE l.qty - coalesce(l.shipped, 0) END qty_lf,
              l.promise_day, l.ord_num, l.ord_line
       FROM lines l JOIN planned p USING (style, color, size, back)
       WHERE l.doc_type = 'SO' AND l.status = 'OPEN' AND NOT l.cancelled AND coalesce(l.allocated, 0) = 0
         AND trim(coalesce(l.prod_order, '')) = '' AND l.qty - coalesce(l.shipped, 0) > 0),
resv AS (SELECT r.style, r.color, r.size, r.back, coalesce(r.bal_feet, 0) qty, c.promise_day, r.ord_num, r.ord_line, r.roll_no
         FROM rl r LEFT JOIN cur c USING (ord_num, ord_line)
         WHERE r.status < 7 AND r.ord_num IS NOT NULL AND (r.style, r.color, r.size, r.back) IN (SELECT (style, color, size, back) FROM planned)),
asg AS (SELECT l.style, l.color, l.size, l.back, greatest(coalesce(l.asg_qty, 0) - coalesce(x.reserved, 0), 0) pending, l.promise_day, l.ord_num, l.ord_line
        FROM lines l LEFT JOIN (SELECT ord_num, ord_line, sum(coalesce(bal_feet, 0)) reserved FROM rolls WHERE ord_num IS NOT NULL GROUP BY ALL) x USING (ord_num, ord_line)
        WHERE l.doc_type = 'SO' AND l.status = 'OPEN' AND NOT l.cancelled AND l.prod_order IS NOT NULL
          AND (l.style, l.color, l.size, l.back) IN (SELECT (style, color, size, back) FROM planned)),
prod AS (SELECT style, color, size, back, greatest(qty_ordered - coalesce(qty_done, 0), 0) remaining,
                coalesce(greatest(1, CAST(floor((DATE '1900-12-31' + coalesce(promise_day, order_day) - DATE '2026-01-18') / 7) AS INTEGER)), 1) weeks_out
         FROM (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM work_orders WHERE process = 'TUFT' AND active AND status < '90')
         WHERE (style, color, size, back) IN (SELECT (style, color, size, back) FROM planned)
         QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY seq DESC, wo_no DESC) = 1),
fcw AS (SELECT style, color, size, back, CAST(substr(wk, 5) AS INTEGER) AS week, sum(coalesce(v, 0)) * 9 / 12 lf
        FROM (SELECT * FROM (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, * EXCLUDE (style, color, size, back) FROM forecast) UNPIVOT INCLUDE NULLS (v FOR wk IN (COLUMNS('fc_w[0-9]+'))))
        WHERE (style, color, size, back) IN (SELECT (style, color, size, back) FROM planned) GROUP BY ALL),
pos AS (SELECT s.*, coalesce(st.stock_lf, 0) stock_lf, coalesce(st.largest_roll, 0) largest_roll,
               coalesce(b.backorder_lf, 0) backorder_lf, coalesce(b.largest_backorder, 0) largest_backorder,
               coalesce(rv.reserved_lf, 0) reserved_lf, coalesce(a.pending_lf, 0) pending_lf,
               coalesce(CASE WHEN pr.weeks_out <= 20 THEN pr.remaining END, 0) open_lf, coalesce(f.fc, 0) / 20 avg_forecast_lf
        FROM specs s LEFT JOIN stock st USING (style, color, size, back)
        LEFT JOIN (SELECT style, color, size, back, sum(qty_lf) backorder_lf, max(qty_lf) largest_backorder FROM bo GROUP BY ALL) b USING (style, color, size, back)
        LEFT JOIN (SELECT style, color, size, back, sum(qty) reserved_lf FROM resv GROUP BY ALL) rv USING (style, color, size, back)
        LEFT JOIN (SELECT style, color, size, back, sum(pending) pending_lf FROM asg GROUP BY ALL) a USING (style, color, size, back)
        LEFT JOIN prod pr USING (style, color, size, back)
        LEFT JOIN (SELECT style, color, size, back, sum(lf) fc FROM fcw GROUP BY ALL) f USING (style, color, size, back)),
position AS (SELECT *, stock_lf + open_lf - backorder_lf - reserved_lf - pending_lf AS available_lf,
                    (stock_lf + open_lf - backorder_lf - reserved_lf - pending_lf) * 12 / 9 * coalesce(face_wt, 0) / 16 AS available_lbs,
                    CASE WHEN avg_forecast_lf = 0 THEN 0 ELSE (stock_lf + open_lf - backorder_lf - reserved_lf - pending_lf) / avg_forecast_lf END AS cover
             FROM pos)
SELECT style, color, size, back, planning_group, color_group, roll_size, face_wt, stock_lf, largest_roll, backorder_lf,
       largest_backorder, reserved_lf, pending_lf, open_lf, avg_forecast_lf, available_lf, available_lbs, cover
FROM position
