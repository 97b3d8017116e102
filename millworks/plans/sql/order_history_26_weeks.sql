-- Net invoiced yards per SKU for each of the last 26 weeks, floored at 0, with the total.
WITH cur AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1),
live AS (SELECT DISTINCT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back FROM products WHERE status <> 'OBSOLETE'),
l AS (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, qty, 26 - CAST((DATE '2026-01-18' - (DATE '1900-12-31' + invoice_day - CAST(dayofweek(DATE '1900-12-31' + invoice_day) AS INTEGER))) / 7 AS INTEGER) hw
      FROM cur WHERE doc_type IN ('SI', 'CR') AND trim(customer) <> 'C00077 - HOUSE ACCOUNT INTERCOMPANY'),
k AS (SELECT * FROM l WHERE hw BETWEEN 1 AND 26 AND (style, color, size, back) IN (SELECT (style, color, size, back) FROM live)),
g AS (SELECT s.style, s.color, s.size, s.back, w.hw FROM (SELECT DISTINCT style, color, size, back FROM k) s, range(1, 27) w(hw)),
y AS (SELECT g.style, g.color, g.size, g.back, CAST(g.hw AS INTEGER) history_week, greatest(coalesce(sum(k.qty), 0), 0) yards
      FROM g LEFT JOIN k USING (style, color, size, back, hw) GROUP BY ALL)
SELECT *, sum(yards) OVER (PARTITION BY style, color, size, back) total FROM y
