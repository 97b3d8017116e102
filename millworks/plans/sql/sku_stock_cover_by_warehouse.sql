-- Per SKU and warehouse: live first-quality stock, open demand and weeks of cover.
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1
),
r AS (SELECT trim(style) style, trim(color) color, trim(size) size, trim(back) back, trim(warehouse) warehouse, sum(coalesce(bal_feet, 0)) stock
      FROM rolls WHERE status < 7 AND quality = 1 GROUP BY ALL),
d AS (SELECT trim(style) style, trim(color) color, trim(size) size, trim(back) back, trim(warehouse) warehouse,
             coalesce(sum(qty - coalesce(shipped, 0)) FILTER (WHERE doc_type = 'SO' AND status = 'OPEN' AND NOT cancelled), 0) AS open_demand,
             coalesce(sum(qty) FILTER (WHERE doc_type IN ('SI', 'CR') AND invoice_day BETWEEN 45679 - 91 AND 45679 - 1), 0) / 13 AS weekly_usage
      FROM cur WHERE (doc_type = 'SO' AND status = 'OPEN' AND NOT cancelled) OR (doc_type IN ('SI', 'CR') AND invoice_day BETWEEN 45679 - 91 AND 45679 - 1)
      GROUP BY ALL)
SELECT style, color, size, back, warehouse, coalesce(stock, 0) AS stock, coalesce(open_demand, 0) AS open_demand,
       coalesce(weekly_usage, 0) AS weekly_usage,
       CASE WHEN coalesce(weekly_usage, 0) > 0 THEN (coalesce(stock, 0) - coalesce(open_demand, 0)) / weekly_usage END AS cover
FROM r FULL JOIN d USING (style, color, size, back, warehouse)
