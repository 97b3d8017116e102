-- Availability of DROPPING SKUs in warehouses 01 and 02.
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1
),
s AS (SELECT DISTINCT trim(style) style, trim(color) color, trim(size) size, trim(back) back FROM products WHERE status = 'DROPPING'),
r AS (SELECT trim(style) style, trim(color) color, trim(size) size, trim(back) back, sum(bal_feet) on_hand,
             sum(bal_feet) FILTER (WHERE ord_num IS NOT NULL) reserved
      FROM rolls WHERE status < 7 AND trim(warehouse) IN ('01', '02') GROUP BY ALL),
a AS (SELECT trim(style) style, trim(color) color, trim(size) size, trim(back) back, sum(qty - coalesce(shipped, 0)) assigned
      FROM cur WHERE status = 'OPEN' AND doc_type = 'SO' AND NOT cancelled AND trim(warehouse) IN ('01', '02') GROUP BY ALL),
o AS (SELECT trim(style) style, trim(color) color, trim(size) size, trim(back) back, sum(greatest(qty_ordered - coalesce(qty_done, 0), 0)) on_order
      FROM work_orders WHERE process = 'TUFT' AND active AND status < '90' GROUP BY ALL)
SELECT style, color, size, back, coalesce(on_hand, 0) on_hand, coalesce(assigned, 0) assigned, coalesce(reserved, 0) reserved,
       coalesce(on_order, 0) on_order,
       coalesce(on_hand, 0) - coalesce(assigned, 0) - coalesce(reserved, 0) + coalesce(on_order, 0) AS available
FROM s LEFT JOIN r USING (style, color, size, back) LEFT JOIN a USING (style, color, size, back) LEFT JOIN o USING (style, color, size, back)
