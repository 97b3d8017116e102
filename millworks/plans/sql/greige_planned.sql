-- SY still to tuft per greige style from open tufting orders.
WITH m AS (SELECT trim(style) style, greige_style FROM products QUALIFY row_number() OVER (PARTITION BY trim(style) ORDER BY item_no) = 1),
w AS (SELECT trim(style) style, greatest(qty_ordered - coalesce(qty_done, 0), 0) * 12 * coalesce(width_in, 144) / 1296 AS sy
      FROM work_orders WHERE process = 'TUFT' AND active AND status < '90')
SELECT coalesce(trim(m.greige_style), w.style) AS greige_style, round_even(sum(sy), 0) AS planned_sy FROM w LEFT JOIN m USING (style) GROUP BY 1
