-- SY and roll counts per greige style in quality buckets for live, undyed, not-lost rolls of 25 ft or more.
WITH prod AS (SELECT trim(style) style, trim(color) color, trim(size) size, trim(back) back, greige_style FROM products
              QUALIFY row_number() OVER (PARTITION BY trim(style), trim(color), trim(size), trim(back) ORDER BY item_no) = 1),
r AS (SELECT trim(style) style, trim(color) color, trim(size) size, trim(back) back, quality, warehouse,
             (len_ft + len_in / 12) * (width_ft + width_in / 12) / 9 AS sy
      FROM rolls WHERE status < 7 AND dyed = false AND NOT coalesce(lost, false) AND len_ft + len_in / 12 >= 25)
SELECT trim(p.greige_style) AS greige_style,
       round_even(coalesce(sum(sy) FILTER (WHERE quality = 1 AND warehouse <> '30'), 0), 0) AS q1_sy,
       count(*) FILTER (WHERE quality = 1 AND warehouse <> '30') AS q1_rolls,
       round_even(coalesce(sum(sy) FILTER (WHERE quality = 7), 0), 0) AS q7_sy, count(*) FILTER (WHERE quality = 7) AS q7_rolls,
       round_even(coalesce(sum(sy) FILTER (WHERE quality NOT IN (1, 5, 7)), 0), 0) AS other_sy,
       count(*) FILTER (WHERE quality NOT IN (1, 5, 7)) AS other_rolls
FROM r JOIN prod p USING (style, color, size, back) GROUP BY 1
