-- Per lot: finished, in-process, pending and adjustment pounds, usable total and SKUs using the yarn.
WITH planned AS (
  SELECT * FROM (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') color,
                        regexp_replace(trim(coalesce(size,'')), '\.0$', '') size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') back,
                        item_no, status FROM products WHERE trim(coalesce(planning_group, '')) <> '')
  QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY status = 'OBSOLETE', item_no) = 1),
b AS (SELECT trim(style) style, trim(color) bc, trim(size) size, trim(yarn_type) yarn_type, trim(yarn_color) yarn_color FROM yarn_bom WHERE alt = 0),
bom AS (SELECT p.style, p.color, p.size, p.back, b.yarn_type, b.yarn_color FROM planned p JOIN b ON b.style = p.style AND b.size = p.size AND (b.bc = p.color OR b.bc = '')),
skus AS (SELECT yarn_type, yarn_color, count(DISTINCT (style, color, size, back)) sku_count FROM bom GROUP BY ALL),
l AS (SELECT trim(lot) lot, trim(yarn_type) yarn_type, trim(yarn_color) yarn_color,
             CASE WHEN source = 'FIN' AND status = 1 AND quality = 1 THEN 'FIN'
                  WHEN source = 'WIP' AND status = 1 AND coalesce(trim(location) <> 'WASTE', true) THEN 'WIP'
                  WHEN source = 'PO' AND status = 1 THEN 'PO' WHEN source = 'ISSUE' THEN 'ISSUE' END kind,
             lbs, greatest(lbs - coalesce(lbs_done, 0), 0) pend,
             coalesce(lbs, 0) - greatest(coalesce(lbs_scheduled, 0), coalesce(lbs_done, 0)) base, coalesce(lbs_returned, 0) ret
      FROM yarn_ledger),
k AS (SELECT *, CASE WHEN base < 0 THEN base ELSE greatest(base - ret, 0) END adj FROM l WHERE kind IS NOT NULL AND lot IS NOT NULL),
g AS (SELECT lot, coalesce(sum(lbs) FILTER (WHERE kind = 'FIN'), 0) finished, coalesce(sum(lbs) FILTER (WHERE kind = 'WIP'), 0) wip,
             coalesce(sum(pend) FILTER (WHERE kind = 'PO'), 0) pending, coalesce(sum(adj) FILTER (WHERE kind = 'ISSUE'), 0) adjustment,
             arg_min(yarn_type, (CASE kind WHEN 'FIN' THEN 0 WHEN 'ISSUE' THEN 1 WHEN 'PO' THEN 2 ELSE 3 END, yarn_type, yarn_color)) yarn_type,
             arg_min(yarn_color, (CASE kind WHEN 'FIN' THEN 0 WHEN 'ISSUE' THEN 1 WHEN 'PO' THEN 2 ELSE 3 END, yarn_type, yarn_color)) yarn_color
      FROM k GROUP BY lot)
SELECT lot, yarn_type, yarn_color, finished, wip, pending, adjustment, finished + pending + adjustment total, coalesce(sku_count, 0) sku_count
FROM g LEFT JOIN skus USING (yarn_type, yarn_color)
