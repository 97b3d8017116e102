-- Primary BOM lines of planned SKUs; a blank BOM color matches every color of the style.
WITH planned AS (
  SELECT * FROM (SELECT regexp_replace(trim(coalesce(style,'')), '\.0$', '') AS style, regexp_replace(trim(coalesce(color,'')), '\.0$', '') AS color, regexp_replace(trim(coalesce(size,'')), '\.0$', '') AS size, regexp_replace(trim(coalesce(back,'')), '\.0$', '') AS back, item_no, planning_group, color_group, override_style, style_name, roll_size, face_wt, machine_id, status
                 FROM products WHERE trim(coalesce(planning_group, '')) <> '')
  QUALIFY row_number() OVER (PARTITION BY style, color, size, back ORDER BY status = 'OBSOLETE', item_no) = 1),
b AS (SELECT trim(style) style, trim(color) bom_color, trim(size) size, beam, seq, trim(yarn_type) yarn_type, trim(yarn_color) yarn_color, oz_sy, pct
      FROM yarn_bom WHERE alt = 0)
SELECT p.style, p.color, p.size, p.back, b.beam, b.seq, b.yarn_type, b.yarn_color, b.oz_sy, b.pct, b.bom_color
FROM planned p JOIN b ON b.style = p.style AND b.size = p.size AND (b.bom_color = p.color OR b.bom_color = '')
