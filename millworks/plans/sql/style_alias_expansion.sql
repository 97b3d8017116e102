-- Each style mapped to itself and to its non-blank override and greige styles.
WITH a AS (
  SELECT trim(style) AS style, trim(style) AS alias FROM products
  UNION SELECT trim(style), nullif(trim(override_style), '') FROM products
  UNION SELECT trim(style), nullif(trim(greige_style), '') FROM products)
SELECT DISTINCT style, alias, alias = style AS self FROM a WHERE alias IS NOT NULL
