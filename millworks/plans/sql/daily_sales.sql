-- Net sales by product category, salesperson and invoice day.
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1
)
SELECT CASE WHEN trim(size) = '0024' THEN 'TILE' ELSE 'BROADLOOM' END AS category, trim(salesperson) AS salesperson,
       DATE '1900-12-31' + invoice_day AS invoice_date, sum(qty * price) AS net_sales
FROM cur WHERE doc_type IN ('SI', 'CR') AND invoice_day IS NOT NULL AND price IS NOT NULL GROUP BY ALL
