-- Rebate invoice lines per contract and customer, plus customer totals with a plain mean rate.
WITH cur AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1),
d AS (SELECT rebate_contract,
             CASE WHEN strpos(customer, ' - ') > 0 THEN trim(substr(customer, 1, strpos(customer, ' - ') - 1)) ELSE trim(customer) END customer_no,
             CASE WHEN strpos(customer, ' - ') > 0 THEN trim(substr(customer, strpos(customer, ' - ') + 3)) END customer_name,
             invoice_no, DATE '1900-12-31' + invoice_day invoice_date, qty units, qty * coalesce(price, 0) sales, rebate_rate rate
      FROM cur WHERE doc_type IN ('SI', 'CR') AND rebate_contract IS NOT NULL)
SELECT 'LINE' row_type, rebate_contract, customer_no, customer_name, invoice_no, invoice_date, units, sales, rate, sales * rate accrual FROM d
UNION ALL
SELECT 'TOTAL', rebate_contract, customer_no, min(customer_name), NULL, NULL, sum(units), sum(sales), avg(rate), sum(sales * rate) FROM d GROUP BY rebate_contract, customer_no
