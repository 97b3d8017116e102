-- Yearly overtime premium per employee and company with the last four tax-id characters and one report year.
WITH e AS (SELECT employee_id, check_date, company, pay_code, coalesce(hours_paid, 0) hp, coalesce(hours_worked, 0) hw,
                  coalesce(CAST(gross AS DOUBLE), 0) g FROM pay_lines WHERE line_type = 'E'),
g AS (SELECT employee_id, check_date, min(company) company, sum(hw) worked,
             coalesce(sum(hp) FILTER (WHERE pay_code IN (100, 101, 105)), 0) rh, coalesce(sum(hp) FILTER (WHERE pay_code = 102), 0) dh,
             coalesce(sum(g) FILTER (WHERE pay_code IN (100, 101, 105) AND hw <> 0), 0) rp, coalesce(sum(g) FILTER (WHERE pay_code IN (100, 101, 105) AND hw = 0), 0) ra,
             coalesce(sum(g) FILTER (WHERE pay_code = 102 AND hp <> 0), 0) dp, coalesce(sum(g) FILTER (WHERE pay_code = 102 AND hw = 0), 0) da
      FROM e GROUP BY ALL HAVING bool_or(pay_code IN (100, 101, 102, 105))),
p AS (SELECT *, CASE WHEN rh = 0 THEN 0 ELSE (greatest(worked - 40, 0) - dh) / rh * rp / 3 END + dp / 4 + ra / 3 + da / 4 premium FROM g),
id AS (SELECT employee_id, name, right(trim(tax_id), 4) tax_last4 FROM pay_lines QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY check_date DESC, line_id DESC) = 1),
yr AS (SELECT year(DATE '1970-01-01' + CAST(floor(avg(m)) AS INTEGER)) report_year FROM (SELECT employee_id, avg(epoch_ms(check_date) / 86400000.0) m FROM p GROUP BY 1))
SELECT employee_id, company, name, tax_last4, CAST(round_even(sum(premium), 2) AS DECIMAL(19, 2)) premium, CAST(any_value(report_year) AS INTEGER) report_year
FROM p LEFT JOIN id USING (employee_id), yr GROUP BY employee_id, company, name, tax_last4
