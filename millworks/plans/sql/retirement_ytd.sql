-- Retirement rate, contributions, gross pay and pay dates per retirement-plan employee.
WITH r AS (SELECT * FROM pay_lines WHERE line_type = 'D' AND trim(plan_code) = '401K'),
rate AS (SELECT employee_id, rate_pct FROM r WHERE rate_pct IS NOT NULL QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY check_date, line_id) = 1)
SELECT e.employee_id, CAST(rate.rate_pct AS DOUBLE) / 100 AS rate,
       (SELECT sum(gross) FROM r WHERE r.employee_id = e.employee_id) AS contribution,
       coalesce((SELECT sum(gross) FROM pay_lines x WHERE x.employee_id = e.employee_id AND x.line_type = 'E'), 0) AS gross_pay,
       (SELECT count(DISTINCT check_date) FROM pay_lines x WHERE x.employee_id = e.employee_id AND x.line_type IN ('E', 'D')) AS pay_dates
FROM (SELECT DISTINCT employee_id FROM r) e LEFT JOIN rate USING (employee_id)
