-- Headcount, hours, mean and median regular rate per company and job, with company headcount.
WITH e AS (SELECT company, job, employee_id, hours_paid, CAST(gross AS DOUBLE) g FROM pay_lines
           WHERE line_type = 'E' AND pay_code = 1 AND hours_paid > 0)
SELECT company, job, count(DISTINCT employee_id) headcount, sum(hours_paid) AS "hours", sum(g) / sum(hours_paid) mean_rate,
       median(g / hours_paid) median_rate,
       (SELECT count(DISTINCT employee_id) FROM e e2 WHERE e2.company = e.company) company_headcount
FROM e GROUP BY company, job
