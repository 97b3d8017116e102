-- Overtime hours, pay, adjustments and premium per employee and pay check.
WITH e AS (SELECT employee_id, check_date, company, pay_code, coalesce(hours_paid, 0) hp, coalesce(hours_worked, 0) hw,
                  coalesce(CAST(gross AS DOUBLE), 0) g FROM pay_lines WHERE line_type = 'E'),
g AS (SELECT employee_id, check_date, min(company) company, sum(hw) worked,
             coalesce(sum(hp) FILTER (WHERE pay_code IN (100, 101, 105)), 0) reg_hours, coalesce(sum(hp) FILTER (WHERE pay_code = 102), 0) dbl_hours,
             coalesce(sum(g) FILTER (WHERE pay_code IN (100, 101, 105) AND hw <> 0), 0) reg_pay,
             coalesce(sum(g) FILTER (WHERE pay_code IN (100, 101, 105) AND hw = 0), 0) reg_adj,
             coalesce(sum(g) FILTER (WHERE pay_code = 102 AND hp <> 0), 0) dbl_pay,
             coalesce(sum(g) FILTER (WHERE pay_code = 102 AND hw = 0), 0) dbl_adj,
             bool_or(pay_code IN (100, 101, 102, 105)) has_ot
      FROM e GROUP BY ALL),
h AS (SELECT *, greatest(worked - 40, 0) - dbl_hours AS ot_hours FROM g WHERE has_ot),
p AS (SELECT *, CASE WHEN reg_hours = 0 THEN 0 ELSE ot_hours / reg_hours * reg_pay / 3 END AS regular_premium, dbl_pay / 4 AS double_premium FROM h)
SELECT employee_id, check_date, company, worked, ot_hours, reg_hours, reg_pay, dbl_hours, dbl_pay, regular_premium, double_premium,
       regular_premium + double_premium + reg_adj / 3 + dbl_adj / 4 AS premium
FROM p
