-- Deduction amounts and line counts per plan and option with plan subtotals and a total, in plan order.
WITH d AS (SELECT trim(plan_code) plan_code, trim(plan_option) plan_option, gross FROM pay_lines
           WHERE line_type = 'D' AND trim(plan_code) IN ('MED', 'DEN', 'VIS', 'LIFE', '401K')),
a AS (SELECT 'DETAIL' row_type, plan_code, plan_option, sum(gross) amount, count(*) lines, 0 lvl FROM d GROUP BY plan_code, plan_option
      UNION ALL SELECT 'PLAN', plan_code, NULL, sum(gross), count(*), 1 FROM d GROUP BY plan_code
      UNION ALL SELECT 'TOTAL', NULL, NULL, sum(gross), count(*), 2 FROM d)
SELECT row_type, plan_code, plan_option, amount, lines,
       CAST(row_number() OVER (ORDER BY coalesce(list_position(['MED', 'DEN', 'VIS', 'LIFE', '401K'], plan_code), 6), lvl, plan_option NULLS FIRST) AS INTEGER) sort_key
FROM a
