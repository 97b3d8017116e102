-- 5-4-4 fiscal calendar, one row per date from 2016-01-01 to 2041-12-31 widened to all order-line days.
WITH b AS (SELECT least(DATE '2016-01-01', min(DATE '1900-12-31' + d)) lo, greatest(DATE '2041-12-31', max(DATE '1900-12-31' + d)) hi
           FROM (SELECT promise_day d FROM order_lines UNION ALL SELECT invoice_day FROM order_lines) WHERE d IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
w AS (SELECT date, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start FROM d),
y AS (SELECT *, CAST(week_start + 6 AS DATE) AS week_end, year(CAST(week_start + 6 AS DATE)) AS fiscal_year FROM w),
f AS (SELECT *, CAST((week_start - (make_date(fiscal_year, 1, 1) - CAST(dayofweek(make_date(fiscal_year, 1, 1)) AS INTEGER))) / 7 AS INTEGER) + 1 AS fiscal_week FROM y),
m AS (SELECT *, 1 + len(list_filter([5, 9, 13, 18, 22, 26, 31, 35, 39, 44, 48], lambda e: e < fiscal_week)) AS fiscal_month FROM f)
SELECT date, CAST(fiscal_year AS INTEGER) fiscal_year, CAST(fiscal_week AS INTEGER) fiscal_week, CAST(fiscal_month AS INTEGER) fiscal_month,
       CAST(ceil(fiscal_month / 3) AS INTEGER) fiscal_quarter, week_start, week_end, CAST(dayofweek(date) AS INTEGER) day_of_week,
       fiscal_year || 'W' || lpad(CAST(fiscal_week AS VARCHAR), 2, '0') week_key, CAST(fiscal_year * 100 + fiscal_month AS INTEGER) month_key
FROM m
