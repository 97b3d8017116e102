-- Offsets and true-or-null period flags of each calendar date relative to 2026-01-23.
WITH b AS (SELECT least(DATE '2016-01-01', min(DATE '1900-12-31' + d)) lo, greatest(DATE '2041-12-31', max(DATE '1900-12-31' + d)) hi
           FROM (SELECT promise_day d FROM order_lines UNION ALL SELECT invoice_day FROM order_lines) WHERE d IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
f AS (SELECT date, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) ws FROM d),
y AS (SELECT *, year(CAST(ws + 6 AS DATE)) fy FROM f),
k AS (SELECT *, CAST((ws - (make_date(fy, 1, 1) - CAST(dayofweek(make_date(fy, 1, 1)) AS INTEGER))) / 7 AS INTEGER) + 1 fw FROM y),
m AS (SELECT *, 1 + len(list_filter([5, 9, 13, 18, 22, 26, 31, 35, 39, 44, 48], lambda e: e < fw)) fm FROM k),
a AS (SELECT * FROM m WHERE date = DATE '2026-01-23')
SELECT m.date, CAST((m.ws - a.ws) / 7 AS INTEGER) week_offset, CAST((m.fy * 12 + m.fm) - (a.fy * 12 + a.fm) AS INTEGER) month_offset,
       CAST(m.fy - a.fy AS INTEGER) year_offset,
       CASE WHEN m.ws = a.ws THEN true END is_current_week, CASE WHEN (m.ws - a.ws) / 7 = -1 THEN true END is_prior_week,
       CASE WHEN m.fy = a.fy AND m.fm = a.fm THEN true END is_current_month, CASE WHEN m.fy = a.fy THEN true END is_current_year,
       CASE WHEN m.fy = a.fy AND m.date <= DATE '2026-01-23' THEN true END is_ytd,
       CASE WHEN (m.ws - a.ws) / 7 BETWEEN -52 AND -1 THEN true END is_rolling_52_weeks,
       CASE WHEN m.fy = a.fy - 1 AND m.fw <= a.fw THEN true END is_prior_ytd,
       CASE WHEN dayofweek(m.date) IN (0, 6) THEN true END is_weekend
FROM m, a
