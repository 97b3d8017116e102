-- Weekly waste pounds and entries per category, every week from the first to the last with entries.
WITH w AS (SELECT CAST(CAST(ts AS DATE) + (6 - CAST(dayofweek(CAST(ts AS DATE)) AS INTEGER)) AS DATE) week_ending, upper(trim(reason_cat)) category, lbs
           FROM waste_log QUALIFY row_number() OVER (PARTITION BY entry_id) = 1),
f AS (SELECT week_ending, category, coalesce(sum(lbs), 0) lbs, count(*) entries FROM w GROUP BY ALL),
g AS (SELECT CAST(unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY)) AS DATE) week_ending FROM f),
c AS (SELECT DISTINCT category FROM f)
SELECT g.week_ending, c.category, coalesce(f.lbs, 0) lbs, coalesce(f.entries, 0) entries FROM g CROSS JOIN c LEFT JOIN f USING (week_ending, category)
