-- Runs of consecutive cuts with the same parent roll per machine.
WITH e AS (SELECT *, trim(machine_id) mid,
                  CAST(DATE '1900-12-31' + day_number AS TIMESTAMP) + to_seconds(hhmmss // 10000 * 3600 + hhmmss % 10000 // 100 * 60 + hhmmss % 100) ts
           FROM cut_events WHERE code = 'CUT' QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
c AS (SELECT *, CASE WHEN lag(parent_roll) OVER w IS NOT DISTINCT FROM parent_roll AND lag(event_id) OVER w IS NOT NULL THEN 0 ELSE 1 END st
      FROM e WINDOW w AS (PARTITION BY mid ORDER BY ts, event_id)),
r AS (SELECT *, sum(st) OVER (PARTITION BY mid ORDER BY ts, event_id) run FROM c)
SELECT mid machine_id, arg_min(parent_roll, ts) parent_roll, arg_min(event_id, (ts, event_id)) first_event_id, min(ts) first_ts, max(ts) last_ts,
       count(*) cuts, sum(feet + inches / 12) feet
FROM r GROUP BY mid, run
