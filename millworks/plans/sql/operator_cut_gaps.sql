-- Minutes since the previous cut on the same machine while the operator is unchanged.
WITH e AS (SELECT *, CAST(DATE '1900-12-31' + day_number AS TIMESTAMP) + to_seconds(hhmmss // 10000 * 3600 + hhmmss % 10000 // 100 * 60 + hhmmss % 100) AS event_ts
           FROM cut_events WHERE code = 'CUT' QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
l AS (SELECT event_id, trim(machine_id) machine_id, operator, event_ts,
             lag(event_ts) OVER (PARTITION BY trim(machine_id) ORDER BY event_ts, event_id) pts,
             lag(operator) OVER (PARTITION BY trim(machine_id) ORDER BY event_ts, event_id) pop FROM e)
SELECT event_id, machine_id, operator, event_ts,
       CASE WHEN operator IS NOT NULL AND pop = operator THEN epoch(event_ts - pts) / 60 END AS gap_minutes FROM l
