-- Adjustment pounds per issued lot.
WITH i AS (SELECT entry_id, lot, trim(yarn_type) AS yarn_type, trim(yarn_color) AS yarn_color, order_no,
                  coalesce(lbs, 0) - greatest(coalesce(lbs_scheduled, 0), coalesce(lbs_done, 0)) AS base, coalesce(lbs_returned, 0) AS ret
           FROM yarn_ledger WHERE source = 'ISSUE')
SELECT entry_id, lot, yarn_type, yarn_color, order_no, CASE WHEN base < 0 THEN base ELSE greatest(base - ret, 0) END AS adjustment FROM i
