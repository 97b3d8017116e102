-- Open purchase balances per purchase line, never negative.
SELECT entry_id, order_no, trim(yarn_type) AS yarn_type, trim(yarn_color) AS yarn_color, lot, warehouse,
       greatest(lbs - coalesce(lbs_done, 0), 0) AS pending, day_number AS due_day
FROM yarn_ledger WHERE source = 'PO' AND status = 1
