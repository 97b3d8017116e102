-- Current order-line table: per line the highest revision, then the latest update.
SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY ord_num, ord_line ORDER BY rev DESC, updated_at DESC) = 1
