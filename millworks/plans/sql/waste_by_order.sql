-- Tufting waste pounds of five reasons per machine and order, beside the machine's standards.
WITH w AS (SELECT * EXCLUDE (machine_id), trim(machine_id) machine_id, trim(reason_cat) reason FROM waste_log
           QUALIFY row_number() OVER (PARTITION BY entry_id) = 1),
m AS (SELECT *, trim(machine_id) mid FROM machines)
SELECT w.machine_id, any_value(m.np_class) np_class, w.order_no, w.feet, w.style,
       sum(lbs) FILTER (WHERE reason = 'SETUP') actual_setup, sum(lbs) FILTER (WHERE reason = 'YARN') actual_yarn,
       sum(lbs) FILTER (WHERE reason = 'MECH') actual_mech, sum(lbs) FILTER (WHERE reason = 'OPERATOR') actual_operator,
       sum(lbs) FILTER (WHERE reason = 'QUALITY') actual_quality,
       any_value(m.std_setup) std_setup, any_value(m.std_yarn) std_yarn, any_value(m.std_mech) std_mech,
       any_value(m.std_operator) std_operator, any_value(m.std_quality) std_quality
FROM w JOIN m ON m.mid = w.machine_id AND m.machine_type = 'TUFTER'
WHERE w.order_no IS NOT NULL GROUP BY w.machine_id, w.order_no, w.feet, w.style
