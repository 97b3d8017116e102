-- Per tufting machine and class, per reason and in total: orders, feet, standard, actual and variance.
WITH w AS (SELECT * EXCLUDE (machine_id), trim(machine_id) machine_id, trim(reason_cat) reason FROM waste_log QUALIFY row_number() OVER (PARTITION BY entry_id) = 1),
m AS (SELECT *, trim(machine_id) mid FROM machines WHERE machine_type = 'TUFTER'),
o AS (SELECT w.machine_id, any_value(m.np_class) np_class, w.feet,
             sum(lbs) FILTER (WHERE reason = 'SETUP') a_setup, sum(lbs) FILTER (WHERE reason = 'YARN') a_yarn,
             sum(lbs) FILTER (WHERE reason = 'MECH') a_mech, sum(lbs) FILTER (WHERE reason = 'OPERATOR') a_operator,
             sum(lbs) FILTER (WHERE reason = 'QUALITY') a_quality,
             any_value(std_setup) s_setup, any_value(std_yarn) s_yarn, any_value(std_mech) s_mech, any_value(std_operator) s_operator, any_value(std_quality) s_quality
      FROM w JOIN m ON m.mid = w.machine_id WHERE w.order_no IS NOT NULL GROUP BY w.machine_id, w.order_no, w.feet, w.style),
g AS (SELECT machine_id, np_class, count(*) orders, coalesce(sum(feet), 0) feet,
             coalesce(sum(s_setup), 0) s1, coalesce(sum(a_setup), 0) a1, coalesce(sum(s_yarn), 0) s2, coalesce(sum(a_yarn), 0) a2,
             coalesce(sum(s_mech), 0) s3, coalesce(sum(a_mech), 0) a3, coalesce(sum(s_operator), 0) s4, coalesce(sum(a_operator), 0) a4,
             coalesce(sum(s_quality), 0) s5, coalesce(sum(a_quality), 0) a5 FROM o GROUP BY ALL),
l AS (SELECT machine_id, np_class, orders, feet, 'SETUP' reason, s1 standard, a1 actual FROM g
      UNION ALL SELECT machine_id, np_class, orders, feet, 'YARN', s2, a2 FROM g
      UNION ALL SELECT machine_id, np_class, orders, feet, 'MECH', s3, a3 FROM g
      UNION ALL SELECT machine_id, np_class, orders, feet, 'OPERATOR', s4, a4 FROM g
      UNION ALL SELECT machine_id, np_class, orders, feet, 'QUALITY', s5, a5 FROM g
      UNION ALL SELECT machine_id, np_class, orders, feet, 'TOTAL', s1 + s2 + s3 + s4 + s5, a1 + a2 + a3 + a4 + a5 FROM g)
SELECT machine_id, np_class, reason, orders, feet, standard, actual, standard - actual variance FROM l
