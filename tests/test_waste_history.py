import datetime as dt

from millworks.plans.waste import every_week, history_rows, merge_weekly_history, weekly_waste
from millworks.sources.versions import latest

ENTRY = "entry_id long, ts timestamp_ntz, machine_id string, reason_cat string, lbs double"


def entry(i, day, category, lbs):
    return i, dt.datetime(2026, 1, day, 12), "K1", category, lbs


def listed(rows):
    return sorted((r.week_ending.day, r.category, r.lbs, r.entries) for r in rows.collect())


def test_merges_add_categories_and_keep_what_is_not_supplied(spark, scratch):
    first = weekly_waste(spark.createDataFrame([entry(1, 3, "Yarn ", 5.0), entry(1, 3, "Yarn ", 5.0), entry(2, 4, "yarn", None), entry(3, 10, "SETUP", 2.0)], ENTRY))
    old = [(3, "YARN", 5.0, 1), (10, "SETUP", 2.0, 1), (10, "YARN", 0.0, 1)]
    assert listed(history_rows(merge_weekly_history(first, scratch))) == old
    # a week later: one corrected cell, a new week and a category with a dot in its name
    second = weekly_waste(spark.createDataFrame([entry(3, 10, "SETUP", 3.0), entry(4, 24, "No. 2", 1.0)], ENTRY))
    new = [(3, "YARN", 5.0, 1), (10, "SETUP", 3.0, 1), (10, "YARN", 0.0, 1), (24, "NO. 2", 1.0, 1)]
    for _ in range(2):  # the same input again changes nothing
        assert listed(history_rows(merge_weekly_history(second, scratch))) == new
    assert latest(spark, scratch).columns == ["week_ending", "SETUP", "YARN", "NO. 2"]


def test_every_category_has_every_week(spark, scratch):
    facts = weekly_waste(spark.createDataFrame([entry(1, 3, "A", 5.0), entry(2, 17, "B", 1.0)], ENTRY))
    assert listed(every_week(facts)) == [(3, "A", 5.0, 1), (3, "B", 0.0, 0), (10, "A", 0.0, 0), (10, "B", 0.0, 0), (17, "A", 0.0, 0), (17, "B", 1.0, 1)]
    assert history_rows(merge_weekly_history(facts.limit(0), scratch)).count() == 0
