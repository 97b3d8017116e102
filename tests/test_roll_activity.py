import datetime as dt

import pytest
from pyspark.sql import functions as F

from millworks.plans.roll_activity import extract_activity
from millworks.sources.versions import latest, publish

DAY0 = dt.datetime(1900, 12, 31)


def at(day, hour=0):
    return DAY0 + dt.timedelta(days=day, hours=hour)


def tables(spark, newest=110):
    rolls = spark.createDataFrame([(1, " R1 ", at(99, 23)), (2, "R2", at(100)), (3, "R3  ", at(newest, 5)), (4, "R4", None)],
                                  "roll_id long, roll_no string, updated_at timestamp_ntz")
    waste = spark.createDataFrame([(1, at(99, 23), " long text "), (2, at(100, 12), " long text "), (2, at(100, 12), " long text "), (3, at(newest), None)],
                                  "entry_id long, ts timestamp_ntz, reason_code string")
    events = spark.createDataFrame([(7, "CUT", 100, "A"), (8, "MOV", 101, " A "), (8, "MOV", 101, " A "), (9, "BAL", 101, None), (10, "CUT ", newest, "B")],
                                   "event_id long, code string, day_number int, roll string")
    return rolls, waste, events


def listed(df):
    return sorted(((r.source, r.id, r.day_number, r.roll_no) for r in df.collect()))


def test_the_saved_day_counts_again_for_rolls_and_waste_only(spark, scratch):
    first = extract_activity(spark, *tables(spark), scratch, 100)
    wanted = [("MOVE", 8, 101, "A"), ("PROCESS", 9, 101, None), ("PROCESS", 10, 110, "B"), ("ROLL", 2, 100, "R2"), ("ROLL", 3, 110, "R3"),
              ("WASTE", 2, 100, None), ("WASTE", 3, 110, None)]
    assert listed(first) == wanted
    assert [r.asDict() for r in latest(spark, f"{scratch}/waste").where("entry_id = 2").collect()] == [
        {"entry_id": 2, "ts": at(100, 12), "reason_code": "long text"}]
    second = extract_activity(spark, *tables(spark), scratch, 0)  # goes on from day 110, not from 0
    assert listed(second) == [("ROLL", 3, 110, "R3"), ("WASTE", 3, 110, None)]
    assert latest(spark, f"{scratch}/saved_day").first().last_day == 110


def test_a_run_that_fails_halfway_can_be_repeated(spark, scratch):
    rolls, waste, events = tables(spark)
    extract_activity(spark, rolls, waste, events, scratch, 105)
    rolls, waste, events = tables(spark, newest=120)
    broken = events.withColumn("roll", F.when(F.col("event_id") == 10, F.raise_error(F.lit("lost"))).otherwise(F.col("roll")))
    with pytest.raises(Exception, match="lost"):
        extract_activity(spark, rolls, waste, broken, scratch, 0)
    assert latest(spark, f"{scratch}/saved_day").first().last_day == 110
    assert listed(extract_activity(spark, rolls, waste, events, scratch, 0)) == [("PROCESS", 10, 120, "B"), ("ROLL", 3, 120, "R3"), ("WASTE", 3, 120, None)]


def test_a_late_source_holds_the_saved_day_back(spark, scratch):
    rolls, waste, events = tables(spark)
    extract_activity(spark, rolls, waste.where("entry_id < 3"), events, scratch, 100)
    assert latest(spark, f"{scratch}/saved_day").first().last_day == 100
    extract_activity(spark, rolls, waste.limit(0), events, scratch, 100)
    assert latest(spark, f"{scratch}/saved_day").first().last_day == 100


def test_readers_take_the_newest_finished_version(spark, scratch):
    assert latest(spark, f"{scratch}/t") is None
    publish(spark.range(3), f"{scratch}/t")
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        publish(broken, f"{scratch}/t")
    assert latest(spark, f"{scratch}/t").count() == 3
    publish(latest(spark, f"{scratch}/t").where("id > 0"), f"{scratch}/t")
    assert latest(spark, f"{scratch}/t").count() == 2
