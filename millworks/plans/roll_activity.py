"""Incremental extracts for roll testing: what happened to rolls since the last run.

Roll changes and waste entries of the saved day are taken again, as more of them may have come in later that day.
Process events of that day are not.
"""
from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.functions.dates import EPOCH_M, day_number
from millworks.sources.versions import latest, publish


def trim_text(df: DataFrame) -> DataFrame:
    """All text columns trimmed."""
    return df.withColumns({name: F.trim(name) for name, kind in df.dtypes if kind == "string"})


def activity_since(rolls: DataFrame, waste_log: DataFrame, cut_events: DataFrame, last_day: int) -> dict[str, DataFrame]:
    """The extracts ROLL, WASTE, MOVE (location moves) and PROCESS (other events) with all columns of their sources.

    Copies of an entry or event count once.
    """
    midnight = F.lit(EPOCH_M + dt.timedelta(days=last_day)).cast("timestamp_ntz")
    events = cut_events.where(F.col("day_number") > last_day)
    moved = F.trim("code") == "MOV"
    return {
        "ROLL": trim_text(rolls.where(F.col("updated_at") >= midnight)),
        "WASTE": trim_text(waste_log.where(F.col("ts") >= midnight).dropDuplicates(["entry_id"])),
        "MOVE": trim_text(events.where(moved).dropDuplicates(["event_id"])),
        "PROCESS": trim_text(events.where(~moved).dropDuplicates(["event_id"])),
    }


def list_activity(extracts: dict[str, DataFrame]) -> DataFrame:
    """One row per extracted record: ``source``, ``id``, the ``day_number`` it was chosen by, and ``roll_no``."""
    columns = {"ROLL": ("roll_id", day_number(F.to_date("updated_at")), F.col("roll_no")),
               "WASTE": ("entry_id", day_number(F.to_date("ts")), F.lit(None).cast("string")),
               "MOVE": ("event_id", F.col("day_number"), F.col("roll")),
               "PROCESS": ("event_id", F.col("day_number"), F.col("roll"))}
    return reduce(DataFrame.unionByName, [
        extracts[source].select(F.lit(source).alias("source"), F.col(key).cast("long").alias("id"), day.cast("int").alias("day_number"), roll.alias("roll_no"))
        for source, (key, day, roll) in columns.items()])


def extract_activity(spark: SparkSession, rolls: DataFrame, waste_log: DataFrame, cut_events: DataFrame, folder: str, first_day: int) -> DataFrame:
    """Write the four extracts since the saved day (``first_day`` at the first run) as tables of their own below ``folder``
    and list their records.

    The next run starts from the newest day that rolls, waste and events have all reached, so a source that comes in
    late is not passed over. That day is saved last: a run that fails leaves it alone and can simply be repeated.
    """
    saved = latest(spark, f"{folder}/saved_day")
    last_day = saved.first()["last_day"] if saved else first_day
    extracts = activity_since(rolls, waste_log, cut_events, last_day)
    activity = list_activity({source: publish(rows, f"{folder}/{source.lower()}") for source, rows in extracts.items()})
    feed = F.when(F.col("source").isin("MOVE", "PROCESS"), "EVENT").otherwise(F.col("source"))
    reached = [r["day"] for r in activity.groupBy(feed).agg(F.max("day_number").alias("day")).collect()]
    publish(spark.createDataFrame([(min(reached) if len(reached) == 3 else last_day,)], "last_day int"), f"{folder}/saved_day")
    return activity
