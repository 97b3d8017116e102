"""Streaming merges with checkpointed progress.

Order lines: every micro-batch writes its newest row per key to a folder named by its batch id, so its cost
follows the batch and not the table, and a replayed batch rewrites the same folder. Readers pick the newest row
per key over all folders. ``compact`` folds them into one, from which later reads start.

Waste feed: each micro-batch is de-duplicated, enriched and appended after an anti-join against rows loaded
for the same months, so redelivered entries and replayed batches add nothing.
"""
from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.sources.table_io import current_rows, is_folder, list_dirs, path_exists


def finished_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """The newest compacted folder, if any, and the batches after it, without those whose write did not finish."""
    base = table_dir.rstrip("/")
    names = [n for n in list_dirs(spark, base) if n[:2] in ("b=", "c=") and path_exists(spark, f"{base}/{n}/_SUCCESS")]
    start = max((n[2:] for n in names if n[0] == "c"), default="")
    return [f"{base}/{n}" for n in names if n[2:] > start or n == f"c={start}"]


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame | None:
    """The newest row of each key, or None before the first batch."""
    folders = finished_folders(spark, table_dir)
    return current_rows(spark.read.parquet(*folders), keys, order) if folders else None


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Write the current rows to one folder that stands for all batches so far; the old folders stay."""
    folders = finished_folders(spark, table_dir)
    if len(folders) > 1:
        last = max(f.rsplit("=", 1)[1] for f in folders)
        read_current(spark, table_dir, keys, order).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/c={last}")


def merge_batch_fn(table_dir: str, keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        current_rows(batch, keys, order).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/b={batch_id:012d}")
    return merge


def table_source(spark: SparkSession, path: str) -> dict[str, str | None]:
    """``source`` and ``glob`` that stream the table at ``path``, which is a folder of files or a single file."""
    if is_folder(spark, path):
        return {"source": path, "glob": None}
    folder, name = path.rsplit("/", 1)
    return {"source": folder, "glob": name}


def _reader(spark: SparkSession, schema, files_per_batch: int | None, glob: str | None):
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def stream_merge(spark: SparkSession, source: str, schema, table_dir: str, checkpoint: str,
                 keys: Sequence[str], order: Sequence[str], files_per_batch: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Merge every new file in the ``source`` folder (matching ``glob``) into the current table at
    ``table_dir`` and return it."""
    reader = _reader(spark, schema, files_per_batch, glob)
    q = (reader.parquet(source).writeStream.foreachBatch(merge_batch_fn(table_dir, keys, order))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_current(spark, table_dir, keys, order)


def normalize_shift(c: str = "shift"):
    """Trim and drop a leading 'Shift ' so ' 2 ' and 'Shift 2' both read '2'; other text is kept."""
    return F.regexp_replace(F.trim(F.col(c)), r"^Shift\s+", "")


def waste_batch_fn(table_dir: str, machines: DataFrame) -> Callable[[DataFrame, int], None]:
    m = machines.select(F.trim("machine_id").alias("machine_id"), "machine_type")

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.dropDuplicates(["entry_id"]).withColumn("machine_id", F.trim("machine_id"))
                .withColumn("shift", normalize_shift()).join(m, "machine_id", "left")
                .select("entry_id", "ts", "shift", "machine_id", "machine_type", "lot", "lbs", "reason_cat",
                        "reason_code", "modified_at", F.trunc("ts", "month").alias("month")))
        if path_exists(spark, table_dir):
            # copies of an entry share its time, so only the months of this batch can hold them
            low, high = batch.agg(F.trunc(F.min("ts"), "month"), F.trunc(F.max("ts"), "month")).first()
            near = spark.read.parquet(table_dir).where(F.col("month").between(F.lit(low), F.lit(high)) | F.col("month").isNull())
            rows = rows.join(near.select("entry_id"), "entry_id", "left_anti")
        rows.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(table_dir)
    return load


def stream_waste_feed(spark: SparkSession, source: str, schema, machines: DataFrame, table_dir: str,
                      checkpoint: str, files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Load new waste-feed files in the ``source`` folder into the de-duplicated waste table and return it."""
    reader = _reader(spark, schema, files_per_batch, glob)
    q = (reader.parquet(source).writeStream.foreachBatch(waste_batch_fn(table_dir, machines))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table_dir).drop("month")
