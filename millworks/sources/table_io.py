"""Table writes: versioned upserts, evolving upserts and day-partition reloads.

Spark cannot overwrite a path it is reading, so upserts write the merged table to a new
location. Reloads replace only the partitions present in the input (dynamic partition
overwrite), so reruns never double rows.
"""
from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.operators.windows import latest_per_key


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the shared checkpoint folder."""
    from millworks.session import checkpoint_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"


def file_system(folder: str):
    """The file system of a folder that all executors share, and the folder's path on it."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def folder_state(spark: SparkSession, path: str) -> int:
    """A number that changes when a table in the folder is written anew, or files are added to one.

    Three calls, however many files there are: the tables' own times, and the number and size of all files.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.getContentSummary(p)
    return hash((files.getFileCount(), files.getLength(), *((t.getPath().getName(), t.getModificationTime()) for t in fs.listStatus(p))))


def current_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (later columns break ties). Copies collapse."""
    return latest_per_key(df, list(keys), [F.col(c) for c in order])


def upsert(spark: SparkSession, target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
           order: Sequence[str], out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Merge ``updates`` into ``target`` keeping the newest row per key; write to ``out_path``.

    Returns the written table and the number of inserted and updated keys. A row never replaces
    a newer one, so applying the same updates again leaves the table unchanged.
    """
    base = updates if target is None else target.unionByName(updates.select(*target.columns))
    merged = current_rows(base, keys, order)
    merged.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    if target is None:
        return written, {"inserted": written.count(), "updated": 0}
    old = target.select(*keys, F.struct(*[F.col(c) for c in target.columns]).alias("__o"))
    new = written.select(*keys, F.struct(*[F.col(c) for c in target.columns]).alias("__n"))
    c = new.join(old, list(keys), "left").agg(
        F.count_if(F.col("__o").isNull()).alias("inserted"),
        F.count_if(F.col("__o").isNotNull() & ~F.col("__o").eqNullSafe(F.col("__n"))).alias("updated")).first()
    return written, {"inserted": int(c["inserted"]), "updated": int(c["updated"])}


def reload_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    # Rows of a day meet in few tasks, so files are few and large; adaptive execution splits a large day.
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
