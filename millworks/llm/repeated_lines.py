"""Remove runs of lines that stand earlier in the corpus, found through winnowed line hashes.

A run counts from ``run`` lines on, and a shorter one if it has many words, so that a long passage is found
even where it is a single line. In every window of successive lines the smallest line hash is the window's
fingerprint, so two equal windows always share one. Fingerprints met in one place only rule out almost all
windows cheaply. A match reaches as far to both sides of a repeated fingerprint as windows over it also start at an
earlier place; these are found by their hashes, as joining all places of a common line in pairs would never end.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.session import cut_lineage

#: Scripts that put no blanks between words; each of their letters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


WHITE = " \t\r\v\f"


def word_count(line: Column) -> Column:
    """Number of words. Only lines with letters of unspaced scripts, which take three bytes each, need the pattern;
    counting blanks is far cheaper."""
    parts = F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " ")
    unspaced = (F.octet_length(line) >= F.length(line) + 2) & F.rlike(line, F.lit(f"[{UNSPACED}]"))
    return F.when(unspaced, F.regexp_count(line, F.lit(WORD))).otherwise(F.size(F.array_remove(parts, "")))


def repeated_windows(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` (in lines that aren't blank) of each window met earlier: those of
    ``run`` lines, and smaller ones of at least ``least_words`` words.

    Earlier means a smaller ``doc_id``, or a smaller start in the same document.
    """
    filled = F.filter(F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE))), lambda x: x != "")
    hashed = cut_lineage(docs.select("doc_id", F.transform(filled, lambda x: F.struct(
        F.xxhash64(x).alias("hash"), word_count(x).alias("words"))).alias("lines")))
    # a filter before the checkpoint would hash and count all lines a second time
    windows = hashed.where(F.size("lines") > 0).select("doc_id", "lines", F.explode(F.sequence(F.lit(1), F.size("lines"))).alias("start")).select(
        "doc_id", "start", F.slice("lines", F.col("start"), run).alias("lines"))
    sizes = f"filter(sequence(1, size(lines)), n -> n = {run} or aggregate(slice(lines.words, 1, n), 0, (a, x) -> a + x) >= {least_words})"
    windows = windows.select("doc_id", "start", "lines", F.explode(F.expr(sizes)).alias("size")).select(
        "doc_id", "start", "size", F.slice("lines.hash", F.lit(1), F.col("size")).alias("window"))
    windows = windows.select("doc_id", F.col("start") - 1, "size", F.array_min("window").alias("fingerprint"), F.xxhash64("window").alias("window"),
                             (F.col("start") - 1 + F.array_position("window", F.array_min("window"))).alias("line")).toDF(
        "doc_id", "start", "size", "fingerprint", "window", "line")
    place = F.struct("doc_id", "line")
    repeated = windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high").select("fingerprint")
    near = windows.join(repeated, "fingerprint").select("doc_id", "start", "size", "window")
    first = (near.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"))
             .where("first <> last").select("window", "first"))
    return near.join(first, "window").where(F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", "size")


def remove_repeated_lines(docs: DataFrame, run: int = 3, least_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs of at least ``run`` lines or ``least_words`` words taken out of ``text``, and
    ``removed_lines``.

    The first occurrence in order of ``doc_id`` stays. Lines compare without white space at their ends;
    blank lines neither part nor extend a run and always stay. Null texts stay null. Rows that share an id
    count as one document and lose the same lines; a row without an id counts as earliest and stays whole.
    Other columns pass through, except an earlier ``removed_lines``.
    """
    gone = repeated_windows(docs.select("doc_id", F.col("text").cast("string").alias("text")), run, least_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "size")).alias("__starts"))
    # arrays of one element hold what is split and found once for a text, not again for each of its lines
    split = "array(split(text, '\\n'))"
    found = f"transform({split}, lines -> filter(transform(lines, (x, i) -> if(btrim(x, '{WHITE}') <> '', i, -1)), i -> i >= 0))"
    covered = f"transform({found}, places -> array_distinct(flatten(transform(__starts, s -> slice(places, s.start + 1, s.size)))))[0]"
    kept = f"transform({split}, lines -> array_join(transform(array_except(sequence(0, size(lines) - 1), __gone), i -> lines[i]), '\\n'))[0]"
    joined = docs.drop("removed_lines").join(gone, "doc_id", "left").withColumn("__gone", F.expr(f"if(__starts is null, null, {covered})"))
    return joined.select(*[F.expr(f"if(__gone is null, text, {kept})").alias("text") if c == "text" else F.col(f"`{c}`")
                           for c in docs.columns if c != "removed_lines"],
                         F.expr("if(__gone is null, 0, size(__gone))").alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without boilerplate and quoted passages that an earlier document already holds."""
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
