"""Group spelling variants: words one letter apart, of which one is far more common.

One edit can't touch both halves of a word. So the longer of two words gives two chunks, its first and its last
half, and the other all its grams of that size with their places: if one letter differs, a chunk equals a gram at
most one place away. Pairs found so are verified by their edit distance.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millworks.session import cut_lineage

ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` of each run of Latin letters in ``text`` that has enough of them, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", ALPHABET.upper(), ALPHABET).alias("word"))


def one_edit_apart(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two of the distinct ``word`` with count ``n`` that differ by one
    inserted, deleted or replaced letter, in both directions."""
    def gram(at: Column, size: Column) -> Column:
        return F.substr("word", at + 1, size)

    sized = words.select("word", "n", F.length("word").alias("letters"))
    half = F.floor(F.col("letters") / 2).cast("int")
    places = F.array(*[F.struct(start.alias("start"), (start + shift).alias("at")) for start in (F.lit(0), F.col("letters") - half) for shift in (-1, 0, 1)])
    chunks = sized.select("word", "n", "letters", half.alias("size"), F.inline(places)).select(
        "word", "n", "letters", "at", gram(F.col("start"), F.col("size")).alias("gram"))
    partners = sized.select(F.col("word"), "n", F.col("letters").alias("own"), F.explode(F.array(F.col("letters"), F.col("letters") + 1)).alias("letters"))
    grams = partners.select("word", "n", "letters", half.alias("size"), F.explode(F.sequence(F.lit(0), F.greatest(F.col("own") - half, F.lit(0)))).alias("at")).select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), "letters", "at", gram(F.col("at"), F.col("size")).alias("gram"))
    found = chunks.join(grams, ["letters", "at", "gram"]).where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    return found.select("word", "near", "near_n").union(found.select("near", "word", "n")).distinct()


def follow_forms(variants: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``, the last form reached from it in at most ``longest`` steps, for words that have a form."""
    links, reach = variants.where("form is not null").select("word", F.col("form").alias("root")), 1
    while reach < longest:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut_lineage(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        reach *= 2
    return links


def spelling_variants(runs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: float = 5) -> DataFrame:
    """Each ``word`` that occurs often enough in ``runs`` (one row for each occurrence), with ``n``, its count.

    ``n_near`` words are one edit away. The most common of these, of equal ones the first in order of code points, is
    the word's ``form`` if it is at least ``ratio`` times as common, and ``form_n`` its count. ``root`` is the last
    form reached from the word, or the word itself. Null and shorter words are left out; other columns are not read.
    """
    if ratio <= 1 or least_count < 1 or least_letters < 2:
        raise ValueError("ratio must be over 1, least_count at least 1 and least_letters at least 2")
    counted = runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = cut_lineage(counted.where(F.col("n") >= least_count))
    near = one_edit_apart(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("top"))
    common = F.col("top.near_n") >= ratio * F.col("n")
    variants = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("top.near")).alias("form"), F.when(common, F.col("top.near_n")).alias("form_n")))
    most, steps = variants.agg(F.max("form_n")).first()[0] or 0, 0
    while least_count * ratio ** (steps + 1) <= most:  # each form is that much more common than the word before
        steps += 1
    return variants.join(follow_forms(variants, steps), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
